"""The interface for caller-supplied models. The library does not include any models."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from brandreel.analyses import MENTIONS, TRANSCRIPTION, Analysis
from brandreel.media.files import MediaFile
from brandreel.pacing import RateLimitPolicy


@dataclass(frozen=True)
class ModelRequest:
    """A single model request: a prompt, the JSON Schema of the answer, and an optional file.

    `attempt` is the 1-based attempt number of this request within a run.
    """

    prompt: str
    schema: Mapping[str, Any]
    file: MediaFile | None = None
    options: Mapping[str, Any] = field(default_factory=dict)
    attempt: int = 1

    @property
    def idempotency_key(self) -> str:
        """A deterministic request hash that lets a service deduplicate calls from retried tasks."""
        file_key = self.file and [self.file.location, self.file.size]
        key_parts = [self.prompt, self.schema, file_key, dict(self.options)]
        serialized = json.dumps(key_parts, sort_keys=True, default=str)
        return hashlib.sha256(serialized.encode()).hexdigest()


@dataclass(frozen=True)
class TextLimit:
    """The maximum transcript length per call and the overlap between parts, in code points.

    A quarter of the `overlap` is the `lead`: context before the first mention that a part may
    report. The remainder must be longer than any brand name.
    """

    max_chars: int
    overlap: int = 400

    def __post_init__(self) -> None:
        if not 4 <= self.overlap <= self.max_chars // 2:
            raise ValueError(
                "The overlap must be from 4 code points to half of the limit."
            )

    @property
    def lead(self) -> int:
        return self.overlap // 4


@dataclass(frozen=True)
class Model:
    """A callable that handles requests on the executors, with its concurrency and rate limits.

    `answer` must be picklable. It returns a mapping or JSON text, and raises to fail one request.
    `options` are included in every request. Each task keeps `threads` calls in flight and makes
    at most roughly `calls_per_task` calls, which bounds the work lost when a task fails.

    `pacing` sets the rate limit and the retry behavior after a `TemporaryError`. A text model with
    a `text_limit` receives longer transcripts in overlapping parts.
    """

    answer: Callable[[ModelRequest], Mapping[str, Any] | str]
    options: Mapping[str, Any] = field(default_factory=dict)
    threads: int = 1
    calls_per_task: int = 1000
    pacing: RateLimitPolicy = RateLimitPolicy()
    text_limit: TextLimit | None = None


@dataclass(frozen=True)
class Models:
    """The three models required by the analyses: for videos, speech and transcripts."""

    media: Model
    speech: Model
    text: Model

    def for_analysis(self, analysis: Analysis) -> Model:
        return {TRANSCRIPTION: self.speech, MENTIONS: self.text}.get(
            analysis, self.media
        )
