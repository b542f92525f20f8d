"""Test doubles: fake models that record their calls, a simulated clock and write fault injection."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from brandreel.analyses import ANALYSES
from brandreel.models import Model, Models
from brandreel.operators.transcripts import PROMPT_CLOSING, PROMPT_OPENING
from brandreel.pacing import Clock
from brandreel.sources.table import Table


class CallLog:
    """Records model calls across worker processes by writing one small file per call."""

    def __init__(self, folder: Path):
        self.folder = folder
        folder.mkdir()

    def model(self, failing: str = "broken", **settings) -> Model:
        """Return a model that echoes the file path or transcript, or raises if it contains `failing`."""
        folder = self.folder
        prompt_prefix = PROMPT_OPENING
        prompt_suffix = PROMPT_CLOSING
        analysis_by_first_field = {
            next(iter(analysis.shape.fields)): analysis.name for analysis in ANALYSES
        }

        def handle_request(request):
            transcript = request.prompt.removeprefix(prompt_prefix).removesuffix(
                prompt_suffix
            )
            subject = request.file.path if request.file else transcript
            analysis = analysis_by_first_field.get(
                next(iter(request.schema["properties"]))
            )
            (folder / uuid.uuid4().hex).write_text(json.dumps([analysis, subject]))
            if failing in subject:
                raise OSError("cannot decode")
            return {
                "primary_brand": subject,
                "text": subject,
                "transcript_summary": subject,
            }

        return Model(handle_request, **settings)

    def models(self) -> Models:
        return Models(self.model(), self.model(), self.model())

    def counts(self) -> Counter:
        """Return the number of calls per (analysis, subject) pair."""
        return Counter(
            tuple(json.loads(call.read_text())) for call in self.folder.iterdir()
        )

    def subjects(self) -> list[str]:
        return sorted(subject for _, subject in self.counts().elements())


def make_simulated_clock(start: float = 0.0) -> Clock:
    """Return a clock that advances only on waits, without sleeping. Each task gets its own copy."""

    class SimulatedClock(Clock):
        def __init__(self) -> None:
            self.time = start

        def now(self) -> float:
            return self.time

        def wait_until(self, target_time: float) -> None:
            self.time = max(self.time, target_time)

    return SimulatedClock()


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping_at(*tables: str, write: str = "append", after: int = 0) -> Iterator[None]:
    """Fail all but the first `after` writes to tables whose paths end with one of `tables`."""
    original_write = getattr(Table, write)
    attempts = []

    def failing_write(table: Table, *args) -> int | None:
        if table.path.endswith(tables):
            attempts.append(table.path)
            if len(attempts) > after:
                raise SimulatedCrash(table.path)
        return original_write(table, *args)

    with patch.object(Table, write, failing_write):
        yield
