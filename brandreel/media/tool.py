"""The media tool interface used by the preparation jobs."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from brandreel.media.files import MediaFile


@dataclass(frozen=True)
class ProbeResult:
    """A file's first audio codec (None if it has no audio) and length in tool-defined frames."""

    audio_codec: str | None
    frames: int
    frames_per_second: int

    @property
    def duration_s(self) -> float:
        return self.frames / self.frames_per_second


class MediaTool(Protocol):
    """Reads and writes one media type. Must be picklable; raising fails only the current file."""

    codec: str
    """The audio codec of prepared files."""

    chunk_suffix: str
    """The file extension of output chunks."""

    def probe(self, file: MediaFile) -> ProbeResult:
        """Return the codec and length of `file`."""

    def write(self, source: MediaFile, target: MediaFile, frames: range | None) -> None:
        """Write `frames` of `source` (all if None) to `target` as a playable file using `codec`."""

    def measure(self, file: MediaFile) -> int:
        """Return the size of a `file` written by this tool, as counted against a model's limit."""
        return file.stored_size()
