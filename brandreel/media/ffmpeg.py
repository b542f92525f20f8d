"""A `MediaTool` for video that runs `ffmpeg` and `ffprobe` on the executors."""

from __future__ import annotations

import json
import subprocess
from dataclasses import dataclass

from brandreel.limits import TARGET_CODEC
from brandreel.media.files import MediaFile
from brandreel.media.tool import MediaTool, ProbeResult

FRAMES_PER_SECOND = 1000


@dataclass(frozen=True)
class FfmpegTool(MediaTool):
    """Transcodes audio to Opus and stream-copies video. One frame represents one millisecond.

    The subprocesses open files directly, so the directories must be mounted on every executor.
    Stream-copied video can only start at a keyframe, so a chunk may begin slightly early.
    """

    ffmpeg: str = "ffmpeg"
    ffprobe: str = "ffprobe"
    timeout_s: float = 6 * 60 * 60

    codec = TARGET_CODEC
    chunk_suffix = ".mp4"

    def probe(self, file: MediaFile) -> ProbeResult:
        probe_args = [
            "-show_entries",
            "format=duration:stream=codec_type,codec_name",
            "-of",
            "json",
        ]
        source = _to_file_url(file) if file.content is None else "pipe:0"
        metadata = json.loads(
            self._run(self.ffprobe, [*probe_args, source], file.content)
        )
        audio_streams = (
            stream
            for stream in metadata.get("streams", [])
            if stream.get("codec_type") == "audio"
        )
        frames = round(float(metadata["format"]["duration"]) * FRAMES_PER_SECOND)
        return ProbeResult(
            next(audio_streams, {}).get("codec_name"), frames, FRAMES_PER_SECOND
        )

    def write(self, source: MediaFile, target: MediaFile, frames: range | None) -> None:
        audio_codec = (
            "copy" if self.probe(source).audio_codec == self.codec else "libopus"
        )
        trim_args = []
        if frames is not None:
            trim_args = [
                "-ss",
                _format_seconds(frames.start),
                "-t",
                _format_seconds(len(frames)),
            ]
        stream_args = [
            "-map",
            "0:v?",
            "-map",
            "0:a?",
            "-codec:v",
            "copy",
            "-codec:a",
            audio_codec,
        ]
        self._run(
            self.ffmpeg,
            [
                *trim_args,
                "-i",
                _to_file_url(source),
                *stream_args,
                "-y",
                _to_file_url(target),
            ],
        )

    def _run(
        self, program: str, arguments: list[str], content: bytes | None = None
    ) -> bytes:
        result = subprocess.run(
            [program, "-loglevel", "error", *arguments],
            input=content or b"",
            capture_output=True,
            timeout=self.timeout_s,
        )
        if result.returncode:
            raise RuntimeError(
                f"{program} failed: {result.stderr.decode(errors='replace').strip()}"
            )
        return result.stdout


def _to_file_url(file: MediaFile) -> str:
    if not file.is_mounted:
        raise ValueError(f"ffmpeg needs a mounted folder, not {file.root}")
    # The "file:" prefix stops ffmpeg from parsing a colon in the file name as a protocol separator.
    return f"file:{file.location}"


def _format_seconds(frames: int) -> str:
    return f"{frames / FRAMES_PER_SECOND:.3f}"
