"""Media tools for uncompressed WAV recordings. No external program is required."""

from __future__ import annotations

import struct
import wave
from dataclasses import dataclass

import numpy as np
from pyarrow import NativeFile

from brandreel.media.files import MediaFile
from brandreel.media.tool import MediaTool, ProbeResult

_PCM_FORMAT_TAG = 1
_CODECS = {8: "pcm_u8", 16: "pcm_s16le"}
_FRAMES_PER_READ = 1 << 18


@dataclass(frozen=True)
class WavTool(MediaTool):
    """Reads 8-bit and 16-bit PCM, and writes 16-bit PCM unless `keeps_format` is set.

    A frame holds one sample per channel.
    """

    keeps_format: bool = False

    codec = _CODECS[16]
    chunk_suffix = ".wav"

    def probe(self, file: MediaFile) -> ProbeResult:
        with file.open() as stream:
            header = _read_header(stream)
        return ProbeResult(_CODECS[header.bits], header.frames, header.rate)

    def write(self, source: MediaFile, target: MediaFile, frames: range | None) -> None:
        with source.open() as stream, target.create() as sink:
            header = _read_header(stream)
            frame_range = range(header.frames) if frames is None else frames
            stream.seek(header.data_start + frame_range.start * header.frame_bytes)
            bits = header.bits if self.keeps_format else 16
            with wave.open(sink, "wb") as writer:
                writer.setparams(
                    (
                        header.channels,
                        bits // 8,
                        header.rate,
                        len(frame_range),
                        "NONE",
                        "",
                    )
                )
                for start in frame_range[::_FRAMES_PER_READ]:
                    frame_count = min(_FRAMES_PER_READ, frame_range.stop - start)
                    samples = stream.read(frame_count * header.frame_bytes)
                    writer.writeframesraw(
                        samples if header.bits == bits else _convert_to_16_bit(samples)
                    )


@dataclass(frozen=True)
class SpeechWavTool(MediaTool):
    """Reads the same formats as `WavTool` and writes 16-bit mono resampled to `rate`.

    Frames are counted at the output rate. Channels are averaged; speed and pitch are preserved.
    """

    rate: int = 16_000

    codec = _CODECS[16]
    chunk_suffix = ".wav"

    def probe(self, file: MediaFile) -> ProbeResult:
        source_info = WavTool().probe(file)
        frames = source_info.frames * self.rate // source_info.frames_per_second
        return ProbeResult(source_info.audio_codec, frames, self.rate)

    def write(self, source: MediaFile, target: MediaFile, frames: range | None) -> None:
        frame_range = range(self.probe(source).frames) if frames is None else frames
        with source.open() as stream, target.create() as sink, wave.open(
            sink, "wb"
        ) as writer:
            writer.setparams((1, 2, self.rate, len(frame_range), "NONE", ""))
            header = _read_header(stream)
            for start in frame_range[::_FRAMES_PER_READ]:
                positions = np.arange(
                    start, min(start + _FRAMES_PER_READ, frame_range.stop)
                )
                writer.writeframesraw(_resample(stream, header, positions, self.rate))


@dataclass(frozen=True)
class _WavHeader:
    channels: int
    rate: int
    bits: int
    data_start: int
    data_bytes: int

    @property
    def frame_bytes(self) -> int:
        return self.channels * self.bits // 8

    @property
    def frames(self) -> int:
        return self.data_bytes // self.frame_bytes


def _read_header(stream: NativeFile) -> _WavHeader:
    # Parse the header manually because the wave module does not detect truncated files.
    riff_header = stream.read(12)
    if riff_header[:4] != b"RIFF" or riff_header[8:] != b"WAVE":
        raise ValueError("not a WAV file")
    chunks: dict[bytes, tuple[int, int]] = {}
    offset = len(riff_header)
    while not {b"fmt ", b"data"} <= chunks.keys():
        if offset + 8 > stream.size():
            raise ValueError("no format or no data chunk")
        chunk_id, chunk_size = struct.unpack("<4sI", stream.read_at(8, offset))
        if offset + 8 + chunk_size > stream.size():
            raise ValueError("the file is cut off")
        chunks.setdefault(chunk_id, (offset + 8, chunk_size))
        offset += 8 + chunk_size + chunk_size % 2
    format_start, format_bytes = chunks[b"fmt "]
    format_data = stream.read_at(min(format_bytes, 16), format_start)
    tag, channels, rate, _, _, bits = struct.unpack("<HHIIHH", format_data)
    if tag != _PCM_FORMAT_TAG or bits not in _CODECS or not channels or not rate:
        raise ValueError(
            f"unsupported WAV: format {tag}, {bits} bits, {channels} x {rate} Hz"
        )
    return _WavHeader(channels, rate, bits, *chunks[b"data"])


def _resample(
    stream: NativeFile, header: _WavHeader, positions: np.ndarray, rate: int
) -> bytes:
    """Return mono samples at ascending `positions`, each averaged over its sample period.

    This box filter removes most aliasing when downsampling and interpolates when upsampling. Each
    sample depends only on its position, so separately written chunks join without discontinuities.
    """
    step = header.rate / rate
    starts, width = positions * step, max(step, 1)
    first = int(starts[0])
    stop = min(int(starts[-1] + width) + 1, header.frames)
    offset = header.data_start + first * header.frame_bytes
    raw_bytes = stream.read_at((stop - first) * header.frame_bytes, offset)
    samples = np.frombuffer(
        raw_bytes if header.bits == 16 else _convert_to_16_bit(raw_bytes), "<i2"
    )
    cumsum = np.concatenate(
        [[0], samples.reshape(-1, header.channels).mean(axis=1).cumsum()]
    )
    ends = np.minimum(starts + width, stop)
    times = np.arange(first, stop + 1)
    means = (np.interp(ends, times, cumsum) - np.interp(starts, times, cumsum)) / (
        ends - starts
    )
    return np.rint(means).astype("<i2").tobytes()


def _convert_to_16_bit(samples: bytes) -> bytes:
    """Convert unsigned 8-bit samples to signed 16-bit samples."""
    return ((np.frombuffer(samples, np.uint8).astype("<i2") - 128) << 8).tobytes()
