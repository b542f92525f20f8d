"""Tests for listing, probing and chunking files on disk, using valid and corrupt synthetic media."""

import io
import json
import math
import struct
import sys
import wave
from pathlib import Path

import numpy as np
import pytest

from brandreel.analyses import AUDIO, TRANSCRIPTION
from brandreel.jobs.preparation import (
    chunk_media,
    plan_transcode_tasks,
    transcode_videos,
)
from brandreel.jobs.recordings import transcribe_recordings
from brandreel.limits import MIB
from brandreel.media.ffmpeg import FfmpegTool
from brandreel.media.wav import WavTool
from brandreel.operators.chunking import plan_chunks, route_media
from brandreel.operators.media import probe_media
from brandreel.plans import media
from brandreel.sources.folders import glob_media, list_media
from tests.brute_force import table
from tests.builders import timestamp_at, read_tree, make_df, wav, write_tree
from tests.comparison import collect_dicts, collect_sorted_rows
from tests.fakes import SimulatedCrash, stopping_at

SAMPLES = bytes(range(250)) * 20

# Fakes both ffmpeg and ffprobe. A "video" is a JSON document with a codec, duration and padding.
FAKE_FFMPEG = """
import json, sys
arguments = sys.argv[1:]
option = lambda name: arguments[arguments.index(name) + 1]
path = lambda argument: argument.removeprefix("file:")
video = json.load(open(path(option("-i") if "-i" in arguments else arguments[-1])))
if "-i" in arguments:
    codec = "opus" if option("-codec:a") == "libopus" else video["codec"]
    if "-t" in arguments:
        video |= {"duration": option("-t"), "start": option("-ss"), "padding": ""}
    written = video | {"codec": codec, "picture": option("-codec:v")}
    json.dump(written, open(path(arguments[-1]), "w"))
else:
    streams = [{"codec_type": "video", "codec_name": "h264"}]
    streams.append({"codec_type": "audio", "codec_name": video["codec"]})
    json.dump({"streams": streams, "format": {"duration": str(video["duration"])}}, sys.stdout)
"""


@pytest.fixture
def ffmpeg(tmp_path):
    executable = tmp_path / "fake-ffmpeg"
    executable.write_text(f"#!{sys.executable}{FAKE_FFMPEG}")
    executable.chmod(0o755)
    return FfmpegTool(str(executable), str(executable))


def video(codec: str, size: int) -> bytes:
    return json.dumps({"codec": codec, "duration": 100, "padding": "x" * size}).encode()


def samples_of(path: Path) -> bytes:
    with wave.open(str(path)) as recording:
        assert recording.getsampwidth() == 2
        return recording.readframes(recording.getnframes())


def test_listing_preserves_special_characters_and_skips_empty_and_hidden_files(
    spark, tmp_path, capsys
):
    visible = ["10:30.mp4", "a%20b", "k=v/[c]{d}*.mp4", "x y/b #1%+é.mp4"]
    skipped = {
        "_h.mp4": b"1",
        ".d/e.mp4": b"1",
        "_k=v/f": b"1",
        "_metadata": b"1",
        "empty": b"",
    }
    root = write_tree(
        tmp_path / "in [é] 5%",
        dict.fromkeys(visible, b"abc") | skipped,
        timestamp_at(1.0001),
    )
    listing_df = list_media(spark, f"{root}/")
    assert collect_sorted_rows(listing_df) == [
        (name, 3, timestamp_at(1)) for name in visible
    ]
    listing_df.explain("formatted")
    assert "content" not in capsys.readouterr().out
    assert (
        collect_sorted_rows(list_media(spark, write_tree(tmp_path / "none", {}))) == []
    )


@pytest.mark.parametrize("name", ["a b.mp4", "10:30.mp4"])
def test_glob_matches_full_file_names_non_recursively(spark, tmp_path, name):
    non_matching = [
        "b.MP4",
        "c.mp4.bak",
        "sub/d.mp4",
        "folder.mp4/e.mp4",
        "k=v/f.mp4",
        "_g.mp4",
    ]
    root = write_tree(tmp_path, dict.fromkeys([name, *non_matching], b"1"))
    assert collect_sorted_rows(glob_media(spark, root), "relative_path") == [(name,)]
    assert collect_sorted_rows(glob_media(spark, root, "*.mkv")) == []


def test_probe_detects_format_from_content_and_records_read_errors(spark, tmp_path):
    readable = {
        "list first": (
            wav(b"abcd", before_data=b"LIST\x03\0\0\0abc\0"),
            "pcm_s16le",
            2 / 8000,
        ),
        "no frames": (wav(b""), "pcm_s16le", 0),
        "stereo.txt": (wav(b"abcde", bits=8, channels=2, rate=4), "pcm_u8", 0.5),
    }
    unreadable = [
        wav(b"abcd")[:-1],
        wav(b"ab", tag=7),
        wav(b"abc", bits=24),
        wav(b"ab", rate=0),
        b"RIFF",
    ]
    files = {name: case[0] for name, case in readable.items()} | {
        f"z{i}": content for i, content in enumerate(unreadable)
    }
    root = write_tree(tmp_path, files)
    probed_df = probe_media(list_media(spark, root), WavTool(), root)
    assert collect_sorted_rows(
        probed_df, "file_path", "audio_codec", "duration_s", "failed", "error IS NULL"
    ) == [
        *(
            (name, codec, seconds, False, True)
            for name, (_, codec, seconds) in readable.items()
        ),
        *((f"z{i}", None, None, True, False) for i in range(len(unreadable))),
    ]


def test_probe_of_stored_recordings_matches_wave_module(spark, data_dir):
    def probe_with_wave(content: bytes) -> tuple:
        try:
            with wave.open(io.BytesIO(content)) as recording:
                channels, width, rate, frames, *_ = recording.getparams()
                if len(recording.readframes(frames)) == frames * channels * width:
                    return {1: "pcm_u8", 2: "pcm_s16le"}[width], frames / rate, False
        except (wave.Error, EOFError):
            pass
        return None, None, True

    blobs = table(data_dir, "media_blobs")
    expected = sorted(
        (blob["relative_path"], len(blob["content"]), *probe_with_wave(blob["content"]))
        for blob in blobs
    )
    assert (
        collect_sorted_rows(media.probe_media(spark, data_dir).drop("error"))
        == expected
    )


def test_routing_and_chunk_planning_at_size_limit(spark):
    files = [
        ("a.mov", 100 * MIB, "opus", 9.0),
        ("b", 100 * MIB, "aac", 9.0),
        ("d/c.MOV", 250 * MIB, None, 100.0),
    ]
    probed_df = make_df(
        spark, "probed_media", [*files, ("e.mp4", 100 * MIB + 1, "opus", 0.0)]
    )
    assert collect_sorted_rows(
        route_media(probed_df), "file_path", "encoded_name", "action", "chunk_s"
    ) == [
        ("a.mov", None, "skip", None),
        ("b", "b_opus", "copy", None),
        ("d/c.MOV", "c_opus.MOV", "split", 38),
        ("e.mp4", None, "split", None),
    ]
    assert collect_sorted_rows(
        plan_transcode_tasks(probed_df), "output_path", "start_s", "end_s"
    ) == [
        ("chunks/b", None, None),
        ("d/chunks/c_chunk_000.mp4", 0, 38),
        ("d/chunks/c_chunk_001.mp4", 38, 76),
        ("d/chunks/c_chunk_002.mp4", 76, 100),
        (None, None, None),
    ]
    failed_df = plan_transcode_tasks(probed_df).where("error IS NOT NULL")
    assert collect_sorted_rows(failed_df, "file_path", "action") == [("e.mp4", "error")]


@pytest.mark.parametrize("limit", [7, 100, 4096])
def test_chunks_cover_duration_contiguously_within_size_limit(spark, limit):
    sizes = [limit + 1, 19 * limit, 19 * limit + 1, 1234 * limit]
    probed_df = make_df(
        spark, "probed_media", [(str(size), size, "opus", 77.7) for size in sizes]
    )
    chunks = collect_dicts(plan_chunks(probed_df, limit).orderBy("chunk_index"))
    for size in sizes:
        intervals = [
            (chunk["start_s"], chunk["end_s"])
            for chunk in chunks
            if chunk["file_path"] == str(size)
        ]
        assert len(intervals) == -(-100 * size // (95 * limit))
        assert [0, *(end for _, end in intervals)] == [
            *(start for start, _ in intervals),
            77.7,
        ]
        assert all(
            0 < (end - start) / 77.7 * size <= 0.95 * limit + 1e-6
            for start, end in intervals
        )


def test_chunking_preserves_all_samples_and_is_idempotent(spark, tmp_path):
    inputs = {
        "a/long.wav": wav(SAMPLES, channels=2),
        "a/narrow.wav": wav(SAMPLES[:1500], bits=8),
        "b/chunks/own_chunk_000.wav": wav(SAMPLES[:10]),
        "junk.wav": b"junk",
        "small é.wav": wav(b"\x00\x80\xff", bits=8),
    }
    root = write_tree(tmp_path, inputs)
    runs = []
    for _ in range(2):
        prepared = chunk_media(
            spark, root, pattern="*.wav", limit=2000, tool=WavTool(), recursive=True
        )
        runs.append((collect_sorted_rows(prepared.outputs), read_tree(tmp_path)))

    assert runs[0] == runs[1]
    assert dict(collect_sorted_rows(prepared.outputs, "file_path", "action")) == dict(
        zip(inputs, ["split", "split", "skip", "error", "copy"])
    )
    manifest = {
        row["file_path"]: row["chunks"] for row in collect_dicts(prepared.manifest())
    }
    output_sizes = {
        chunk["output_path"]: chunk["size"]
        for chunks in manifest.values()
        for chunk in chunks
    }
    assert {
        name: len(content)
        for name, content in read_tree(tmp_path).items()
        if name not in inputs
    } == output_sizes
    assert (
        inputs.items() <= read_tree(tmp_path).items()
        and max(output_sizes.values()) <= 2000
    )
    assert collect_sorted_rows(prepared.totals()) == [(3, 6)]

    def concat_chunk_samples(name: str) -> bytes:
        return b"".join(
            samples_of(tmp_path / chunk["output_path"]) for chunk in manifest[name]
        )

    assert concat_chunk_samples("a/long.wav") == SAMPLES
    assert concat_chunk_samples("a/narrow.wav") == b"".join(
        struct.pack("<h", (sample - 128) * 256) for sample in SAMPLES[:1500]
    )
    assert concat_chunk_samples("small é.wav") == struct.pack("<3h", -32768, 0, 32512)
    assert len(samples_of(tmp_path / "a/chunks/long_chunk_000.wav")) == 4 * math.floor(
        1900 * 1250 / 5044
    )


def test_output_path_collision_fails_both_inputs_without_writing(spark, tmp_path):
    inputs = {"a.wav": wav(SAMPLES), "a_chunk_000.wav": wav(b"abc", bits=8)}
    root = write_tree(tmp_path, inputs)
    outputs = chunk_media(
        spark, root, pattern="*.wav", limit=4000, tool=WavTool()
    ).outputs
    assert collect_sorted_rows(outputs, "file_path", "action", "output_path") == [
        (name, "error", None) for name in inputs
    ]
    assert read_tree(tmp_path) == inputs


def test_job_overwrites_or_excludes_only_its_own_outputs(spark, tmp_path):
    def run_and_get_actions():
        outputs = chunk_media(
            spark, root, pattern="*.wav", tool=WavTool(), recursive=True
        ).outputs
        assert inputs.items() <= read_tree(tmp_path).items()
        return dict(collect_sorted_rows(outputs, "file_path", "action"))

    wav_8bit = wav(b"abc", bits=8)
    wav_16bit = wav(b"abcd")
    inputs = {
        "a.wav": wav_8bit,
        "chunks/a.wav": wav_16bit,
        "b.wav": wav_16bit,
        "chunks/b.wav": wav_16bit,
    }
    inputs["c.wav"] = wav_8bit
    root = write_tree(tmp_path, inputs)
    expected = dict.fromkeys(inputs, "skip") | {"a.wav": "error", "c.wav": "copy"}
    assert run_and_get_actions() == run_and_get_actions() == expected

    inputs["chunks/c.wav"] = wav_16bit
    write_tree(tmp_path, inputs)
    assert run_and_get_actions() == expected | {
        "c.wav": "error",
        "chunks/c.wav": "skip",
    }


def test_oversized_chunk_is_split_again(spark, tmp_path):
    root = write_tree(tmp_path, {"a.wav": wav(SAMPLES[:400])})
    outputs = chunk_media(
        spark, root, pattern="*.wav", limit=200, tool=WavTool()
    ).outputs
    assert set(collect_sorted_rows(outputs, "size > 200", "error IS NOT NULL")) == {
        (False, False)
    }
    chunk_paths = (
        tmp_path / path for (path,) in collect_sorted_rows(outputs, "output_path")
    )
    assert b"".join(map(samples_of, chunk_paths)) == SAMPLES[:400]


def test_recordings_preserve_pitch_and_are_transcribed_once(
    spark, warehouse, tmp_path, calls
):
    def make_sine_wave(rate, frames):
        return 10_000 * np.sin(2 * np.pi * 100 * np.arange(frames) / rate)

    stereo = np.column_stack([2 * make_sine_wave(44_100, 4411), np.zeros(4411)])
    inputs = {
        "x y/fast.wav": wav(stereo.astype("<i2").tobytes(), channels=2, rate=44_100),
        "slow.wav": wav(
            (make_sine_wave(8000, 800) / 256 + 128.5).astype("u1").tobytes(), bits=8
        ),
        **{
            "broken.wav": wav(SAMPLES[:10]),
            "junk.wav": b"junk",
            "silent.wav": wav(b""),
        },
    }
    root = write_tree(tmp_path / "raw", inputs)
    for table_name in ("audio_catalog", TRANSCRIPTION.table):
        with stopping_at(table_name), pytest.raises(SimulatedCrash):
            transcribe_recordings(warehouse, root, calls.model(), 0.04)
    first, second = (
        collect_sorted_rows(transcribe_recordings(warehouse, root, calls.model(), 0.04))
        for _ in range(2)
    )
    assert first == second and [row[:4] for row in first] == [
        *[("broken.wav", True, None, None), ("junk.wav", True, None, None)],
        *[("silent.wav", False, 0, 0), ("slow.wav", False, 1600, 3)],
        ("x y/fast.wav", False, 1600, 3),
    ]
    for *_, transcript, _ in first[3:]:
        paths = transcript.replace(".wav ", ".wav\n").splitlines()
        samples = b"".join(
            samples_of(Path(warehouse.root, "stages", AUDIO, path)) for path in paths
        )
        assert (
            np.abs(np.frombuffer(samples, "<i2") - make_sine_wave(16_000, 1600))[
                :-1
            ].max()
            < 300
        )
    assert len(calls.subjects()) == warehouse.catalog(AUDIO).read().count() == 7
    assert read_tree(tmp_path / "raw") == inputs


def test_chunking_supports_single_file_input_and_custom_output_folder(spark, tmp_path):
    write_tree(tmp_path, {"in/a [1].wav": wav(SAMPLES), "in/b.wav": wav(SAMPLES)})
    options = {
        "pattern": "*.wav",
        "limit": 4000,
        "tool": WavTool(),
        "output": str(tmp_path / "in/out"),
    }
    chunk_media(spark, str(tmp_path / "in/a [1].wav"), **options)
    assert sorted(read_tree(tmp_path / "in/out")) == [
        "a [1]_chunk_000.wav",
        "a [1]_chunk_001.wav",
    ]
    prepared = chunk_media(spark, str(tmp_path / "in"), recursive=True, **options)
    assert set(collect_sorted_rows(prepared.outputs, "file_path")) == {
        ("a [1].wav",),
        ("b.wav",),
    }


def test_audio_is_transcoded_to_opus_and_video_stream_is_copied(
    spark, tmp_path, ffmpeg
):
    inputs = {
        "big.mp4": video("aac", 2400),
        "fine.mp4": video("opus", 9),
        "junk.mp4": b"?",
        "mp3.mp4": video("mp3", 9),
    }
    prepared = chunk_media(
        spark, write_tree(tmp_path / "in", inputs), limit=1000, tool=ffmpeg
    )
    assert dict(collect_sorted_rows(prepared.outputs, "file_path", "action")) == dict(
        zip(inputs, ["split", "skip", "error", "copy"])
    )
    chunks = {
        name: json.loads(content)
        for name, content in read_tree(tmp_path / "in/chunks").items()
    }
    assert {(chunk["codec"], chunk["picture"]) for chunk in chunks.values()} == {
        ("opus", "copy")
    }
    assert sum(
        float(chunks[f"big_chunk_00{i}.mp4"]["duration"]) for i in range(3)
    ) == pytest.approx(100)


def test_probed_videos_are_split_and_transcoded_in_one_step(spark, tmp_path, ffmpeg):
    root = write_tree(tmp_path / "in", {"a.mp4": video("aac", 9)})
    probed_df = make_df(
        spark,
        "probed_media",
        [("a.mp4", 250 * MIB, "aac", 100.0), ("gone", 1, None, 1.0)],
    )
    outputs = transcode_videos(probed_df, root, tool=ffmpeg).outputs
    assert collect_sorted_rows(outputs, "frames", "error IS NULL") == [
        (24000, True),
        (38000, True),
        (38000, True),
        (None, False),
    ]
    chunks = [
        json.loads(content)
        for _, content in sorted(read_tree(tmp_path / "in/chunks").items())
    ]
    assert [(chunk["start"], chunk["codec"]) for chunk in chunks] == [
        (f"{start_s}.000", "opus") for start_s in (0, 38, 76)
    ]
