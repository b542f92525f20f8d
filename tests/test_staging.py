"""Tests for size-limited chunking and rate-limited uploads, using synthetic audio and bit rates."""

import os
import wave
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark import TaskContext

from brandreel.analyses import AUDIO
from brandreel.jobs import cutting
from brandreel.jobs.preparation import chunk_media
from brandreel.jobs.recutting import split_oversized_files
from brandreel.jobs.uploading import upload_media
from brandreel.media.wav import WavTool
from brandreel.pacing import Clock
from brandreel.sources.folders import list_media
from tests.builders import timestamp_at, read_tree, wav, write_tree
from tests.comparison import collect_dicts, collect_sorted_rows
from tests.fakes import SimulatedCrash, make_simulated_clock, stopping_at

# Audio with a bit rate spike: the variable bit rate tool adds ten bytes for every sample of 255.
BURST = bytes(range(200)) * 6 + b"\xff" * 400 + bytes(range(200)) * 4


def make_uneven_tool(**options):
    class VariableBitRateTool(WavTool):
        def write(self, source, target, frames):
            super().write(source, target, frames)
            with open(target.location, "rb+") as file:
                file.write(bytes(10 * file.read()[44:].count(255)))

    return VariableBitRateTool(**options)


def read_audio_samples(root, paths):
    chunks = []
    for path in paths:
        with wave.open(str(Path(root, path))) as wav_file:
            chunks.append(wav_file.readframes(wav_file.getnframes()))
    return b"".join(chunks)


def run_chunking(spark, root, **options):
    options = {"pattern": "*.wav", "tool": WavTool(), "recursive": True} | options
    return chunk_media(spark, root, **options).outputs


@pytest.fixture
def stage(warehouse):
    return Path(warehouse.root, "stages", AUDIO)


def test_variable_bit_rate_chunks_stay_within_size_limit(spark, tmp_path):
    root = write_tree(tmp_path, {"a.wav": wav(BURST)})
    sizes = dict(
        collect_sorted_rows(
            run_chunking(spark, root, limit=1000, tool=make_uneven_tool()),
            "output_path",
            "size",
        )
    )
    assert list(sizes) == [
        f"chunks/a_chunk_{index:03}.wav" for index in range(len(sizes))
    ]
    assert sizes == {
        path: len(content)
        for path, content in read_tree(tmp_path).items()
        if path != "a.wav"
    }
    assert (
        len(sizes) > 6
        and max(sizes.values()) <= 1000
        and read_audio_samples(root, sizes) == BURST
    )


def test_oversized_frame_reports_error_and_writes_no_output(spark, tmp_path):
    input_files = {"a.wav": wav(bytes(20) + b"\xff\xff")}
    outputs_df = run_chunking(
        spark, write_tree(tmp_path, input_files), limit=60, tool=make_uneven_tool()
    )
    assert collect_sorted_rows(outputs_df, "action", "output_path", "error") == [
        ("error", None, "A single frame takes 66 bytes, over the limit of 60")
    ]
    assert read_tree(tmp_path) == input_files


def test_unrelated_file_of_same_size_is_not_treated_as_output(spark, tmp_path):
    root = write_tree(tmp_path, {"a.wav": wav(b"abc", bits=8)})
    assert collect_sorted_rows(run_chunking(spark, root), "output_path", "size") == [
        ("chunks/a.wav", 50)
    ]
    write_tree(tmp_path, {"chunks/a.wav": wav(b"theirs")})
    actions = collect_sorted_rows(run_chunking(spark, root), "file_path", "action")
    assert actions == [("a.wav", "error"), ("chunks/a.wav", "skip")]
    assert read_tree(tmp_path)["chunks/a.wav"] == wav(b"theirs")


def test_rerun_after_crash_does_not_treat_external_file_as_output(spark, tmp_path):
    root = write_tree(
        tmp_path, {name: wav(b"abc", bits=8) for name in ("a.wav", "b.wav")}
    )
    with patch.object(
        cutting, "publish_drafts", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        run_chunking(spark, root)
    write_tree(tmp_path, {"chunks/a.wav": wav(b"theirs")})
    actions = dict(
        collect_sorted_rows(run_chunking(spark, root), "file_path", "action")
    )
    assert actions == {"a.wav": "error", "b.wav": "copy", "chunks/a.wav": "skip"}
    assert read_tree(tmp_path)["chunks/a.wav"] == wav(b"theirs")


def test_task_retry_after_publishing_is_idempotent(spark, tmp_path):
    def crash_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)

    def flaky_publish(*args):
        published_df = original_publish(*args)
        return published_df.mapInArrow(crash_on_first_attempt, published_df.schema)

    root = write_tree(tmp_path, {"a.wav": wav(BURST)})
    original_publish = cutting.publish_drafts
    with patch.object(cutting, "publish_drafts", flaky_publish):
        errors_by_path = dict(
            collect_sorted_rows(
                run_chunking(spark, root, limit=1000), "output_path", "error"
            )
        )
    assert (
        list(errors_by_path.values()) == [None] * 3
        and read_audio_samples(root, errors_by_path) == BURST
    )


def test_oversized_stage_files_are_split_and_cataloged_once(spark, warehouse, stage):
    input_files = {
        "d/a.wav": wav(BURST),
        "d/a.bin": wav(BURST, bits=8),
        "fits.wav": wav(BURST[:90]),
    }
    input_files |= {
        "d/chunks/a_chunk_000.wav": b"theirs",
        "junk": bytes(2000),
        "_a.wav": wav(BURST),
    }
    root = write_tree(stage, input_files)
    tool = make_uneven_tool(keeps_format=True)

    def run_split():
        chunks_df = split_oversized_files(
            warehouse, AUDIO, tool, 1000, batch_bytes=4000
        )
        return collect_dicts(chunks_df.orderBy("file_path", "chunk_index"))

    with stopping_at("audio_pieces"), pytest.raises(SimulatedCrash):
        run_split()
    *chunks, error_row = run_split()
    assert (error_row["file_path"], error_row["error"]) == (
        "junk",
        "ValueError: not a WAV file",
    )
    for path in ("d/a.bin", "d/a.wav"):
        file_chunks = [chunk for chunk in chunks if chunk["file_path"] == path]
        assert (
            read_audio_samples(root, (chunk["output_path"] for chunk in file_chunks))
            == BURST
        )
        boundaries = [
            0,
            *(chunk["start_frame"] + chunk["frames"] for chunk in file_chunks),
        ]
        assert [
            (chunk["chunk_index"], chunk["start_frame"]) for chunk in file_chunks
        ] == [*enumerate(boundaries[:-1])]

    new_files = [
        row
        for row in collect_sorted_rows(list_media(spark, root))
        if row[0] not in input_files
    ]
    assert [row[:2] for row in new_files] == sorted(
        (chunk["output_path"], chunk["size"]) for chunk in chunks
    )
    assert max(chunk["size"] for chunk in chunks) <= 1000
    assert input_files.items() <= read_tree(stage).items()

    inodes = {path: Path(root, path).stat().st_ino for path, *_ in new_files}
    assert run_split() == [*chunks, error_row]
    assert {path: Path(root, path).stat().st_ino for path in inodes} == inodes
    catalog_df = warehouse.catalog(AUDIO).read()
    assert (
        collect_sorted_rows(catalog_df, "file_path", "file_size_bytes", "ingested_at")
        == new_files
    )


def test_uploads_preserve_order_and_rate_across_restarts(warehouse, stage, tmp_path):
    names = ["B.mp4", "a.mp4", "d/c #1%.mp4", "e.mp4", "f.mp4", "g.mp4", "é.mp4"]
    input_files = {name: name.encode() for name in names}
    source = write_tree(
        tmp_path / "in", input_files | {"x.MP4": b"1", "_y.mp4": b"1", "z.mp4": b""}
    )
    clock = make_simulated_clock(timestamp_at(0).timestamp())

    def upload(**options):
        return upload_media(
            warehouse, AUDIO, source, batch_files=3, clock=clock, **options
        )

    partial_report_df = upload(until=clock.now() + 45)
    assert collect_sorted_rows(partial_report_df.where("is_staged"), "file_path") == [
        ("B.mp4",),
        ("a.mp4",),
    ]
    with stopping_at("audio_catalog"), pytest.raises(SimulatedCrash):
        upload()
    inodes = {name: Path(stage, name).stat().st_ino for name in read_tree(stage)}
    expected_schedule = [
        (name, timestamp_at(index / 120)) for index, name in enumerate(names)
    ]
    for _ in range(2):
        assert (
            collect_sorted_rows(upload(), "file_path", "released_at")
            == expected_schedule
        )
    assert read_tree(stage) == input_files and len(inodes) == 5
    assert {name: Path(stage, name).stat().st_ino for name in inodes} == inodes
    assert collect_sorted_rows(warehouse.catalog(AUDIO).read(), "file_path") == list(
        zip(names)
    )


def test_upload_waits_for_release_time_and_does_not_overwrite(
    warehouse, stage, tmp_path
):
    source = write_tree(
        tmp_path / "in", dict.fromkeys(["a.mp4", "b.mp4", "c.mp4"], b"new")
    )
    write_tree(stage, {"b.mp4": b"theirs"})
    report_df = upload_media(warehouse, AUDIO, source, interval_s=3)
    first, conflict, last = collect_dicts(report_df.orderBy("file_path"))
    assert (last["released_at"] - first["released_at"]).total_seconds() == 3
    assert (
        Clock().now()
        > (stage / "c.mp4").stat().st_mtime
        > last["released_at"].timestamp() - 0.1
    )
    assert (
        conflict["error"]
        and not conflict["is_staged"]
        and read_tree(stage)["b.mp4"] == b"theirs"
    )


def test_single_file_upload_keeps_file_name(warehouse, stage, tmp_path):
    write_tree(tmp_path, {"a [1].mov": b"1", "b.mp4": b"2"})
    upload_media(warehouse, AUDIO, str(tmp_path / "a [1].mov"))
    assert read_tree(stage) == {"a [1].mov": b"1"}
    with pytest.raises(ValueError, match="outside"):
        upload_media(warehouse, AUDIO, str(tmp_path))
