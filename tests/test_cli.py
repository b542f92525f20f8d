"""End-to-end CLI tests, from raw media files to reports. The recordings are synthetic."""

import re
import sys
from types import SimpleNamespace

import pytest

from brandreel.cli import main
from tests.builders import wav, write_tree
from tests.comparison import collect_sorted_rows


@pytest.fixture
def run(spark, calls, monkeypatch):
    monkeypatch.setitem(
        sys.modules, "own_models", SimpleNamespace(MODELS=calls.models())
    )
    return lambda *args: main(list(map(str, args)), spark)


def test_warehouse_commands_end_to_end(spark, run, calls, tmp_path, capsys):
    video_dir = tmp_path / "videos"
    warehouse = tmp_path / "warehouse"
    job_args = (warehouse, "--models", "own_models:MODELS")

    write_tree(video_dir, {"ann/a.mp4": b"1", "broken.mp4": b"1"})
    run("load", *job_args, "--video", video_dir)
    write_tree(video_dir, {"ann/b.mp4": b"1"})
    run("watch", *job_args, "--video", video_dir, "--once")
    write_tree(video_dir, {"ann/c.mp4": b"1"})
    run("watch", *job_args, "--video", video_dir, "--once", "--independent")
    run("analyze", *job_args, "--only", "mentions")
    run("drain", *job_args, "trend", "--batch-size", 10)
    assert calls.subjects() == sorted(
        [f"ann/{name}.mp4" for name in "abc"] * 6 + ["broken.mp4"] * 5
    )

    run("retry", *job_args, "--video", video_dir)
    assert calls.subjects().count("broken.mp4") == 10
    run("compact", warehouse)
    assert "generation=0" in capsys.readouterr().out

    run("dashboard", warehouse, tmp_path / "dashboard")
    run("query", warehouse, "video_combined_view", "--output", tmp_path / "combined")
    combined_df = spark.read.parquet(str(tmp_path / "combined"))
    assert collect_sorted_rows(combined_df, "file_name", "trend_error IS NULL") == [
        ("a.mp4", True),
        ("b.mp4", True),
        ("broken.mp4", False),
        ("c.mp4", True),
    ]

    updated_video_dir = write_tree(tmp_path / "later", {"ann/a.mp4": b"22"})
    run("reanalyze", *job_args, "--video", updated_video_dir)
    assert calls.subjects().count("ann/a.mp4") == 12
    run("purge", warehouse, "--video", updated_video_dir)
    assert re.search(r"media_catalog *\|video\|3 ", capsys.readouterr().out)


def test_chunk(run, tmp_path, capsys):
    root = write_tree(tmp_path / "raw", {"talk.wav": wav(bytes(30_000))})
    run("chunk", root, "--pattern", "*.wav", "--tool", "wav", "--max-mib", 0.01)
    assert "chunks/talk_chunk_003.wav" in capsys.readouterr().out


def test_import(run, odd_dir, tmp_path, capsys):
    run("import", tmp_path / "warehouse", odd_dir)
    outputs = []
    for library in (odd_dir, tmp_path / "warehouse"):
        run("query", library, "top_brands")
        outputs.append(capsys.readouterr().out)
    assert outputs[0] == outputs[1] and "Acme" in outputs[0]


def test_upload_to_brand_metrics_on_sharded_warehouse(
    run, calls, empty_dir, tmp_path, capsys
):
    warehouse = tmp_path / "warehouse"
    stage_args = ("--audio", tmp_path / "stage")
    source_dir = write_tree(tmp_path / "raw", {"talk.wav": wav(bytes(15_000))})
    run("organize", empty_dir, warehouse, "--shards", 2)
    run(
        "upload",
        warehouse,
        source_dir,
        *stage_args,
        "--pattern",
        "*.wav",
        "--interval",
        0,
    )
    run("recut", warehouse, *stage_args, "--tool", "wav", "--max-mib", 0.01)
    assert "_chunk_001.wav" in capsys.readouterr().out
    run("analyze", warehouse, "--models", "own_models:MODELS", "--until-done")
    assert len(calls.subjects()) == 6
    run("figures", warehouse, tmp_path / "figures", "--once")
    assert "top_rank" in capsys.readouterr().out
