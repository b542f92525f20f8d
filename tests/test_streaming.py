"""Tests that stream output is independent of batching, restarts and replays. Data is synthetic."""

import re
import shutil
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from brandreel.analyses import (
    ANALYSES,
    AUDIO,
    COMPLIANCE,
    FILE_ANALYSES,
    MENTIONS,
    MODERATION,
    SENTIMENT,
    TRANSCRIPTION,
    TREND,
    VIDEO,
)
from brandreel.jobs.catalog import append_inserts, import_library, rebuild_catalog
from brandreel.models import Model
from brandreel.pacing import RateLimitPolicy, TemporaryError
from brandreel.plans import streams
from brandreel.plans.duckdb_sql import load_sql_statements
from brandreel.sources.library import Library
from brandreel.sources.table import Table
from brandreel.sources.warehouse import Warehouse
from brandreel.streaming import analyses, catalog
from brandreel.streaming.catalog import (
    stage_changes,
    sync_catalog,
    watch_folder,
    watch_stage,
)
from brandreel.streaming.running import await_next_batch, await_all_queries, start
from tests.builders import (
    timestamp_at,
    make_change_row,
    append_parquet_file,
    make_df,
    listing,
    results,
    write_library,
    write_tree,
)
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.fakes import stopping_at

INPUTS = {
    "stream_first_arrivals": ["stage_changes"],
    "stream_hourly_arrivals": ["stage_changes"],
    "stream_brand_stats": [SENTIMENT.table],
    "stream_release_decisions": [MODERATION.table, COMPLIANCE.table],
}


def test_sync_catalog_is_idempotent_on_full_change_feed_replay(
    spark, warehouse, tmp_path
):
    batches = [
        [
            make_change_row(5, "a"),
            make_change_row(5, "a"),
            make_change_row(6, "a", "DELETE"),
            make_change_row(7, "b", stage=AUDIO),
        ],
        [
            make_change_row(5, "a"),
            make_change_row(8, "a"),
            make_change_row(1, "late", hours=-9000),
        ],
    ]
    for batch in batches:
        append_parquet_file(tmp_path, "stage_changes", batch)
        changes_df = Library(spark, str(tmp_path)).stream("stage_changes")
        await_all_queries(sync_catalog(warehouse, VIDEO, changes_df, interval=None))

    without_checkpoints = Warehouse(spark, str(tmp_path / "restored"))
    shutil.copytree(
        warehouse.catalog(VIDEO).path, without_checkpoints.catalog(VIDEO).path
    )
    await_all_queries(
        sync_catalog(without_checkpoints, VIDEO, changes_df, interval=None)
    )
    for table in (warehouse.catalog(VIDEO), without_checkpoints.catalog(VIDEO)):
        assert collect_sorted_rows(table.read(), "change_id", "video_file.path") == [
            (1, "late"),
            (5, "a"),
            (8, "a"),
        ]


def test_small_batch_uses_broadcast_join_against_catalog(
    spark, warehouse, monkeypatch, capsys
):
    changes_df = make_df(
        spark, "stage_changes", [make_change_row(1, "a"), make_change_row(9, "b")]
    )
    append_inserts(warehouse, VIDEO, changes_df)
    monkeypatch.setattr(Table, "append", lambda _, df: df.explain())
    append_inserts(warehouse, VIDEO, changes_df)
    assert re.search(
        r"BroadcastHashJoin \[change_id.*LeftSemi", capsys.readouterr().out
    )


def test_writes_nothing_when_stage_has_no_inserts(spark, warehouse, tmp_path, calls):
    append_parquet_file(
        tmp_path,
        "stage_changes",
        [make_change_row(1, "a", "DELETE"), make_change_row(2, "b", stage=AUDIO)],
    )
    changes_df = Library(spark, str(tmp_path)).stream("stage_changes")
    await_all_queries(
        analyses.stream_arrivals_to_results(
            warehouse, VIDEO, changes_df, calls.models(), None
        )
    )
    assert not any(table.exists() for table in warehouse.tables())


@pytest.mark.parametrize("table", ["video_catalog", "transcriptions", MENTIONS.table])
def test_arrivals_stream_recovers_from_crash_at_any_write(
    spark, warehouse, tmp_path, calls, table
):
    append_parquet_file(
        tmp_path,
        "stage_changes",
        [
            make_change_row(1, "v"),
            make_change_row(2, "v"),
            make_change_row(3, "v", "DELETE"),
        ],
    )
    changes_df = Library(spark, str(tmp_path)).stream("stage_changes")

    def run_stream() -> None:
        await_all_queries(
            analyses.stream_arrivals_to_results(
                warehouse, VIDEO, changes_df, calls.models(), None
            )
        )

    with stopping_at(table), pytest.raises(StreamingQueryException):
        run_stream()
    run_stream()
    assert calls.counts() == {(analysis.name, "v"): 1 for analysis in ANALYSES}
    assert [warehouse.results(analysis).read().count() for analysis in ANALYSES] == [
        1
    ] * 6
    assert warehouse.catalog(VIDEO).read().count() == 2


def test_crash_between_transcripts_and_mentions_processes_each_file_once(
    spark, warehouse, calls
):
    rebuild_catalog(warehouse, AUDIO, listing(spark, "a", "a", "broken"))
    with stopping_at(MENTIONS.table), pytest.raises(StreamingQueryException):
        await_all_queries(
            analyses.stream_transcript_mentions(warehouse, AUDIO, calls.models(), None)
        )
    await_all_queries(
        analyses.stream_transcript_mentions(warehouse, AUDIO, calls.models(), None)
    )
    assert calls.counts() == {
        ("transcription", "a"): 1,
        ("transcription", "broken"): 1,
        ("mentions", "a"): 1,
    }


def test_analysis_pauses_independently_and_resumes_after_catalog_rebuild(
    spark, warehouse, calls
):
    def start_analysis(analysis, interval=None):
        return analyses.stream_analysis(warehouse, analysis, calls.model(), interval)

    rebuild_catalog(warehouse, VIDEO, listing(spark, "a"))
    await_all_queries(start_analysis(TREND))
    query = start_analysis(SENTIMENT, "100 milliseconds")
    try:
        append_inserts(
            warehouse,
            VIDEO,
            make_df(
                spark,
                "stage_changes",
                [make_change_row(1, "a"), make_change_row(2, "b")],
            ),
        )
        await_next_batch(query)
    finally:
        query.stop()
    assert set(calls.counts()) == {
        ("sentiment", "a"),
        ("sentiment", "b"),
        ("trend", "a"),
    }

    rebuild_catalog(warehouse, VIDEO, listing(spark, "a", "b", "c"))
    await_all_queries(start_analysis(SENTIMENT), start_analysis(TREND))
    assert calls.subjects() == ["a", "a", "b", "b", "c", "c"]


def test_watch_folder_emits_each_file_once_regardless_of_age(spark, tmp_path):
    root = tmp_path / "in [box]"
    table_path = str(tmp_path / "changes")
    write_tree(
        root,
        {
            "a.mp4": b"1",
            "x y/b #1%+é": b"22",
            "k=v/c": b"1",
            "empty": b"",
            "_t/d": b"1",
        },
        timestamp_at(0),
    )
    await_all_queries(
        watch_folder(spark, str(root), table_path, max_files_per_batch=2, interval=None)
    )
    write_tree(root, {"old.mp4": b"333", "a.mp4": b"changed"}, timestamp_at(-9000))
    await_all_queries(watch_folder(spark, str(root), table_path, interval=None))

    assert collect_sorted_rows(spark.read.parquet(table_path)) == [
        ("a.mp4", 1, timestamp_at(0), "INSERT"),
        ("k=v/c", 1, timestamp_at(0), "INSERT"),
        ("old.mp4", 3, timestamp_at(-9000), "INSERT"),
        ("x y/b #1%+é", 2, timestamp_at(0), "INSERT"),
    ]
    write_id_expr = r"regexp_extract(_metadata.file_name, r'part-\d+-(.{36})') AS write"
    batch_sizes_df = (
        spark.read.parquet(table_path)
        .selectExpr(write_id_expr)
        .groupBy("write")
        .count()
    )
    assert collect_sorted_rows(batch_sizes_df, "count") == [(1,), (1,), (2,)]

    row_counts = []
    writer = catalog.stream_media(spark, table_path).writeStream
    writer = writer.foreachBatch(
        lambda batch_df, _: row_counts.append(batch_df.count())
    )
    await_all_queries(start(writer, str(tmp_path / "checkpoint"), None))
    assert row_counts == [4]


def test_running_analysis_continues_after_catalog_rebuild(spark, warehouse, calls):
    rebuild_catalog(warehouse, VIDEO, listing(spark, "left before the start"))
    rebuild_catalog(warehouse, VIDEO, listing(spark, "a"))
    query = analyses.stream_analysis(
        warehouse, TREND, calls.model(), "200 milliseconds"
    )
    try:
        await_next_batch(query)
        rebuild_catalog(warehouse, VIDEO, listing(spark, "a", "missed"))
        await_next_batch(query)
        append_inserts(
            warehouse,
            VIDEO,
            make_df(spark, "stage_changes", [make_change_row(1, "uploaded")]),
        )
        await_next_batch(query)
    finally:
        query.stop()
    assert calls.subjects() == ["a", "missed", "uploaded"]


def test_shared_stream_reads_catalog_once(spark, warehouse, calls):
    catalog_path = rebuild_catalog(warehouse, VIDEO, listing(spark, "a", "b")).path
    with patch.object(Table, "read", autospec=True, side_effect=Table.read) as read_spy:
        await_all_queries(
            analyses.stream_analysis(warehouse, FILE_ANALYSES, calls.model(), None)
        )
    assert [call.args[0].path for call in read_spy.call_args_list].count(
        catalog_path
    ) == 1
    assert calls.counts() == {
        (analysis.name, path): 1 for analysis in FILE_ANALYSES for path in "ab"
    }


@pytest.mark.parametrize("huge", [False, True])
def test_shared_stream_output_matches_separate_streams(spark, tmp_path, request, huge):
    def run_and_collect(name, *groups):
        warehouse = Warehouse(spark, str(tmp_path / name))
        model = Model(lambda request: {})
        rows = [
            ("both", {}),
            ("both", None),
            ("one", "{broken"),
            ("late", {}),
            ("gone", {}),
        ]
        warehouse.results(SENTIMENT).append(results(spark, SENTIMENT, *rows))
        warehouse.results(TREND).append(results(spark, TREND, ("both", {})))
        rebuild_catalog(
            warehouse, VIDEO, listing(spark, "both", "one", "new", "new", "", None)
        )
        await_all_queries(
            *(
                analyses.stream_analysis(warehouse, group, model, None)
                for group in groups
            )
        )
        inserts = [
            make_change_row(1, "late"),
            make_change_row(2, "late"),
            make_change_row(3, "new"),
            make_change_row(4, None),
        ]
        append_inserts(warehouse, VIDEO, make_df(spark, "stage_changes", inserts))
        await_all_queries(
            *(
                analyses.stream_analysis(warehouse, group, model, None)
                for group in groups
            )
        )
        return [
            collect_sorted_rows(warehouse.results(analysis).read().drop(analysis.stamp))
            for analysis in (SENTIMENT, TREND)
        ]

    if huge:
        request.getfixturevalue("as_if_huge")
    shared_results = run_and_collect("shared", [SENTIMENT, TREND])
    assert shared_results == run_and_collect("separate", SENTIMENT, TREND)
    assert [row[0] for row in shared_results[1]] == [
        "",
        "both",
        "late",
        "new",
        "one",
        None,
        None,
    ]


def test_shared_stream_recovers_from_failed_write_and_model_outage(
    spark, warehouse, calls
):
    def raise_temporary_error(request):
        raise TemporaryError("busy")

    def run_stream(model):
        await_all_queries(
            analyses.stream_analysis(warehouse, [SENTIMENT, TREND], model, None)
        )

    rebuild_catalog(warehouse, VIDEO, listing(spark, "a"))
    with stopping_at(SENTIMENT.table), pytest.raises(StreamingQueryException):
        run_stream(calls.model())
    assert calls.counts() == {("trend", "a"): 1}
    run_stream(Model(raise_temporary_error, pacing=RateLimitPolicy(tries=1)))
    run_stream(calls.model())
    assert calls.counts() == {("trend", "a"): 1, ("sentiment", "a"): 1}


@pytest.mark.parametrize("huge", [False, True])
def test_every_run_backfills_mentions_for_stored_transcripts(
    spark, warehouse, tmp_path, calls, request, huge
):
    def store_transcript(path):
        transcript_df = results(spark, TRANSCRIPTION, (path, {"text": path}, 0, AUDIO))
        warehouse.results(TRANSCRIPTION, AUDIO).append(transcript_df)

    if huge:
        request.getfixturevalue("as_if_huge")
    store_transcript("older")
    append_parquet_file(
        tmp_path,
        "stage_changes",
        [make_change_row(1, "a", stage=AUDIO), make_change_row(2, "b", stage=AUDIO)],
    )
    changes_df = Library(spark, str(tmp_path)).stream("stage_changes")
    await_all_queries(
        analyses.stream_arrivals_to_results(
            warehouse, AUDIO, changes_df, calls.models(), None
        )
    )
    assert calls.subjects() == ["a", "a", "b", "b", "older"]

    for path in ("without", "without arrivals"):
        store_transcript(path)
        await_all_queries(
            analyses.stream_transcript_mentions(warehouse, AUDIO, calls.models(), None)
        )
        assert calls.subjects()[-1] == path
    assert max(calls.counts().values()) == 1


def test_watch_stage_adds_each_file_version_to_imported_catalog_once(spark, tmp_path):
    catalog_rows = [
        (path, VIDEO, path, 1, timestamp_at(0))
        for path in ("same", "same", "grows", "returns")
    ]
    export_dir = write_library(tmp_path / "exported", {"media_catalog": catalog_rows})
    import_library(
        Warehouse(spark, str(tmp_path / "tables")), Library(spark, export_dir), ()
    )
    changed_files = {"same": b"1", "grows": b"22", "new": b"1"}
    for index, files in enumerate(
        [changed_files, changed_files, changed_files | {"returns": b"1", "grows": b"1"}]
    ):
        root = write_tree(tmp_path / f"state {index}", files, timestamp_at(0))
        warehouse = Warehouse(spark, str(tmp_path / "tables"), {VIDEO: root})
        await_all_queries(watch_stage(warehouse, VIDEO, interval=None))
        await_all_queries(
            sync_catalog(
                warehouse, VIDEO, stage_changes(warehouse, VIDEO), interval=None
            )
        )

    change_rows = collect_sorted_rows(
        warehouse.changes(VIDEO).read(), "change_id", "action", "relative_path", "size"
    )
    assert [row[1:] for row in change_rows] == [
        *[("DELETE", "grows", 1), ("INSERT", "grows", 2), ("INSERT", "new", 1)],
        *[("DELETE", "returns", 1), ("DELETE", "grows", 2), ("INSERT", "grows", 1)],
        ("INSERT", "returns", 1),
    ]
    upload_counts_df = warehouse.catalog(VIDEO).read().groupBy("file_path").count()
    assert dict(collect_sorted_rows(upload_counts_df)) == {
        "same": 2,
        "grows": 3,
        "new": 1,
        "returns": 2,
    }


def test_report_stream_raises_when_source_is_rewritten(spark, warehouse, tmp_path):
    table = warehouse.results(SENTIMENT)
    table.append(
        results(spark, SENTIMENT, ("a", {"brands_detected": [{"brand_name": "Acme"}]}))
    )
    table.replace(table.read())
    warehouse.catalog(VIDEO).create_if_absent()
    stats_df = streams.stream_brand_stats(
        spark, warehouse.root, str(tmp_path / "stats")
    )
    assert collect_sorted_rows(stats_df, "detected_brand", "total_appearances") == [
        ("Acme", 1)
    ]

    table.replace(table.read())
    with pytest.raises(StreamingQueryException, match="was rewritten"):
        streams.stream_brand_stats(spark, warehouse.root, str(tmp_path / "stats"))


def test_state_partitions_apply_without_changing_session_conf(spark, odd_dir, tmp_path):
    table = catalog.hourly_arrivals_table(spark, str(tmp_path))
    original_conf = spark.conf.getAll
    changes_df = Library(spark, odd_dir).stream("stage_changes")
    await_all_queries(
        catalog.track_hourly_arrivals(changes_df, table, None, state_partitions=3)
    )
    assert len(list(Path(table.checkpoint, "state", "0").glob("[0-9]"))) == 3
    assert spark.conf.getAll == original_conf
    assert_matches_sql(
        table.read(), odd_dir, load_sql_statements()["stream_hourly_arrivals"]
    )


def test_changes_are_partially_deduplicated_before_shuffle(spark, tmp_path):
    append_parquet_file(
        tmp_path,
        "stage_changes",
        [make_change_row(1, "v")] * 30_000
        + [make_change_row(2, "v"), make_change_row(3, "w")],
    )
    changes_df = Library(spark, str(tmp_path)).stream("stage_changes")
    table = catalog.hourly_arrivals_table(spark, str(tmp_path / "hourly"))
    query = catalog.track_hourly_arrivals(changes_df, table, None, state_partitions=3)
    await_all_queries(query)
    state_operators = [
        op for progress in query.recentProgress for op in progress.stateOperators
    ]
    assert (
        0
        < sum(
            op.customMetrics.get("numDroppedDuplicateRows", 0) for op in state_operators
        )
        < 10
    )
    assert collect_sorted_rows(table.read(), "sum(inserts)") == [(3,)]
