"""Tests for streaming brand metrics with retractions and pending transcripts. Data is synthetic."""

import time
from dataclasses import replace
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from brandreel.analyses import AUDIO, MENTIONS, SENTIMENT, TRANSCRIPTION, VIDEO
from brandreel.jobs import enrichment
from brandreel.jobs.catalog import append_inserts, rebuild_catalog
from brandreel.jobs.maintenance import purge_deleted
from brandreel.jobs.rewriting import replace_file_rows
from brandreel.models import Model
from brandreel.operators.answers import get_best_rows, select_answers
from brandreel.operators.dashboard import brand_stats
from brandreel.operators.views import BRAND_SENTIMENT_FLAT
from brandreel.pacing import RateLimitPolicy, TemporaryError
from brandreel.sources.table import KeyedTable, Table
from brandreel.sources.warehouse import Warehouse
from brandreel.streaming import reports
from brandreel.streaming.analyses import stream_transcript_mentions
from brandreel.streaming.following import ChangeBatch, add_to_sums, stream_table_changes
from brandreel.streaming.running import await_all_queries, start
from brandreel.streaming.waiting import stream_pending_files
from tests.builders import timestamp_at, make_change_row, make_df, listing, results
from tests.comparison import collect_sorted_rows
from tests.fakes import SimulatedCrash


def make_sentiment_answer(*brands, sentiment="positive"):
    return {
        "brands_detected": [
            {"brand_name": brand, "sentiment": sentiment} for brand in brands
        ]
    }


def replace_answer(table, path, *answers):
    files_df = make_df(table.spark, "file_path string", [(path,)])
    replace_file_rows(
        table,
        files_df,
        1,
        results(table.spark, SENTIMENT, *((path, answer) for answer in answers)),
    )


def assert_counts_up_to_date(table, counts_table):
    expected_df = brand_stats(BRAND_SENTIMENT_FLAT.of(table.read()))
    assert collect_sorted_rows(
        reports.compute_brand_metrics(counts_table).drop("top_rank")
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("shards", [None, 3])
def test_streaming_metrics_match_full_recompute_after_each_change(
    spark, tmp_path, shards
):
    warehouse = Warehouse(spark, str(tmp_path / "tables [1]"), shards=shards)
    table = warehouse.results(SENTIMENT)
    counts_table = reports.brand_counts_table(spark, f"{tmp_path}/f")
    rows = [
        ("a", make_sentiment_answer("Acme", "Acme", None)),
        ("b", make_sentiment_answer("Bolt")),
        *[("c", make_sentiment_answer("Acme"))] * 2,
    ]
    existing_files_df = listing(spark, "a", "c", "d").selectExpr(
        "*", "'video' AS stage"
    )
    mutations = [
        lambda: table.append(results(spark, SENTIMENT, *rows, ("d", "{broken"))),
        lambda: replace_answer(
            table, "a", make_sentiment_answer("Acme", "Zembla", sentiment="negative")
        ),
        lambda: purge_deleted(warehouse, existing_files_df, [VIDEO]),
        lambda: table.replace(get_best_rows(table.read(), SENTIMENT)),
        lambda: table.append(
            results(spark, SENTIMENT, ("e", make_sentiment_answer("Bolt", None)))
        ),
    ]
    query = reports.maintain_brand_counts(table, counts_table, "100 milliseconds")
    try:
        for mutate in mutations:
            mutate()
            query.processAllAvailable()
            assert_counts_up_to_date(table, counts_table)
    finally:
        query.stop()
    assert collect_sorted_rows(
        reports.compute_brand_metrics(counts_table), "top_rank", "detected_brand"
    ) == [(1, "Acme"), (2, "Bolt"), (3, "Zembla"), (4, None)]


def test_batch_replay_is_idempotent(spark, warehouse, tmp_path):
    table = warehouse.results(SENTIMENT)
    counts_table = reports.brand_counts_table(spark, f"{tmp_path}/f")
    counts_table.fold_every, original_upsert = 2, KeyedTable.upsert

    def upsert_then_crash(*args):
        original_upsert(*args)
        raise SimulatedCrash

    for brand in ("Acme", "Bolt"):
        table.append(
            results(spark, SENTIMENT, (brand, make_sentiment_answer(brand, "Zembla")))
        )
        replace_answer(
            table, "Acme", make_sentiment_answer(brand), make_sentiment_answer("Zembla")
        )
        with patch.object(KeyedTable, "upsert", upsert_then_crash):
            with pytest.raises(StreamingQueryException):
                await_all_queries(
                    reports.maintain_brand_counts(table, counts_table, None)
                )
        await_all_queries(reports.maintain_brand_counts(table, counts_table, None))
        assert_counts_up_to_date(table, counts_table)


def test_change_stream_emits_only_changed_rows_and_skips_empty_batches(
    spark, warehouse, tmp_path
):
    table, batches = warehouse.results(SENTIMENT), []

    def run_stream():
        def record_batch(batch):
            batches.append(
                (
                    batch.starts_over,
                    collect_sorted_rows(batch.rows, "file_path", "sign"),
                )
            )

        await_all_queries(
            stream_table_changes(
                table, str(tmp_path / "checkpoint"), record_batch, None
            )
        )

    table.replace(results(spark, SENTIMENT, ("a", {}), ("b", {})))
    run_stream()
    replace_answer(table, "a", {})
    table.append(results(spark, SENTIMENT, ("c", {})))
    replace_answer(table, "c")
    run_stream()
    run_stream()
    assert batches == [
        (True, [("a", 1), ("b", 1)]),
        (False, [("a", -1), ("a", 1), ("c", -1), ("c", 1)]),
    ]


def test_stored_sums_are_filtered_to_changed_keys_before_shuffle(
    spark, tmp_path, capsys
):
    schema = "brand string, total bigint"
    sums_table = KeyedTable(spark, str(tmp_path), schema, ["brand"])
    sums_table.upsert(make_df(spark, schema, [("Acme", 1), ("Bolt", 2), (None, 3)]), 0)
    deltas_df = make_df(spark, schema, [("Acme", 1), ("Acme", -1), (None, 4)])
    with patch.object(sums_table, "upsert") as mock_upsert:
        add_to_sums(sums_table, deltas_df, ChangeBatch(deltas_df, 1, starts_over=False))
    upserted_df, _ = mock_upsert.call_args.args
    upserted_df.explain()
    assert "max_by" not in capsys.readouterr().out.split("LeftSemi")[1]
    assert collect_sorted_rows(upserted_df, "brand", "total") == [(None, 7)]


def store(warehouse, analysis, *paths):
    results_df = results(
        warehouse.spark, analysis, *((path, {"text": path}, 0, AUDIO) for path in paths)
    )
    warehouse.results(analysis, AUDIO).append(results_df)


def run_and_count_pending_files(warehouse, models):
    """Run the mentions stream once and return the number of files left in its state store."""
    query = stream_transcript_mentions(
        warehouse, AUDIO, models, None, first_reminder_s=0.1
    )
    await_all_queries(query)
    time.sleep(0.4)
    return query.lastProgress.stateOperators[0].numRowsTotal


def test_state_tracks_pending_files_and_idle_sweep_reads_no_tables(warehouse, calls):
    def raise_temporary_error(request):
        raise TemporaryError("busy")

    failing_models = replace(
        calls.models(),
        text=Model(raise_temporary_error, pacing=RateLimitPolicy(tries=1)),
    )
    assert run_and_count_pending_files(warehouse, calls.models()) == 0
    store(
        warehouse, TRANSCRIPTION, "waits", "waits", "answered at once", "answered later"
    )
    store(warehouse, MENTIONS, "answered at once")
    assert run_and_count_pending_files(warehouse, failing_models) == 2

    store(warehouse, MENTIONS, "answered later")
    assert run_and_count_pending_files(warehouse, calls.models()) == 1
    assert calls.subjects() == ["waits"]
    with patch.object(Table, "read", autospec=True, side_effect=Table.read) as read_spy:
        query = stream_transcript_mentions(warehouse, AUDIO, calls.models(), None)
        read_spy.reset_mock()
        await_all_queries(query)
    assert [Path(call.args[0].path).name for call in read_spy.call_args_list] == []
    assert query.lastProgress.stateOperators[0].numRowsTotal == 0


def emitted_by_a_run(warehouse, **settings):
    """Run the pending-files stream once; return its (path, reminder) pairs and state row count."""
    tables = (
        warehouse.results(analysis, AUDIO) for analysis in (TRANSCRIPTION, MENTIONS)
    )
    pending_df = stream_pending_files(
        *(table.stream_generations() for table in tables), **settings
    )
    emitted = []
    writer = pending_df.writeStream.foreachBatch(
        lambda batch_df, _: emitted.extend(
            collect_sorted_rows(batch_df, "file_path", "reminder")
        )
    )
    await_all_queries(query := start(writer, warehouse.checkpoint("waiting"), None))
    return sorted(emitted), query.lastProgress.stateOperators[0].numRowsTotal


def test_large_backlog_uses_far_fewer_state_rows_than_files(warehouse):
    paths = sorted(f"file {number}" for number in range(20_000))
    store(warehouse, TRANSCRIPTION, *paths)
    store(warehouse, MENTIONS, *paths[:1000])
    emitted, num_state_rows = emitted_by_a_run(warehouse)
    assert emitted == [(path, 0) for path in paths[1000:]]
    assert num_state_rows < len(paths) / 4


def test_files_in_same_bucket_track_answers_and_reminders_independently(warehouse):
    run_stream = partial(
        emitted_by_a_run, warehouse, first_reminder_s=0.001, reminders=2, buckets=1
    )
    store(warehouse, TRANSCRIPTION, "patient")
    assert run_stream(first_reminder_s=3600) == ([("patient", 0)], 1)
    store(warehouse, TRANSCRIPTION, "a", "b", "c")
    assert run_stream() == ([("a", 0), ("b", 0), ("c", 0)], 1)
    store(warehouse, MENTIONS, "b", "never waited")
    store(warehouse, TRANSCRIPTION, "c")
    assert run_stream() == ([("a", 1), ("c", 0)], 1)
    assert run_stream() == ([("a", 2), ("c", 1)], 1)
    store(warehouse, MENTIONS, "patient")
    assert run_stream() == ([("c", 2)], 0)


def test_file_is_reprocessed_after_its_mentions_are_deleted(warehouse, calls):
    store(warehouse, TRANSCRIPTION, "a")
    store(warehouse, MENTIONS, "a")
    run_and_count_pending_files(warehouse, calls.models())
    mentions_table = warehouse.results(MENTIONS, AUDIO)
    mentions_table.replace(mentions_table.read().where("file_path != 'a'"))
    run_and_count_pending_files(warehouse, calls.models())
    assert calls.subjects() == ["a"]


@pytest.mark.parametrize("shards", [None, 2])
def test_incremental_sweep_processes_only_new_transcripts(
    spark, tmp_path, calls, shards
):
    def raise_temporary_error(request):
        raise TemporaryError("busy")

    def sweep_and_get_scanned_files(model):
        with patch.object(
            enrichment, "extract_mentions", wraps=enrichment.extract_mentions
        ) as extract_spy:
            enrichment.sweep_mentions(warehouse, model, AUDIO)
        return [
            call.args[-1] and collect_sorted_rows(call.args[-1].files)
            for call in extract_spy.call_args_list
        ]

    warehouse = Warehouse(spark, str(tmp_path / "tables [1]"), shards=shards)
    full_scan = [None]
    store(warehouse, TRANSCRIPTION, "old")
    assert sweep_and_get_scanned_files(calls.model()) == full_scan
    store(warehouse, TRANSCRIPTION, "new", "new")
    assert sweep_and_get_scanned_files(
        Model(raise_temporary_error, pacing=RateLimitPolicy(tries=1))
    ) == [[("new",)]]
    assert sweep_and_get_scanned_files(calls.model()) == [[("new",)]]
    assert sweep_and_get_scanned_files(calls.model()) == []

    deleted_files_df = make_df(spark, "file_path string", [("old",)])
    replace_file_rows(warehouse.results(MENTIONS, AUDIO), deleted_files_df, 1)
    assert sweep_and_get_scanned_files(calls.model()) == full_scan
    assert calls.subjects() == ["new", "old", "old"]


@pytest.mark.parametrize("shards", [None, 2])
def test_rebuilt_catalog_is_transcribed_without_streaming_its_rows(
    spark, tmp_path, calls, shards
):
    def run_and_count_catalog_input_rows():
        await_all_queries(
            query := stream_transcript_mentions(warehouse, AUDIO, calls.models(), None)
        )
        sources = (
            source for progress in query.recentProgress for source in progress.sources
        )
        return sum(
            source.numInputRows
            for source in sources
            if "audio_catalog" in source.description
        )

    warehouse = Warehouse(spark, str(tmp_path / "tables [1]"), shards=shards)
    for paths in (["a"], ["a", "missed", "missed"]):
        rebuild_catalog(warehouse, AUDIO, listing(spark, *paths))
        assert run_and_count_catalog_input_rows() == 0
    append_inserts(
        warehouse,
        AUDIO,
        make_df(spark, "stage_changes", [make_change_row(1, "uploaded")]),
    )
    assert run_and_count_catalog_input_rows() == 1
    assert calls.subjects() == ["a", "a", "missed", "missed", "uploaded", "uploaded"]


def make_arrivals(spark, *paths):
    return enrichment.FileBatch(
        make_df(spark, "file_path string", zip(paths)), len(paths)
    )


def test_file_batch_sweep_joins_transcripts_and_mentions_once(spark, warehouse, calls):
    store(warehouse, TRANSCRIPTION, "answered", "waits")
    store(warehouse, MENTIONS, "answered")
    file_batch = make_arrivals(spark, "answered", "waits")
    df_class = type(spark.range(0))
    with patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as checkpoint_spy:
        enrichment.extract_mentions(warehouse, calls.model(), AUDIO, file_batch)
    reads_mentions_table = [
        any(MENTIONS.table in file for file in call.args[0].inputFiles())
        for call in checkpoint_spy.call_args_list
    ]
    assert reads_mentions_table == [True, False]
    assert calls.subjects() == ["waits"]


@pytest.mark.parametrize("huge", [False, True])
def test_file_batch_sweep_uses_earliest_successful_transcripts(
    spark, warehouse, calls, request, huge
):
    if huge:
        request.getfixturevalue("as_if_huge")
    table = warehouse.results(TRANSCRIPTION, AUDIO)
    busy_error = {"error": "busy"}
    older_rows = [
        ("twice", {"text": "first"}, 1),
        ("failed", busy_error, 0),
        ("recovered", busy_error, 0),
    ]
    newer_rows = [("twice", {"text": "second"}, 2)] * 2 + [
        ("recovered", {"text": "again"}, 3)
    ]
    edge_case_rows = [
        ("", {"text": "blank path"}, 4),
        ("mute", {"text": None}, 5),
        ("answered", {}, 6),
    ]
    for rows in (older_rows, newer_rows + edge_case_rows):
        table.append(results(spark, TRANSCRIPTION, *((*row, AUDIO) for row in rows)))
    table.append(
        make_df(
            spark,
            TRANSCRIPTION.table,
            [(None, AUDIO, None, '{"text":"x"}', timestamp_at(7))],
        )
    )
    store(warehouse, MENTIONS, "answered", "answered")
    file_batch = make_arrivals(
        spark, "twice", "failed", "recovered", "", "mute", "answered", "absent", None
    )

    run_reports = [
        enrichment.extract_mentions(warehouse, calls.model(), AUDIO, file_batch)
        for _ in range(2)
    ]

    assert [report.appended for report in run_reports] == [4, 0]
    assert calls.subjects() == ["again", "blank path", "first"]
    columns = ("file_path", "payload.transcript_summary", "transcribed_at")
    mentions_df = select_answers(
        warehouse.results(MENTIONS, AUDIO).read(), MENTIONS, *columns
    )
    assert collect_sorted_rows(mentions_df.where("file_path != 'answered'")) == [
        ("", "blank path", timestamp_at(4)),
        ("mute", None, timestamp_at(5)),
        ("recovered", "again", timestamp_at(3)),
        ("twice", "first", timestamp_at(1)),
    ]
