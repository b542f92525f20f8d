"""Tests that incremental analyses avoid duplicate model calls. Files and answers are synthetic."""

import os
import threading
import time
from dataclasses import replace
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext

from brandreel.analyses import (
    ANALYSES,
    AUDIO,
    COMPLIANCE,
    MENTIONS,
    MODERATION,
    SENTIMENT,
    STAGES,
    TRANSCRIPTION,
    TREND,
    VIDEO,
)
from brandreel.functions.paths import build_file_handle
from brandreel.jobs import redo
from brandreel.jobs.catalog import rebuild_catalog
from brandreel.jobs.cycle import CycleError, run_initial_load, run_cycle
from brandreel.jobs.enrichment import analyze_files, drain_backlog, extract_mentions
from brandreel.jobs.redo import reanalyze_replaced, retry_failed
from brandreel.media.files import MediaFile
from brandreel.models import Model, ModelRequest
from brandreel.operators import inference
from brandreel.operators.answers import select_answers
from brandreel.shapes import INTEGER, STRING, record
from tests.builders import timestamp_at, make_df, listing, results, write_tree
from tests.comparison import collect_sorted_rows
from tests.fakes import SimulatedCrash, stopping_at

BRAND_COLUMNS = ("file_path", "payload.primary_brand", "error")


def read_stored_answers(warehouse, analysis, *columns, stage=VIDEO):
    return collect_sorted_rows(
        select_answers(warehouse.results(analysis, stage).read(), analysis, *columns)
    )


def test_analyzes_only_files_without_results_exactly_once(spark, warehouse, calls):
    rebuild_catalog(
        warehouse, VIDEO, listing(spark, "new", "done", "failed", "new", "broken")
    )
    existing_df = results(spark, SENTIMENT, ("done", None), ("failed", {"error": ""}))
    warehouse.results(SENTIMENT).append(existing_df)

    first_run, second_run = (
        analyze_files(warehouse, SENTIMENT, calls.model()) for _ in range(2)
    )

    assert calls.subjects() == ["broken", "new"]
    assert (first_run.appended, first_run.failed, second_run.appended) == (2, 1, 0)
    assert read_stored_answers(
        warehouse, SENTIMENT, *BRAND_COLUMNS, "ingested_at", "analyzed_at"
    ) == [
        ("broken", None, "OSError: cannot decode", timestamp_at(4), first_run.run_at),
        ("done", None, None, timestamp_at(0), timestamp_at(0)),
        ("failed", None, "", timestamp_at(0), timestamp_at(0)),
        ("new", "new", None, timestamp_at(0), first_run.run_at),
    ]


def test_task_retry_writes_one_row_per_file(spark, warehouse):
    def crash_on_first_attempt(request):
        if request.file.path == "7" and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return {"primary_brand": request.file.path}

    paths = [str(number) for number in range(30)]
    rebuild_catalog(warehouse, VIDEO, listing(spark, *paths))
    assert analyze_files(
        warehouse, SENTIMENT, Model(crash_on_first_attempt)
    ).appended == len(paths)
    assert read_stored_answers(warehouse, SENTIMENT, *BRAND_COLUMNS) == [
        (path, path, None) for path in sorted(paths)
    ]


def test_failed_job_keeps_results_of_completed_tasks(spark, warehouse, calls):
    def crash_on_one_file(request):
        if request.file.path == "7":
            time.sleep(2)
            os._exit(1)
        return {"primary_brand": request.file.path}

    paths = [str(number) for number in range(30)]
    rebuild_catalog(warehouse, VIDEO, listing(spark, *paths))
    with pytest.raises(Py4JJavaError):
        analyze_files(warehouse, SENTIMENT, Model(crash_on_one_file))
    committed_paths = {
        path for (path,) in read_stored_answers(warehouse, SENTIMENT, "file_path")
    }

    analyze_files(warehouse, SENTIMENT, calls.model())
    assert committed_paths and calls.subjects() == sorted(set(paths) - committed_paths)
    assert read_stored_answers(warehouse, SENTIMENT, *BRAND_COLUMNS) == [
        (path, path, None) for path in sorted(paths)
    ]


def test_mentions_use_earliest_successful_transcript(spark, warehouse, calls):
    transcripts = [
        ("a", {"value": {"text": "partial"}, "error": ""}, 0),
        ("a", {"text": "first"}, 1),
        ("a", {"text": "again"}, 2),
        ("silent", {"text": None}, 3),
        ("failed", {"error": "busy"}, 4),
    ]
    warehouse.results(TRANSCRIPTION).append(results(spark, TRANSCRIPTION, *transcripts))
    for _ in range(2):
        extract_mentions(warehouse, calls.model(), VIDEO)
    assert calls.subjects() == ["first"]
    columns = ("file_path", "payload.transcript_summary", "error", "transcribed_at")
    assert read_stored_answers(warehouse, MENTIONS, *columns) == [
        ("a", "first", None, timestamp_at(1)),
        ("silent", None, None, timestamp_at(3)),
    ]


def test_initial_load_is_idempotent_with_six_calls_per_video_and_two_per_audio(
    spark, warehouse, calls
):
    listings = {
        VIDEO: listing(spark, "v", "broken v"),
        AUDIO: listing(spark, "a", "broken a"),
    }
    reports = run_initial_load(warehouse, listings, calls.models())
    rows_before_rerun = [
        collect_sorted_rows(table.read()) for table in warehouse.tables()
    ]
    rerun_reports = run_initial_load(warehouse, listings, calls.models())

    assert calls.subjects() == ["a"] * 2 + ["broken a"] + ["broken v"] * 5 + ["v"] * 6
    assert [
        (report.appended, report.failed) for report in reports if report.stage == AUDIO
    ] == [(1, 0), (2, 1)]
    assert [report.appended for report in rerun_reports] == [0] * 8
    assert [
        collect_sorted_rows(table.read()) for table in warehouse.tables()
    ] == rows_before_rerun
    assert spark.table("video_combined_view").count() == 2


def test_failed_analysis_does_not_block_others_and_completes_next_cycle(
    spark, warehouse, calls
):
    rebuild_catalog(warehouse, VIDEO, listing(spark, "v"))
    with stopping_at(TREND.table, f"video_{MENTIONS.table}"), pytest.raises(
        CycleError
    ) as exc_info:
        run_cycle(warehouse, calls.models())
    assert set(exc_info.value.problems) == {("trend", VIDEO), ("mentions", VIDEO)}
    assert sum(report.appended for report in exc_info.value.reports) == 4

    resumed_reports = run_cycle(warehouse, calls.models())
    assert [report.analysis for report in resumed_reports if report.appended] == [
        "mentions",
        "trend",
    ]
    assert calls.counts() == {(analysis.name, "v"): 1 for analysis in ANALYSES}


def test_cycle_can_stop_between_writes(spark, warehouse, calls):
    rebuild_catalog(warehouse, AUDIO, listing(spark, "a"))
    run_cycle(
        warehouse, calls.models(), stop_before=lambda analysis: analysis is MENTIONS
    )
    assert calls.counts() == {("transcription", "a"): 1}


def test_interrupted_drain_keeps_committed_batches(spark, warehouse, calls):
    rebuild_catalog(warehouse, VIDEO, listing(spark, "e", "d", "c", "b", "a"))
    with stopping_at(SENTIMENT.table, after=1), pytest.raises(SimulatedCrash):
        drain_backlog(warehouse, SENTIMENT, calls.model(), batch_size=2)
    assert read_stored_answers(warehouse, SENTIMENT, "file_path") == [("d",), ("e",)]

    reports = drain_backlog(warehouse, SENTIMENT, calls.model(), batch_size=2)
    assert [report.appended for report in reports] == [2, 1]
    assert calls.subjects() == ["a", "b", "c", "d", "e"]


def test_retry_replaces_only_listed_files_with_no_successful_result(
    spark, warehouse, calls
):
    busy_error = {"error": "busy"}
    rows = [
        ("a", busy_error),
        ("a", "{"),
        ("broken", busy_error),
        ("mixed", busy_error),
        ("mixed", None),
        ("gone", busy_error),
    ]
    warehouse.results(COMPLIANCE).append(results(spark, COMPLIANCE, *rows))
    files_df = listing(spark, "a", "broken", "mixed", "new")

    retried_df = retry_failed(warehouse, COMPLIANCE, calls.model(), files_df)

    assert collect_sorted_rows(retried_df) == [("a", 2, False), ("broken", 1, True)]
    assert calls.subjects() == ["a", "broken"]
    assert read_stored_answers(warehouse, COMPLIANCE, "file_path", "error") == [
        ("a", None),
        ("broken", "OSError: cannot decode"),
        ("gone", "busy"),
        ("mixed", "busy"),
        ("mixed", None),
    ]


def test_interrupted_retry_resumes_without_data_loss_or_extra_calls(
    spark, warehouse, calls
):
    files_df = listing(spark, "a", "broken")
    busy_error = {"error": "busy"}
    warehouse.results(SENTIMENT).append(
        results(spark, SENTIMENT, ("a", busy_error), ("broken", busy_error))
    )
    with stopping_at(SENTIMENT.table, write="replace"), pytest.raises(SimulatedCrash):
        retry_failed(warehouse, SENTIMENT, calls.model(), files_df)
    assert read_stored_answers(warehouse, SENTIMENT, "error") == [("busy",)] * 2

    retry_failed(warehouse, SENTIMENT, calls.model(), files_df)
    assert read_stored_answers(warehouse, SENTIMENT, *BRAND_COLUMNS) == [
        ("a", "a", None),
        ("broken", None, "OSError: cannot decode"),
    ]
    assert calls.subjects() == ["a", "broken"]


@pytest.mark.parametrize("stop", [MENTIONS.table, TRANSCRIPTION.table])
def test_reanalysis_updates_transcripts_and_mentions_after_crash(
    spark, warehouse, calls, stop
):
    stale_payload = {"text": "old", "transcript_summary": "old"}
    rows = [
        (path, stale_payload, 0, AUDIO)
        for path in ("same", "new", "new", "broken", "gone")
    ]
    for analysis in (TRANSCRIPTION, MENTIONS):
        warehouse.results(analysis, AUDIO).append(results(spark, analysis, *rows))
    files_df = listing(spark, "same", "new", "broken", "unseen").selectExpr(
        "*", "'audio' AS stage"
    )

    with stopping_at(stop, write="replace"), pytest.raises(SimulatedCrash):
        reanalyze_replaced(warehouse, files_df, calls.models())
    report_df = reanalyze_replaced(warehouse, files_df, calls.models())

    assert collect_sorted_rows(report_df, "file_path", "analysis", "outcome") == [
        ("broken", "mentions", "absent"),
        ("broken", "transcription", "failed"),
        ("new", "mentions", "answered"),
        ("new", "transcription", "answered"),
    ]
    assert read_stored_answers(
        warehouse, MENTIONS, "file_path", "payload.transcript_summary", stage=AUDIO
    ) == [("gone", "old"), ("new", "new"), ("same", "old")]
    assert calls.subjects() == ["broken", "new", "new"]


def test_stage_listing_is_computed_once_for_all_analyses(spark, warehouse, calls):
    files_df = listing(spark, "a").selectExpr("*", "'video' AS stage")
    with patch.object(
        redo, "first_uploads", wraps=redo.first_uploads
    ) as first_uploads_spy:
        assert (
            collect_sorted_rows(reanalyze_replaced(warehouse, files_df, calls.models()))
            == []
        )
    assert first_uploads_spy.call_count == len(STAGES)


@pytest.mark.parametrize("huge", [False, True])
def test_each_analysis_reprocesses_its_own_stale_files(
    spark, warehouse, calls, request, huge
):
    if huge:
        request.getfixturevalue("as_if_huge")
    result_times = {
        TREND: [
            ("a", 0),
            ("a", 0),
            ("b", 0),
            ("b", 5),
            ("twice", 2),
            ("", 0),
            ("no time", 0),
        ],
        COMPLIANCE: [
            ("a", 5),
            ("b", 4),
            ("b", None),
            ("twice", 0),
            ("no size", 0),
            (None, 0),
        ],
        MODERATION: [("a", None)],
    }
    for analysis, rows in result_times.items():
        result_rows = [
            (path, "", "{}", None if hour is None else timestamp_at(hour))
            for path, hour in rows
        ]
        warehouse.results(analysis).append(make_df(spark, analysis.table, result_rows))
    versions = [
        (path, 100, timestamp_at(5)) for path in ("a", "b", "twice", "twice", "", None)
    ]
    versions += [
        ("twice", 100, timestamp_at(1)),
        ("no time", 100, None),
        ("no size", None, timestamp_at(5)),
    ]
    files_df = make_df(
        spark, "stage_files", ((path, VIDEO, *rest) for path, *rest in versions)
    )

    report_df = reanalyze_replaced(warehouse, files_df, calls.models())

    assert collect_sorted_rows(
        report_df, "analysis", "file_path", "replaced_rows", "outcome"
    ) == [
        ("compliance", "b", 2, "answered"),
        ("compliance", "no size", 1, "absent"),
        ("compliance", "twice", 1, "answered"),
        ("trend", "", 1, "answered"),
        ("trend", "a", 2, "answered"),
    ]
    assert calls.subjects() == ["", "a", "b", "no size", "twice"]
    assert [
        warehouse.results(analysis).read().count() for analysis in result_times
    ] == [6, 4, 1]


def test_model_request_includes_file_prompt_schema_and_options(spark, tmp_path):
    def echo_request(request):
        with request.file.open() as stream:
            note = f"{request.prompt} {request.options['tone']} {request.schema['required']}"
            return {"size": len(stream.read()), "note": note}

    root = write_tree(tmp_path, {"x y/b #1%+é.mp4": b"abc"})
    files_df = listing(spark, "x y/b #1%+é.mp4", "absent").withColumn(
        "file", build_file_handle(root, "relative_path")
    )
    schema = record(size=INTEGER, note=STRING)
    model = Model(echo_request, {"tone": "dry"})
    answers_df = inference.complete_media(files_df, "file", "Describe.", schema, model)
    assert collect_sorted_rows(answers_df, "payload.*", "error IS NULL") == [
        (3, "Describe. dry ['size', 'note']", True),
        (None, None, False),
    ]


def test_referencing_multiple_answer_fields_calls_model_once_per_row(spark, calls):
    files_df = listing(spark, "a", "b").withColumn(
        "file", build_file_handle("/stage", "relative_path")
    )
    answers_df = inference.transcribe(files_df, "file", calls.model())
    filtered_df = answers_df.where(
        "payload.text = 'a' AND error IS NULL AND document IS NOT NULL"
    )
    assert collect_sorted_rows(filtered_df, "payload.text", "error") == [("a", None)]
    assert calls.subjects() == ["a", "b"]


def test_invalid_json_responses_become_errors(spark):
    responses = {
        "prose": "Sorry.",
        "set": {"note": {1}},
        "nan": {"note": float("nan")},
        "text": '{"note":"ok"}',
    }
    prompts_df = make_df(spark, "prompt string", zip([*responses, None]))
    model = Model(lambda request: responses[request.prompt])
    answers_df = inference.complete_text(
        prompts_df, "prompt", record(note=STRING), model
    )
    assert collect_sorted_rows(
        answers_df, "prompt", "payload.note", "error IS NOT NULL"
    ) == [
        ("nan", None, True),
        ("prose", None, True),
        ("set", None, True),
        ("text", "ok", False),
        (None, None, False),
    ]


def test_model_udf_is_callable_from_sql(spark):
    uppercase_model = Model(lambda request: {"note": request.prompt.upper()})
    spark.udf.register(
        "ask", inference.make_model_udf(uppercase_model, record(note=STRING))
    )
    assert collect_sorted_rows(
        spark.sql("SELECT get_json_object(ask('hey', NULL), '$.value.note')")
    ) == [("HEY",)]


def test_multithreaded_calls_stay_aligned_with_input_rows(spark):
    model = Model(
        lambda request: {
            "note": request.prompt,
            "thread": threading.current_thread().name,
        },
        threads=4,
    )
    prompts_df = spark.range(200).selectExpr("string(id) AS prompt")
    answers_df = inference.complete_text(
        prompts_df, "prompt", record(note=STRING, thread=STRING), model
    )
    assert (
        answers_df.where(
            "payload.note = prompt AND payload.thread != 'MainThread'"
        ).count()
        == 200
    )


def test_idempotency_key_distinguishes_requests():
    request = ModelRequest("Describe.", {}, MediaFile("/stage", "a"))
    assert request.idempotency_key == replace(request).idempotency_key
    assert (
        request.idempotency_key
        != replace(request, file=MediaFile("/stage", "b")).idempotency_key
    )
