"""Tests for rate limiting, retries and outage handling, using fake services and failures."""

from dataclasses import replace
from itertools import pairwise
from statistics import median

import pytest
from pyspark.sql import functions as F

from brandreel.analyses import (
    AUDIO,
    MENTIONS,
    SENTIMENT,
    TRANSCRIPTION,
    VIDEO,
    VIDEO_ANALYSES,
)
from brandreel.jobs.calling import ModelUnavailable, append_model_responses
from brandreel.jobs.catalog import rebuild_catalog
from brandreel.jobs.cycle import run_cycles_until_done, run_cycle
from brandreel.jobs.enrichment import analyze_files
from brandreel.jobs.redo import retry_failed
from brandreel.models import Model, Models
from brandreel.operators.answers import select_answers
from brandreel.operators.inference import null_file_handle
from brandreel.pacing import RateLimitedCaller, RateLimitPolicy, TemporaryError
from brandreel.sources.library import Library
from brandreel.streaming.analyses import stream_analysis, stream_arrivals_to_results
from brandreel.streaming.running import await_all_queries
from tests.builders import make_change_row, append_parquet_file, listing, results
from tests.comparison import collect_sorted_rows
from tests.fakes import make_simulated_clock


def make_flaky_model(model, should_fail, **policy_overrides):
    """Wrap `model` to raise TemporaryError when `should_fail` is true, after recording the call."""

    def answer(request):
        response = model.answer(request)
        if should_fail(request):
            raise TemporaryError("try later")
        return response

    policy = RateLimitPolicy(
        **{"clock": make_simulated_clock(), "outage_calls": 6} | policy_overrides
    )
    return replace(model, answer=answer, pacing=policy)


def populate_catalog(warehouse, num_files):
    rebuild_catalog(
        warehouse, VIDEO, listing(warehouse.spark, *map(str, range(num_files)))
    )


def read_stored_answers(warehouse, analysis, *columns):
    return collect_sorted_rows(
        select_answers(warehouse.results(analysis).read(), analysis, *columns)
    )


def test_large_backlog_is_not_rescanned_per_batch(spark, warehouse):
    rows_scanned = spark.sparkContext.accumulator(0)
    paths = sorted(map(str, range(50)))

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    df = results(spark, SENTIMENT, *((path, None) for path in paths))
    model = Model(
        lambda request: {}, calls_per_task=1, pacing=RateLimitPolicy(outage_calls=6)
    )
    backlog_df = df.mapInArrow(count_scanned_rows, df.schema)
    request_cols = (F.lit("Which brands?"), null_file_handle())
    append_model_responses(
        warehouse.results(SENTIMENT),
        SENTIMENT,
        VIDEO,
        model,
        backlog_df,
        50,
        request_cols,
    )
    assert read_stored_answers(warehouse, SENTIMENT, "file_path") == [*zip(paths)]
    assert rows_scanned.value <= 2 * len(paths)


def test_backoff_grows_and_respects_retry_after():
    errors = [ConnectionError(), TemporaryError(retry_after=30), TimeoutError()]
    call_times = []
    policy = RateLimitPolicy(
        tries=5, first_wait=2, growth=3, clock=make_simulated_clock()
    )

    def send_request(attempt):
        call_times.append(policy.clock.now())
        if attempt <= len(errors):
            raise errors[attempt - 1]
        return "answer"

    assert RateLimitedCaller(policy).call(send_request) == ("answer", None, 4, False)
    assert [later - earlier for earlier, later in pairwise(call_times)] == [2, 30, 90]


@pytest.mark.parametrize("lanes", [1, 3, 50])
def test_rate_limit_holds_for_any_worker_count_and_start_time(lanes):
    call_times = []
    for worker_index in range(lanes):
        policy = RateLimitPolicy(
            calls_per_second=4, clock=make_simulated_clock(worker_index * 7.31 % 5)
        )
        caller = RateLimitedCaller(policy, worker_index, lanes)
        for _ in range(20):
            caller.call(lambda _: call_times.append(policy.clock.now()))
    assert (
        min(later - earlier for earlier, later in pairwise(sorted(call_times))) == 0.25
    )
    assert max(call_times) <= 6 + 21 * lanes / 4


def test_analyses_share_service_rate_limit_with_real_clock(warehouse):
    policy = RateLimitPolicy(calls_per_second=25)
    model = Model(lambda _: {"at": policy.clock.now()}, threads=2, pacing=policy)
    populate_catalog(warehouse, 20)
    run_cycle(
        warehouse,
        Models(model, model, model),
        None,
        lambda analysis: analysis not in VIDEO_ANALYSES,
    )
    call_times = sorted(
        call_time
        for analysis in VIDEO_ANALYSES
        for (call_time,) in read_stored_answers(
            warehouse,
            analysis,
            f"double(get_json_object({analysis.document}, '$.value.at'))",
        )
    )
    # A busy machine can delay individual calls, so assert on the median interval.
    assert (
        len(call_times) == 80
        and median(b - a for a, b in zip(call_times, call_times[5:])) > 0.18
    )


def test_transient_errors_are_retried_and_not_stored(warehouse, calls):
    rebuild_catalog(warehouse, VIDEO, listing(warehouse.spark, "0", "2", "3", "broken"))
    model = make_flaky_model(
        calls.model(),
        lambda request: request.attempt <= int(request.file.path[0]),
        outage_calls=9,
    )
    report = analyze_files(warehouse, SENTIMENT, model)

    assert (report.appended, report.failed, report.deferred, report.outage) == (
        3,
        1,
        1,
        False,
    )
    assert calls.subjects() == [*"0222333", "broken"]
    call_count_expr = f"get_json_object({SENTIMENT.document}, '$.calls')"
    assert read_stored_answers(
        warehouse, SENTIMENT, "file_path", "error", call_count_expr
    ) == [
        ("0", None, None),
        ("2", None, "3"),
        ("broken", "OSError: cannot decode", None),
    ]
    assert analyze_files(warehouse, SENTIMENT, calls.model()).appended == 1


def test_outage_stops_one_analysis_and_next_cycle_catches_up(warehouse, calls):
    clock = make_simulated_clock()
    media_model = make_flaky_model(
        calls.model(calls_per_task=50), lambda _: clock.now() < 250, clock=clock
    )
    populate_catalog(warehouse, 300)
    cycles = run_cycles_until_done(
        warehouse,
        replace(calls.models(), media=media_model),
        stop_before=lambda analysis: analysis not in (SENTIMENT, TRANSCRIPTION),
    )

    def summarize(reports):
        return [
            (report.appended, report.deferred, report.outage)
            for report in reports
            if report.stage == VIDEO
        ]

    assert summarize(next(cycles)) == [(0, 300, True), (300, 0, False)]
    assert (
        sum(count for (name, _), count in calls.counts().items() if name == "sentiment")
        < 60
    )
    assert [summarize(reports) for reports in cycles] == [
        [(300, 0, False), (0, 0, False)]
    ]
    assert read_stored_answers(
        warehouse, SENTIMENT, "count(DISTINCT file_path)", "count(error)"
    ) == [(300, 0)]


def test_answers_received_before_outage_are_persisted(warehouse, calls):
    requests = []
    model = make_flaky_model(
        calls.model(), lambda request: requests.append(request) or len(requests) > 5
    )
    populate_catalog(warehouse, 200)
    report = analyze_files(warehouse, SENTIMENT, model)
    assert (report.appended, report.deferred, report.outage) == (20, 180, True)
    assert (
        len(calls.subjects()) == 4 * (5 + 6)
        and len(read_stored_answers(warehouse, SENTIMENT, "error")) == 20
    )


def test_invalid_api_key_does_not_fail_entire_backlog(warehouse, calls):
    model = calls.model(
        failing="", calls_per_task=100, pacing=RateLimitPolicy(outage_calls=30)
    )
    populate_catalog(warehouse, 1000)
    report = analyze_files(warehouse, SENTIMENT, model)
    assert (
        report.outage
        and report.failed == len(calls.subjects()) == 1000 - report.deferred < 120
    )


def test_persistent_outage_raises_model_unavailable(warehouse, calls):
    model = make_flaky_model(calls.model(), lambda _: True, runs=2)
    populate_catalog(warehouse, 5)
    models = Models(model, model, model)
    with pytest.raises(ModelUnavailable, match="5 for sentiment of video"):
        list(
            run_cycles_until_done(
                warehouse, models, lambda analysis: analysis is not SENTIMENT
            )
        )


def test_retry_during_outage_preserves_existing_rows(spark, warehouse, calls):
    warehouse.results(SENTIMENT).append(
        results(spark, SENTIMENT, ("a", "{"), ("b", "{"))
    )
    model = make_flaky_model(calls.model(), lambda request: request.file.path == "b")
    files_df = listing(spark, *"ab")
    with pytest.raises(ModelUnavailable):
        retry_failed(warehouse, SENTIMENT, model, files_df)
    assert read_stored_answers(warehouse, SENTIMENT, "error") == [("unreadable",)] * 2

    retry_failed(warehouse, SENTIMENT, calls.model(), files_df)
    assert read_stored_answers(warehouse, SENTIMENT, "error") == [(None,)] * 2
    assert calls.subjects() == [*"abbbb"]


def test_stream_defers_files_to_next_batch_during_outage(warehouse, calls):
    populate_catalog(warehouse, 3)
    for failing_paths in ("012", "2", ""):
        model = make_flaky_model(
            calls.model(), lambda request: request.file.path in failing_paths, tries=1
        )
        await_all_queries(stream_analysis(warehouse, SENTIMENT, model, None))
    assert read_stored_answers(warehouse, SENTIMENT, "file_path", "error") == [
        (path, None) for path in "012"
    ]
    assert calls.subjects() == [*"0011222"]


def test_later_batches_finish_new_file_after_outages(spark, warehouse, calls, tmp_path):
    append_parquet_file(
        tmp_path, "stage_changes", [make_change_row(1, "a", stage=AUDIO)]
    )
    changes_df = Library(spark, str(tmp_path)).stream("stage_changes")
    failing = make_flaky_model(calls.model(), lambda _: True, tries=1)
    healthy = calls.model()
    for models in (
        Models(healthy, failing, healthy),
        Models(healthy, healthy, failing),
        Models(healthy, healthy, healthy),
    ):
        await_all_queries(
            stream_arrivals_to_results(warehouse, AUDIO, changes_df, models, None)
        )
    assert calls.counts() == {("transcription", "a"): 2, ("mentions", "a"): 2}
    assert warehouse.results(MENTIONS, AUDIO).read().count() == 1
