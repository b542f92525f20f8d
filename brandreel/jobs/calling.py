"""Call a model in batches (waves) and store its responses, stopping early on an outage."""

from __future__ import annotations

import logging
import threading
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, nullcontext
from dataclasses import dataclass
from datetime import UTC, datetime
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from brandreel.analyses import Analysis
from brandreel.functions.measures import named_exprs
from brandreel.models import Model
from brandreel.operators.answers import parse_answers
from brandreel.operators.inference import call_task_count, make_model_outcome_udf
from brandreel.pacing import RateLimitPolicy
from brandreel.runtime import store_as_table, create_scratch_dir
from brandreel.sources.table import Table

log = logging.getLogger(__name__)

# Up to this many full waves, a full scan per wave is cheaper than sorting the rows first.
MAX_SCANNING_WAVES = 8

_RATE_LIMIT_LOCKS: WeakKeyDictionary[RateLimitPolicy, threading.Lock] = (
    WeakKeyDictionary()
)


@dataclass(frozen=True)
class RunReport:
    """Row counts for one run of an analysis.

    `failed` counts the `appended` rows that contain an error. `deferred` counts files that have no
    result row and are still pending. `outage` is set if the run was aborted because nearly all
    calls failed.
    """

    analysis: str
    stage: str
    run_at: datetime
    appended: int = 0
    failed: int = 0
    deferred: int = 0
    outage: bool = False


class ModelUnavailable(RuntimeError):
    """Raised when a job is blocked by an unavailable model service. The job is safe to rerun."""

    def __init__(self, reports: Sequence[RunReport]):
        incomplete_reports = (report for report in reports if report.deferred)
        summaries = (
            f"{r.deferred} for {r.analysis} of {r.stage}" for r in incomplete_reports
        )
        super().__init__(
            f"Files are still waiting for the model: {', '.join(summaries)}."
        )
        self.reports = reports


def append_model_responses(
    table: Table,
    analysis: Analysis,
    stage: str,
    model: Model,
    df: DataFrame,
    row_count: int,
    model_inputs: tuple[Column, Column],
    keys: Sequence[str] = ("file_path",),
) -> RunReport:
    """Call the model for each of the `row_count` rows in `df` and append the responses to `table`.

    `model_inputs` holds the prompt and file columns. Responses and permanent errors are written as
    their tasks finish, and rows whose calls all failed with transient errors are skipped. No
    further waves are sent once an outage is detected.
    """
    run_at = datetime.now(UTC)
    totals = Counter()
    is_outage = False
    if not row_count:
        table.create_if_absent()
        return RunReport(analysis.name, stage, run_at)
    timestamp_cols = (
        {} if analysis.stamp in df.columns else {analysis.stamp: F.lit(run_at)}
    )
    for wave_df, wave_size in _split_into_waves(
        df, row_count, model, F.xxhash64(*keys, F.lit(run_at))
    ):
        num_tasks = call_task_count(df.sparkSession, wave_size, model)
        observation = Observation()
        outcome = make_model_outcome_udf(model, analysis.shape, num_tasks)(
            *model_inputs
        )
        outcomes_df = wave_df.repartition(num_tasks, *keys).withColumn(
            "outcome", outcome
        )
        responses_df = outcomes_df.withColumns(
            {
                "stage": F.lit(stage),
                analysis.document: F.col("outcome.document"),
                **timestamp_cols,
            }
        )
        observed_df = parse_answers(
            responses_df, analysis.document, "struct<>"
        ).observe(observation, *_build_call_metrics())
        with _get_rate_limit_lock(model.pacing):
            table.append(observed_df.where("NOT outcome.deferred"))
        totals.update(observation.get)
        if is_outage := totals["appended"] < row_count and _is_outage(
            observation.get, model.pacing
        ):
            break
    appended = totals["appended"]
    failed = totals["failed"]
    report = RunReport(
        analysis.name, stage, run_at, appended, failed, row_count - appended, is_outage
    )
    log.log(
        logging.WARNING if report.deferred else logging.INFO,
        "%s %s: %d appended, %d failed, %d still pending%s",
        *(
            stage,
            analysis.name,
            appended,
            failed,
            report.deferred,
            ", service down" * is_outage,
        ),
    )
    return report


def _build_call_metrics() -> list[Column]:
    return named_exprs(
        appended="count_if(NOT outcome.deferred)",
        failed="count_if(NOT outcome.deferred AND error IS NOT NULL)",
        calls="coalesce(sum(outcome.calls), 0)",
        faults="coalesce(sum(greatest(outcome.calls - int(NOT outcome.deferred), 0)), 0)",
        given_up="count_if(outcome.given_up)",
    )


def _is_outage(metrics: dict[str, int], policy: RateLimitPolicy) -> bool:
    failed_calls = metrics["faults"] + policy.stops_on_errors * metrics["failed"]
    return metrics["given_up"] > 0 or policy.is_outage(metrics["calls"], failed_calls)


def _split_into_waves(
    df: DataFrame, row_count: int, model: Model, row_hash: Column
) -> Iterator[tuple[DataFrame, int]]:
    """Split `df` into waves by `row_hash`, yielding each wave with its approximate size.

    A full wave is as many rows as the cores can process at once. Unless the run is small and not
    rate limited, a small canary wave goes first, so an unavailable service is not called from every
    core. The hash is salted per run, so files that always fail cannot block the others by always
    coming first.
    """
    full_wave_size = (
        df.sparkSession.sparkContext.defaultParallelism * model.calls_per_task
    )
    is_single_wave = row_count <= model.calls_per_task and not model.pacing.is_limited
    offset = 0
    wave_size = row_count if is_single_wave else 2 * model.pacing.outage_calls
    queue_df = df.withColumn("_place", F.pmod(row_hash, F.lit(row_count)))
    with ExitStack() as stack:
        if row_count - wave_size > MAX_SCANNING_WAVES * full_wave_size:
            # Materialize the queue as sorted Parquet so each wave reads only its own range.
            scratch_dir = stack.enter_context(create_scratch_dir(df.sparkSession))
            queue_df = store_as_table(queue_df.orderBy("_place"), scratch_dir)
        while offset < row_count:
            wave_size = min(wave_size, row_count - offset)
            in_wave = F.col("_place").between(offset, offset + wave_size - 1)
            yield (
                df if wave_size == row_count else queue_df.where(in_wave).drop("_place")
            ), wave_size
            offset, wave_size = offset + wave_size, full_wave_size


def _get_rate_limit_lock(policy: RateLimitPolicy) -> AbstractContextManager:
    """Return a lock so waves sharing a rate-limited service run serially, each at the full rate."""
    return (
        _RATE_LIMIT_LOCKS.setdefault(policy, threading.Lock())
        if policy.is_limited
        else nullcontext()
    )
