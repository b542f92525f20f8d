"""Orchestration of all eight analyses and of a warehouse's initial load."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from brandreel.analyses import FILE_ANALYSES, MENTIONS, STAGES, TRANSCRIPTION, Analysis
from brandreel.jobs.calling import ModelUnavailable, RunReport
from brandreel.jobs.catalog import rebuild_catalog
from brandreel.jobs.enrichment import FileBatch, analyze_files, sweep_mentions
from brandreel.jobs.reporting import publish_views
from brandreel.models import Models
from brandreel.runtime import run_concurrently
from brandreel.sources.warehouse import Warehouse


class CycleError(RuntimeError):
    """Raised when one or more analyses in a cycle fail.

    `problems` maps each failed (analysis, stage) to its exception; `reports` covers the rest.
    """

    def __init__(
        self,
        problems: Mapping[tuple[str, str], Exception],
        reports: Sequence[RunReport],
    ):
        super().__init__(
            "; ".join(f"{' of '.join(job)}: {exc}" for job, exc in problems.items())
        )
        self.problems = problems
        self.reports = reports


def run_cycle(
    warehouse: Warehouse,
    models: Models,
    arrivals: Mapping[str, FileBatch] | None = None,
    stop_before: Callable[[Analysis], bool] = lambda analysis: False,
) -> list[RunReport]:
    """Run every analysis incrementally and return a report of what each one appended.

    Processes both catalogs, or only the per-stage batches in `arrivals`; mention extraction always
    covers all stored transcripts. Analyses run concurrently, except that mention extraction runs
    after transcription. A failure does not block other analyses: `CycleError` is raised once they
    finish. `stop_before` is checked before each analysis, so a deadline can end the cycle between
    writes; the next cycle picks up the remaining work.
    """
    reports: list[RunReport] = []
    errors: dict[tuple[str, str], Exception] = {}

    def try_run_job(
        analysis: Analysis, stage: str, job: Callable[[], RunReport]
    ) -> None:
        try:
            if not stop_before(analysis):
                reports.append(job())
        except Exception as exc:
            errors[analysis.name, stage] = exc

    def run_with_downstream(analysis: Analysis, stage: str) -> None:
        batch = None if arrivals is None else arrivals[stage]
        model = models.for_analysis(analysis)
        try_run_job(
            analysis,
            stage,
            partial(analyze_files, warehouse, analysis, model, stage, batch),
        )
        if analysis is TRANSCRIPTION:
            try_run_job(
                MENTIONS, stage, partial(sweep_mentions, warehouse, models.text, stage)
            )

    stages = STAGES if arrivals is None else arrivals
    jobs = [
        (analysis, stage)
        for stage in stages
        for analysis in FILE_ANALYSES
        if stage in analysis.stages
    ]
    run_concurrently(
        warehouse.spark, (partial(run_with_downstream, *job) for job in jobs)
    )
    reports.sort(key=lambda report: (report.stage, report.analysis))
    if errors:
        raise CycleError(errors, reports) from next(iter(errors.values()))
    return reports


def run_cycles_until_done(
    warehouse: Warehouse,
    models: Models,
    stop_before: Callable[[Analysis], bool] = lambda analysis: False,
) -> Iterator[list[RunReport]]:
    """Repeat `run_cycle`, yielding its reports, until no files are deferred by transient errors.

    An analysis whose service is down stops early while the others continue, and is retried in the
    next cycle. The media model's pacing sets the delay between cycles and the maximum number of
    cycles. If retries are exhausted during an outage, `ModelUnavailable` is raised; isolated files
    that keep hitting transient errors just stay pending.
    """
    pacing = models.media.pacing
    for attempt in range(pacing.runs):
        if attempt:
            pacing.clock.wait_until(pacing.clock.now() + pacing.pause)
        reports = run_cycle(warehouse, models, stop_before=stop_before)
        yield reports
        if not any(report.deferred for report in reports):
            return
    if any(report.outage for report in reports):
        raise ModelUnavailable(reports)


def run_initial_load(
    warehouse: Warehouse,
    listings: Mapping[str, DataFrame],
    models: Models,
    database: str | None = None,
) -> list[RunReport]:
    """Initialize a warehouse: catalog each stage's listing, run all analyses and publish the views.

    A rerun keeps existing results and calls the models only for new files.
    """
    rebuild_jobs = (
        partial(rebuild_catalog, warehouse, *stage_listing)
        for stage_listing in listings.items()
    )
    run_concurrently(warehouse.spark, rebuild_jobs)
    reports = run_cycle(warehouse, models)
    publish_views(warehouse, database)
    return reports
