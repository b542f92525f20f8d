"""Streams that keep the result tables up to date as files arrive.

Writes are idempotent: each checks the whole micro-batch against its own target table. A batch
replayed after an interruption between two writes therefore completes the missing writes without
repeating model calls whose results are stored. Streams that consume a catalog run on every trigger
and survive catalog rebuilds. Files left pending by a transient failure are retried in the next
batch, so an outage does not stop a stream.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from brandreel.analyses import (
    FILE_ANALYSES,
    MENTIONS,
    TRANSCRIPTION,
    VIDEO,
    VIDEO_ANALYSES,
    Analysis,
)
from brandreel.jobs.calling import RunReport
from brandreel.jobs.catalog import append_inserts
from brandreel.jobs.cycle import run_cycle
from brandreel.jobs.enrichment import (
    FileBatch,
    analyze_files,
    analyze_together,
    extract_mentions,
    get_pending_files,
)
from brandreel.models import Model, Models
from brandreel.operators.answers import filter_by_stage
from brandreel.operators.catalog import filter_inserts
from brandreel.runtime import materialize, materialize_counted
from brandreel.sources.filesystem import Location
from brandreel.sources.table import Table
from brandreel.sources.warehouse import Warehouse
from brandreel.streaming.catalog import sync_catalog
from brandreel.streaming.running import (
    ANALYSIS_INTERVAL,
    SYNC_INTERVAL,
    await_all_queries,
    start,
    create_heartbeat_stream,
)
from brandreel.streaming.waiting import FIRST_REMINDER_S, stream_pending_files


def stream_analysis(
    warehouse: Warehouse,
    analysis: Analysis | Sequence[Analysis],
    model: Model,
    interval: str | None = ANALYSIS_INTERVAL,
    stage: str = VIDEO,
) -> StreamingQuery:
    """Start a stream for one file analysis, which can be paused and resumed independently.

    Multiple analyses passed together share the stream and a single catalog read. They also pause
    together, and if one fails, the stream terminates after the others finish the batch.
    """
    analyses = [analysis] if isinstance(analysis, Analysis) else list(analysis)
    checkpoint = warehouse.checkpoint(
        "_".join([stage, *sorted(a.name for a in analyses)])
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        analyze = partial(analyze_together, warehouse, analyses, model, stage)
        _BatchScope(warehouse, stage, checkpoint, batch_id).follow_catalog(
            batch_df, analyze
        )

    stream_df = (
        warehouse.catalog(stage)
        .stream_generations()
        .unionByName(create_heartbeat_stream(warehouse.spark), True)
    )
    return start(
        stream_df.writeStream.foreachBatch(process_batch), checkpoint, interval
    )


def stream_transcript_mentions(
    warehouse: Warehouse,
    stage: str,
    models: Models,
    interval: str | None = ANALYSIS_INTERVAL,
    first_reminder_s: float = FIRST_REMINDER_S,
) -> StreamingQuery:
    """Transcribe newly cataloged files, then extract mentions from the stored transcripts.

    Covers every transcript without a mentions result, regardless of which job wrote it or whether
    new files arrived. The two tables are fully compared only on the first run and after either is
    rewritten. In between, `stream_pending_files` tracks pending files in streaming state, and a
    batch without any reads neither table.
    """
    catalog = warehouse.catalog(stage)
    checkpoint = warehouse.checkpoint(f"{stage}_speech")
    tables = [
        warehouse.results(analysis, stage) for analysis in (TRANSCRIPTION, MENTIONS)
    ]

    def analyze(pending_df: DataFrame, arrivals: FileBatch | None) -> list[RunReport]:
        report = analyze_files(warehouse, TRANSCRIPTION, models.speech, stage, arrivals)
        generations = "-".join(str(table.generation()) for table in tables)
        full_scan_marker = Location(
            warehouse.spark, f"{checkpoint}/swept/{generations}"
        )
        if arrivals is not None and full_scan_marker.exists():
            paths_df = pending_df.union(arrivals.files.select("file_path")).distinct()
            if (candidates := FileBatch(*materialize_counted(paths_df))).count:
                extract_mentions(warehouse, models.text, stage, candidates)
        elif not extract_mentions(warehouse, models.text, stage).deferred:
            full_scan_marker.make_folder()
        return [report]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Every evaluation of the batch advances the streaming state, so evaluate it only once.
        df = materialize(batch_df)
        pending_df = df.where("reminder IS NOT NULL").select("file_path")
        _BatchScope(warehouse, stage, checkpoint, batch_id).follow_catalog(
            df, partial(analyze, pending_df)
        )

    append_streams = (table.stream_generations(only_appended=True) for table in tables)
    pending_files_df = stream_pending_files(*append_streams, first_reminder_s)
    # A rebuilt catalog is read in full from its table, so the stream only needs appended rows.
    arrivals_df = catalog.stream_generations(only_appended=True)
    stream_df = pending_files_df.unionByName(arrivals_df, allowMissingColumns=True)
    return start(
        stream_df.writeStream.foreachBatch(process_batch), checkpoint, interval
    )


def start_independent_streams(
    warehouse: Warehouse,
    stage: str,
    changes_df: DataFrame,
    models: Models,
    interval: str | None = ANALYSIS_INTERVAL,
) -> list[StreamingQuery]:
    """Start the catalog sync for `stage` and a separate stream per analysis to isolate failures."""
    warehouse.catalog(stage).create_if_absent()
    sync_query = sync_catalog(
        warehouse, stage, changes_df, None if interval is None else SYNC_INTERVAL
    )
    if interval is None:
        await_all_queries(sync_query)
    analyses = (analysis for analysis in VIDEO_ANALYSES if stage in analysis.stages)
    return [
        sync_query,
        stream_transcript_mentions(warehouse, stage, models, interval),
        *(
            stream_analysis(warehouse, analysis, models.media, interval)
            for analysis in analyses
        ),
    ]


def stream_arrivals_to_results(
    warehouse: Warehouse,
    stage: str,
    changes_df: DataFrame,
    models: Models,
    interval: str | None = ANALYSIS_INTERVAL,
) -> StreamingQuery:
    """Catalog each insert for `stage` from the `changes_df` stream, then run all its analyses.

    Does the same work as `start_independent_streams` in one query, with no delay between steps.
    """
    checkpoint = warehouse.checkpoint(f"{stage}_arrivals")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scope = _BatchScope(warehouse, stage, checkpoint, batch_id)
        cataloged_df = append_inserts(warehouse, stage, filter_inserts(batch_df))
        if cataloged_df is not None or scope.has_leftovers():
            arrivals = scope.with_leftovers(cataloged_df)
            scope.leave_over(run_cycle(warehouse, models, {stage: arrivals}), arrivals)

    stream_df = filter_inserts(filter_by_stage(changes_df, stage)).unionByName(
        create_heartbeat_stream(warehouse.spark), True
    )
    return start(
        stream_df.writeStream.foreachBatch(process_batch), checkpoint, interval
    )


@dataclass(frozen=True)
class _BatchScope:
    """Selects the files a micro-batch processes and records those deferred to the next batch."""

    warehouse: Warehouse
    stage: str
    checkpoint: str
    number: int

    def follow_catalog(
        self,
        batch_df: DataFrame,
        analyze: Callable[[FileBatch | None], Sequence[RunReport]],
    ) -> None:
        """Analyze each catalog generation once in full, then incrementally from `batch_df`."""
        catalog = self.warehouse.catalog(self.stage)
        generation = catalog.generation()
        if generation is None:
            raise RuntimeError(f"The catalog at {catalog.path} is gone.")
        full_scan_marker = Location(
            catalog.spark, f"{self.checkpoint}/covered/{generation}"
        )
        new_files_df = batch_df.where(f"generation = {generation}")
        arrivals = (
            self.with_leftovers(new_files_df) if full_scan_marker.exists() else None
        )
        self.leave_over(analyze(arrivals), arrivals)
        if arrivals is None:
            full_scan_marker.create("")

    def has_leftovers(self) -> bool:
        return self._leftovers(self.number - 1).exists()

    def with_leftovers(self, cataloged_df: DataFrame | None) -> FileBatch:
        if not self.has_leftovers():
            return FileBatch.of(cataloged_df)
        retry_df = self._leftovers(self.number - 1).read()
        return FileBatch.of(
            retry_df
            if cataloged_df is None
            else cataloged_df[retry_df.columns].union(retry_df)
        )

    def leave_over(
        self, reports: Sequence[RunReport], arrivals: FileBatch | None
    ) -> None:
        """Save deferred files for retry. Deferred mentions add none but still trigger a cycle."""
        deferred_names = {report.analysis for report in reports if report.deferred}
        if deferred_names:
            table = self._leftovers(self.number)
            analyses = (
                analysis
                for analysis in FILE_ANALYSES
                if analysis.name in deferred_names
            )
            pending_dfs = (
                get_pending_files(self.warehouse, a, self.stage, arrivals)
                for a in analyses
            )
            projected_dfs = (df[table.schema.names] for df in pending_dfs)
            table.replace(
                reduce(DataFrame.union, projected_dfs, table.read()).distinct()
            )

    def _leftovers(self, batch_id: int) -> Table:
        schema = self.warehouse.catalog(self.stage).schema
        return Table(
            self.warehouse.spark, f"{self.checkpoint}/leftovers/{batch_id}", schema
        )
