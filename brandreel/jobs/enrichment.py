"""Incremental analyses: find files without a result, run model inference and append the responses.

Model calls dominate the cost of a library, so a file with any result row, even a failed one, is
never resubmitted. The result tables are the only progress state, so every job here can be
interrupted at any point and safely restarted. A transient error writes no row, so the file stays
pending.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from brandreel.analyses import MENTIONS, TRANSCRIPTION, VIDEO, Analysis
from brandreel.functions.measures import named_exprs
from brandreel.jobs.calling import RunReport, append_model_responses
from brandreel.models import Model
from brandreel.operators import long_texts
from brandreel.operators.answers import union_results, file_key_columns, parse_answers
from brandreel.operators.catalog import first_uploads
from brandreel.operators.inference import null_file_handle
from brandreel.operators.ranking import with_row_number
from brandreel.operators.skew import fits_broadcast, lookup_join
from brandreel.operators.transcripts import mention_prompt, get_pending_transcripts
from brandreel.runtime import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
    run_concurrently,
    store_as_table,
)
from brandreel.sources.table import Table
from brandreel.sources.warehouse import Warehouse


@dataclass(frozen=True)
class FileBatch:
    """The files to process in a run: the earliest catalog row per file, and the file count."""

    files: DataFrame
    count: int

    @classmethod
    def of(cls, catalog: DataFrame) -> FileBatch:
        return cls(*materialize_counted(first_uploads(catalog)))

    def narrow(self, results: DataFrame) -> DataFrame:
        """Filter `results` to this batch's files, if the batch is small enough to broadcast.

        This avoids shuffling a large result table for a small batch.
        """
        if not fits_broadcast(self.count):
            return results
        return results.join(
            F.broadcast(self.files.select("file_path")), "file_path", "left_semi"
        )


def analyze_files(
    warehouse: Warehouse,
    analysis: Analysis,
    model: Model,
    stage: str = VIDEO,
    arrivals: FileBatch | None = None,
) -> RunReport:
    """Run a video analysis or transcription on each file that has no result yet.

    Processes the whole catalog unless `arrivals` is given.
    """
    if arrivals and not arrivals.count:
        return RunReport(analysis.name, stage, datetime.now(UTC))
    pending_df, count = materialize_counted(
        get_pending_files(warehouse, analysis, stage, arrivals)
    )
    table = warehouse.results(analysis, stage)
    return run_file_inference(table, analysis, stage, model, pending_df, count)


def analyze_together(
    warehouse: Warehouse,
    analyses: Sequence[Analysis],
    model: Model,
    stage: str = VIDEO,
    arrivals: FileBatch | None = None,
) -> list[RunReport]:
    """Run `analyze_files` for several analyses with a single scan of the catalog or `arrivals`.

    The analyses run concurrently, and a failure is raised only after all of them finish.
    """
    if len(analyses) == 1 or (arrivals and not arrivals.count):
        return [
            analyze_files(warehouse, analysis, model, stage, arrivals)
            for analysis in analyses
        ]
    pending_filters = {
        analysis.name: f"has_{analysis.name} IS NOT TRUE" for analysis in analyses
    }
    pending_df, counts = materialize_with_metrics(
        _with_result_flags(warehouse, analyses, stage, arrivals).where(
            " OR ".join(pending_filters.values())
        ),
        **{
            name: f"count_if({condition})"
            for name, condition in pending_filters.items()
        },
    )

    def run_analysis(analysis: Analysis) -> RunReport:
        table = warehouse.results(analysis, stage)
        files = pending_df.where(pending_filters[analysis.name])
        return run_file_inference(
            table, analysis, stage, model, files, counts[analysis.name]
        )

    return run_concurrently(
        warehouse.spark, (partial(run_analysis, analysis) for analysis in analyses)
    )


def extract_mentions(
    warehouse: Warehouse, model: Model, stage: str, among: FileBatch | None = None
) -> RunReport:
    """Extract mentions from the earliest successful transcript of each file not yet analyzed.

    All stored transcripts are considered, regardless of writer or age, unless `among` restricts the
    run to a batch of files. The new row keeps the transcript's timestamp. A transcript without text
    produces an empty row and no model call.
    """
    table = warehouse.results(MENTIONS, stage)
    transcripts = warehouse.results(TRANSCRIPTION, stage).read()
    mentions = table.read()
    pending_keys_and_count = None
    if among is not None:
        transcripts, pending_keys_and_count = _read_recent_transcripts(
            transcripts, mentions, among
        )
    earliest_expr = (
        f"min(struct(transcribed_at, {TRANSCRIPTION.document}, file_name, transcript))"
    )
    pending_df, count = materialize_counted(
        get_pending_transcripts(transcripts, mentions, pending_keys_and_count)
        .groupBy("file_path")
        .agg(*named_exprs(first=earliest_expr))
        .selectExpr(
            "file_path", "first.file_name", "first.transcript", "first.transcribed_at"
        )
    )
    return run_transcript_inference(table, stage, model, pending_df, count)


def sweep_mentions(warehouse: Warehouse, model: Model, stage: str) -> RunReport:
    """Run `extract_mentions` for a recurring job, shuffling only the keys of new rows.

    A run that leaves nothing pending checkpoints the names of the transcript Parquet files. Later
    runs process only the paths in other Parquet files, regardless of writer. Rewriting the mentions
    table invalidates the checkpoint, since the rewrite may have removed rows.
    """
    transcripts = warehouse.results(TRANSCRIPTION, stage)
    if not transcripts.exists():
        return extract_mentions(warehouse, model, stage)
    checkpoint_table = warehouse.results(MENTIONS, stage).staging(
        "swept", "part string"
    )
    new_df = transcripts.read().selectExpr("file_path", "_metadata.file_name AS part")
    batch = None
    if checkpoint_table.exists():
        processed_df = checkpoint_table.read()
        unprocessed_df = lookup_join(
            new_df,
            processed_df,
            ["part"],
            "left_anti",
            lookup_rows=processed_df.count(),
        )
        new_df = materialize(unprocessed_df.distinct())
        batch = FileBatch(*materialize_counted(new_df.select("file_path").distinct()))
        if not batch.count:
            return RunReport(MENTIONS.name, stage, datetime.now(UTC))
    report = extract_mentions(warehouse, model, stage, batch)
    if not report.deferred:
        checkpoint_table.append(new_df.select("part").distinct())
    return report


def drain_backlog(
    warehouse: Warehouse,
    analysis: Analysis,
    model: Model,
    stage: str = VIDEO,
    batch_size: int | None = None,
    num_batches: int = 5,
) -> list[RunReport]:
    """Like `analyze_files`, but process oldest files first and commit each batch before the next.

    An interruption loses at most one batch of model calls. Without `batch_size`, the backlog is
    split into `num_batches` equal batches. An outage stops the job after the affected batch.
    """
    pending_df, count = materialize_counted(
        get_pending_files(warehouse, analysis, stage)
    )
    rows_per_batch = batch_size or max(math.ceil(count / num_batches), 1)
    # Store the queue as sorted Parquet so that each batch reads only its own row range.
    queue_df = store_as_table(
        with_row_number(pending_df, ["ingested_at", "file_path"], "place")
    )
    table = warehouse.results(analysis, stage)
    reports = []
    for offset in range(0, count, rows_per_batch):
        batch_df = queue_df.where(
            f"place > {offset} AND place <= {offset + rows_per_batch}"
        )
        row_count = min(rows_per_batch, count - offset)
        reports.append(
            run_file_inference(table, analysis, stage, model, batch_df, row_count)
        )
        if reports[-1].outage:
            break
    return reports


def run_file_inference(
    table: Table,
    analysis: Analysis,
    stage: str,
    model: Model,
    files: DataFrame,
    count: int,
) -> RunReport:
    """Run the model on the `count` catalog rows in `files` and append its responses to `table`."""
    if analysis is MENTIONS:
        raise ValueError(
            "Mentions come from transcripts and not from files; see extract_mentions."
        )
    file_handle = F.expr(
        f"struct({stage}_file.*, file_name AS name, file_size_bytes AS size)"
    )
    request = (F.lit(analysis.prompt), file_handle)
    return append_model_responses(table, analysis, stage, model, files, count, request)


def run_transcript_inference(
    table: Table, stage: str, model: Model, transcripts: DataFrame, count: int
) -> RunReport:
    """Extract mentions from the `count` rows in `transcripts` and append them to `table`."""
    if count and model.text_limit:
        return _run_chunked_inference(table, stage, model, transcripts, count)
    request = (mention_prompt("transcript"), null_file_handle())
    return append_model_responses(
        table, MENTIONS, stage, model, transcripts, count, request
    )


def get_pending_files(
    warehouse: Warehouse,
    analysis: Analysis,
    stage: str,
    arrivals: FileBatch | None = None,
) -> DataFrame:
    """Return the earliest catalog row per file without a result, limited to `arrivals` if given."""
    processed_df = warehouse.results(analysis, stage).read().select("file_path")
    if arrivals is None:
        files = first_uploads(warehouse.catalog(stage).read())
    else:
        files = arrivals.files
        processed_df = arrivals.narrow(processed_df)
    return files.join(processed_df.distinct(), "file_path", "left_anti")


def _with_result_flags(
    warehouse: Warehouse,
    analyses: Sequence[Analysis],
    stage: str,
    arrivals: FileBatch | None,
) -> DataFrame:
    """Return the earliest catalog row per file, with `has_<analysis>` true where a result exists.

    Limited to `arrivals` if given.
    """
    results = {
        analysis: warehouse.results(analysis, stage).read() for analysis in analyses
    }
    processed_df = union_results(
        results, lambda df, _: df.select("file_path", "analysis")
    )
    if arrivals is None:
        files = first_uploads(warehouse.catalog(stage).read())
    else:
        files = arrivals.files
        processed_df = arrivals.narrow(processed_df)
    flag_exprs = {
        f"has_{analysis.name}": f"any(analysis = '{analysis.name}')"
        for analysis in analyses
    }
    return files.join(
        processed_df.groupBy("file_path").agg(*named_exprs(**flag_exprs)),
        "file_path",
        "left",
    )


def _run_chunked_inference(
    table: Table, stage: str, model: Model, transcripts: DataFrame, count: int
) -> RunReport:
    """Run inference per transcript part, so even one long transcript is spread across all tasks.

    Responses go to a staging table, and a file's row is appended once all of its parts have one.
    After an interruption or outage, only the missing parts incur model calls.
    """
    staging_table = table.staging(
        "parts", f"{MENTIONS.schema}, {long_texts.PART_COLUMNS}"
    )
    texts_df = long_texts.with_split_id(transcripts, model.text_limit)
    keys = list(long_texts.PART_KEYS)

    def read_staged_responses() -> DataFrame:
        split_keys_df = texts_df.select(*keys[:2])
        return lookup_join(
            staging_table.read(),
            split_keys_df,
            split_keys_df.columns,
            "left_semi",
            lookup_rows=count,
        )

    parts_df = long_texts.split_transcripts(texts_df, model.text_limit)
    pending_and_count = materialize_counted(
        parts_df.join(read_staged_responses().select(*keys), keys, "left_anti")
    )
    request = (long_texts.part_prompt("transcript"), null_file_handle())
    report = append_model_responses(
        staging_table,
        long_texts.PART_MENTIONS,
        stage,
        model,
        *pending_and_count,
        request,
        keys,
    )

    merged_df = long_texts.merge_part_answers(read_staged_responses())
    observation = Observation()
    parsed_df = parse_answers(merged_df, MENTIONS.document, "struct<>")
    table.append(
        parsed_df.observe(
            observation, *named_exprs(appended="count(*)", failed="count(error)")
        )
    )
    return replace(
        report, **observation.get, deferred=count - observation.get["appended"]
    )


def _read_recent_transcripts(
    transcripts: DataFrame, mentions: DataFrame, among: FileBatch
) -> tuple[DataFrame, tuple[DataFrame, int]]:
    """Read only the Parquet files recent enough to contain a pending transcript for `among`.

    Finding the cutoff scans only key columns, so frequent runs avoid reading the whole table's
    text. The same scan yields the keys and count of the pending files, which are also returned.
    """
    keys = file_key_columns(transcripts)
    mtime_expr = "unix_micros(_metadata.file_modification_time)"
    batch_df = among.narrow(transcripts.selectExpr(*keys, f"{mtime_expr} AS written"))
    transcribed_df = batch_df.groupBy(*keys).agg(*named_exprs(written="min(written)"))
    analyzed_df = among.narrow(mentions).select(*keys).distinct()
    pending_df, metrics = materialize_with_metrics(
        transcribed_df.join(analyzed_df, keys, "left_anti"),
        total="count(*)",
        since="min(written)",
    )
    is_recent = f"{mtime_expr} >= {metrics['since']}" if metrics["total"] else "false"
    return transcripts.where(is_recent), (pending_df.select(*keys), metrics["total"])
