"""Run the jobs of a media library, or query it."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import reduce
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from brandreel.analyses import ANALYSES, FILE_ANALYSES, SENTIMENT, STAGES, Analysis
from brandreel.jobs import (
    catalog,
    cycle,
    enrichment,
    maintenance,
    organizing,
    preparation,
    recordings,
    recutting,
    redo,
    reporting,
    uploading,
)
from brandreel.limits import MAX_COMPLETION_BYTES, MAX_TRANSCRIPTION_SECONDS, MIB
from brandreel.media.ffmpeg import FfmpegTool
from brandreel.media.wav import WavTool
from brandreel.plans import (
    brands,
    content,
    dashboard,
    learning,
    media,
    monitoring,
    streams,
    tables,
    transcripts,
    views,
)
from brandreel.runtime import build_session
from brandreel.sources.folders import list_media
from brandreel.sources.library import Library, open_library
from brandreel.sources.warehouse import Warehouse
from brandreel.streaming import reports
from brandreel.streaming.analyses import (
    stream_arrivals_to_results,
    start_independent_streams,
)
from brandreel.streaming.catalog import stage_changes, watch_stage
from brandreel.streaming.dashboard import LiveDashboard
from brandreel.streaming.running import (
    ANALYSIS_INTERVAL,
    SYNC_INTERVAL,
    await_all_queries,
)

Options = argparse.Namespace

_PLAN_MODULES = (
    brands,
    content,
    dashboard,
    learning,
    media,
    monitoring,
    streams,
    tables,
    transcripts,
    views,
)
_ANALYSES_BY_NAME = {analysis.name: analysis for analysis in ANALYSES}
_MEDIA_TOOLS = {"ffmpeg": FfmpegTool, "wav": WavTool}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("brandreel").setLevel(logging.INFO)
    options.command(spark or build_session(), options)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The ready-made queries of `brandreel.plans`, by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _chunk(spark: SparkSession, options: Options) -> None:
    """Re-encode footage and cut it to size before it is uploaded."""
    prepared = preparation.chunk_media(
        spark,
        options.source,
        options.output,
        options.pattern,
        round(options.max_mib * MIB),
        _MEDIA_TOOLS[options.tool](),
        options.recursive,
    )
    prepared.outputs.where("error IS NOT NULL").select("file_path", "error").show(
        truncate=False
    )
    prepared.manifest().show(truncate=False)
    prepared.totals().show()
    if options.manifest:
        prepared.manifest().write.parquet(options.manifest)


def _upload(spark: SparkSession, options: Options) -> None:
    """Copy prepared media to a stage folder at a set pace, and catalog each file."""
    stages = list(_require_stage_roots(options))
    if len(stages) > 1:
        raise SystemExit("Name only the stage folder to upload to.")
    warehouse = _create_warehouse(spark, options)
    settings = (options.pattern, options.interval)
    report = uploading.upload_media(warehouse, stages[0], options.source, *settings)
    report.where("error IS NOT NULL").select("file_path", "error").show(truncate=False)
    report.groupBy("is_staged").count().show()


def _recut(spark: SparkSession, options: Options) -> None:
    """Cut the staged files that are too large for the model, and catalog the pieces."""
    warehouse = _create_warehouse(spark, options)
    limit = round(options.max_mib * MIB)
    tool = (
        WavTool(keeps_format=True)
        if options.tool == "wav"
        else _MEDIA_TOOLS[options.tool]()
    )
    for stage in _require_stage_roots(options):
        pieces = recutting.split_oversized_files(warehouse, stage, tool, limit)
        pieces.select("file_path", "output_path", "size", "error").show(truncate=False)


def _load(spark: SparkSession, options: Options) -> None:
    """Catalog the stage folders, run every analysis and publish the views."""
    warehouse = _create_warehouse(spark, options)
    listings = {
        stage: list_media(spark, root)
        for stage, root in _get_stage_roots(options).items()
    }
    cycle.run_initial_load(warehouse, listings, options.models, options.database)


def _import(spark: SparkSession, options: Options) -> None:
    """Start a warehouse from exported catalogs and results."""
    catalog.import_library(
        _create_warehouse(spark, options), Library(spark, options.exported)
    )


def _organize(spark: SparkSession, options: Options) -> None:
    """Copy a library into a new warehouse whose tables are sharded by file path."""
    library = open_library(spark, options.library)
    organizing.shard_by_path(
        library, options.output, options.shards, _get_stage_roots(options)
    )


def _analyze(spark: SparkSession, options: Options) -> None:
    """Send the cataloged files that have no result yet to the models."""
    warehouse = _create_warehouse(spark, options)
    cycles = cycle.run_cycles_until_done(
        warehouse,
        options.models,
        stop_before=lambda it: options.only not in (None, it.name),
    )
    for _ in cycles:
        if not options.until_done:
            break


def _drain(spark: SparkSession, options: Options) -> None:
    """Work off the backlog of one analysis in batches, oldest files first."""
    analysis = _ANALYSES_BY_NAME[options.analysis]
    warehouse = _create_warehouse(spark, options)
    model = options.models.for_analysis(analysis)
    for stage in analysis.stages:
        enrichment.drain_backlog(warehouse, analysis, model, stage, options.batch_size)


def _retry(spark: SparkSession, options: Options) -> None:
    """Send the files of the stage folders whose analysis only ever failed once more."""
    warehouse = _create_warehouse(spark, options)
    for stage, root in _get_stage_roots(options).items():
        listing = list_media(spark, root)
        for analysis in _filter_analyses_by_stage(FILE_ANALYSES, stage):
            model = options.models.for_analysis(analysis)
            redo.retry_failed(warehouse, analysis, model, listing, stage)


def _reanalyze(spark: SparkSession, options: Options) -> None:
    """Analyse again the files of the stage folders that were replaced after their analysis."""
    redo.reanalyze_replaced(
        _create_warehouse(spark, options),
        _list_stage_files(spark, options),
        options.models,
    )


def _purge(spark: SparkSession, options: Options) -> None:
    """Archive the catalog and result rows of files that are no longer in the stage folders."""
    warehouse = _create_warehouse(spark, options)
    stages = list(_get_stage_roots(options))
    archived = maintenance.purge_deleted(
        warehouse, _list_stage_files(spark, options), stages
    )
    archived.groupBy("table_name", "stage").sum("removed_rows").show(truncate=False)


def _transcribe(spark: SparkSession, options: Options) -> None:
    """Convert, cut, upload and transcribe raw WAV recordings, and write a transcript for each."""
    warehouse = _create_warehouse(spark, options)
    model = options.models.speech
    texts = recordings.transcribe_recordings(
        warehouse, options.source, model, options.max_seconds
    )
    texts.write.parquet(options.output)


def _watch(spark: SparkSession, options: Options) -> None:
    """Catalog every new version of a file in the stage folders, and analyse the new files."""
    warehouse = _create_warehouse(spark, options)
    models = options.models
    interval = None if options.once else options.interval
    running = []
    for stage in _require_stage_roots(options):
        running.append(
            watch_stage(warehouse, stage, None if options.once else SYNC_INTERVAL)
        )
        if options.once:
            await_all_queries(running.pop())
        changes = stage_changes(warehouse, stage)
        if options.independent:
            running.extend(
                start_independent_streams(warehouse, stage, changes, models, interval)
            )
        else:
            running.append(
                stream_arrivals_to_results(warehouse, stage, changes, models, interval)
            )
    await_all_queries(*running)


def _compact(spark: SparkSession, options: Options) -> None:
    """Rewrite the result tables to one row per file, and print the paths no longer in use."""
    warehouse = _create_warehouse(spark, options)
    maintenance.compact_warehouse(warehouse)
    for table in warehouse.tables():
        for path in table.superseded():
            print(path)


def _dashboard(spark: SparkSession, options: Options) -> None:
    """Compute and store the dashboard's tables."""
    reporting.refresh_dashboard(open_library(spark, options.library), options.output)


def _figures(spark: SparkSession, options: Options) -> None:
    """Keep the brand figures right while sentiment answers are added, replaced and purged."""
    sentiment = _create_warehouse(spark, options).results(SENTIMENT)
    counts = reports.brand_counts_table(spark, options.output)
    interval = None if options.once else options.interval
    await_all_queries(reports.maintain_brand_counts(sentiment, counts, interval))
    reports.compute_brand_metrics(counts).where("top_rank > 0").orderBy(
        "top_rank"
    ).show(truncate=False)


def _live(spark: SparkSession, options: Options) -> None:
    """Keep the dashboard's charts and queues right while answers are added, replaced and purged."""
    live = LiveDashboard(_create_warehouse(spark, options), options.output)
    await_all_queries(*live.start(None if options.once else options.interval))
    live.panel_values().where("panel = 'kpi'").drop("panel").show(truncate=False)


def _query(spark: SparkSession, options: Options) -> None:
    """Show the first rows of a ready-made query, or write all of them as Parquet."""
    result = get_named_queries()[options.name](spark, options.library)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _filter_analyses_by_stage(
    analyses: Sequence[Analysis], stage: str
) -> list[Analysis]:
    return [analysis for analysis in analyses if stage in analysis.stages]


def _get_stage_roots(options: Options) -> dict[str, str]:
    given = {stage: getattr(options, stage, None) for stage in STAGES}
    return {stage: root for stage, root in given.items() if root}


def _require_stage_roots(options: Options) -> dict[str, str]:
    if not _get_stage_roots(options):
        raise SystemExit("Name a stage folder with --video or --audio.")
    return _get_stage_roots(options)


def _list_stage_files(spark: SparkSession, options: Options) -> DataFrame:
    listings = (
        list_media(spark, root).selectExpr("*", f"'{stage}' AS stage")
        for stage, root in _require_stage_roots(options).items()
    )
    return reduce(DataFrame.union, listings)


def _create_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, options.warehouse, _get_stage_roots(options))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("brandreel", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *shared: argparse.ArgumentParser) -> Callable:
        name = run.__name__.lstrip("_")
        summary = run.__doc__
        added = commands.add_parser(
            name, help=summary, description=summary, parents=shared
        )
        added.set_defaults(command=run)
        return added.add_argument

    warehouse, models, stages, library = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse.add_argument("warehouse", help="folder of the catalogs and results")
    library.add_argument("library", help="a warehouse, or a folder of exported tables")
    models.add_argument(
        "--models",
        required=True,
        type=resolve_name,
        metavar="MODULE:NAME",
        help="a Models object",
    )
    for stage in STAGES:
        stages.add_argument(
            f"--{stage}", metavar="FOLDER", help=f"the {stage} upload folder"
        )

    option = command(_chunk)
    option("source", help="a media file or a folder")
    option(
        "--output", help="folder for the outputs; by default chunks/ beside each input"
    )
    option("--manifest", help="a new folder for the whole manifest, as Parquet")
    option("--pattern", default="*.mp4")
    option("--max-mib", type=float, default=MAX_COMPLETION_BYTES / MIB)
    option("--tool", choices=_MEDIA_TOOLS, default="ffmpeg")
    option("--recursive", action="store_true")

    option = command(_upload, warehouse, stages)
    option("source", help="a media file or a folder")
    option("--pattern", default="*.mp4")
    option(
        "--interval", type=float, default=uploading.UPLOAD_INTERVAL_S, help="in seconds"
    )

    option = command(_recut, warehouse, stages)
    option("--max-mib", type=float, default=MAX_COMPLETION_BYTES / MIB)
    option("--tool", choices=_MEDIA_TOOLS, default="ffmpeg")

    option = command(_load, warehouse, models, stages)
    option("--database", help="database in which to keep the views")

    option = command(_import, warehouse, stages)
    option("exported", help="folder of exported Parquet tables")

    option = command(_organize, library, stages)
    option("output", help="folder for the new warehouse")
    option("--shards", type=int, default=organizing.DEFAULT_NUM_SHARDS)

    option = command(_analyze, warehouse, models)
    option(
        "--until-done",
        action="store_true",
        help="come back for files that an outage left",
    )
    option("--only", choices=_ANALYSES_BY_NAME, help="run this analysis alone")

    option = command(_drain, warehouse, models)
    option("analysis", choices=[analysis.name for analysis in FILE_ANALYSES])
    option("--batch-size", type=int)

    command(_retry, warehouse, models, stages)
    command(_reanalyze, warehouse, models, stages)
    command(_purge, warehouse, stages)

    option = command(_transcribe, warehouse, models, stages)
    option("source", help="a folder of WAV recordings")
    option("output", help="a new folder for the transcripts, as Parquet")
    option(
        "--max-seconds",
        type=float,
        default=MAX_TRANSCRIPTION_SECONDS,
        help="of one piece",
    )

    option = command(_watch, warehouse, models, stages)
    option("--interval", default=ANALYSIS_INTERVAL)
    option(
        "--independent",
        action="store_true",
        help="one stream per analysis, not per stage",
    )
    option("--once", action="store_true", help="handle what has arrived, then end")

    command(_compact, warehouse)

    option = command(_dashboard, library)
    option("output", help="folder for the dashboard's tables")

    option = command(_figures, warehouse)
    option("output", help="folder for the figures")
    option("--interval", default=ANALYSIS_INTERVAL)
    option("--once", action="store_true", help="catch up, show the top brands and end")

    option = command(_live, warehouse)
    option("output", help="folder for the dashboard's sums")
    option("--interval", default=ANALYSIS_INTERVAL)
    option(
        "--once",
        action="store_true",
        help="catch up, show the headline figures and end",
    )

    option = command(_query, library)
    option(
        "name",
        choices=sorted(get_named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    option("--output", help="a folder that does not exist yet")
    option("--rows", type=int, default=20)
    return parser
