"""Run a corpus job over a folder of Parquet tables, and write its whole result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from brandreel.llm import queries
from brandreel.runtime import build_session

JOBS = (
    queries.secret_spans,
    queries.license_findings,
    queries.url_verdicts,
    queries.quality_rule_verdicts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.periodic_run_findings,
    queries.conversation_repairs,
    queries.repaired_conversations,
    queries.near_duplicate_groups,
    queries.text_fingerprints,
    queries.source_mixture,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.job(spark or build_session(), args.folder).write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m brandreel.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=job.__doc__
        )
        subparser.add_argument(
            "folder", help="holds the job's tables as <name>.parquet"
        )
        subparser.add_argument(
            "output", help="a folder for the result, which must not exist yet"
        )
        subparser.set_defaults(job=job)
    return parser


if __name__ == "__main__":
    main()
