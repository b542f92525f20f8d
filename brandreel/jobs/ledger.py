"""Track the files that a preparation job has written and may therefore overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandreel.functions.measures import named_exprs
from brandreel.operators.media import stored_file_digest
from brandreel.runtime import materialize_with_metrics
from brandreel.sources.filesystem import Location
from brandreel.sources.table import Table

FOLDER = ".brandreel-outputs"

_LEDGER_SCHEMA = "output_path string, owner string, written_size bigint, digest string"


class OutputLedger:
    """A hidden table under `root` that records each output with its SHA-256 and source file.

    An output is recorded after it is fully written and before it is published. As a result, an
    interrupted run still recognizes its files, a failed write claims no path, and different content
    at a recorded path, even of the same size, must come from another writer. Identical reruns add
    no records.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = Location(spark, root).qualified()
        self._table = Table(spark, f"{self.root}/{FOLDER}", _LEDGER_SCHEMA)

    def without_outputs(self, files: DataFrame, root: str) -> DataFrame:
        """Exclude recorded outputs from `files`, the file_path and size of files under `root`.

        Only files that match a recorded path and size are read and hashed.
        """
        if not self._table.exists():
            return files
        grouped_outputs = self._table.read().groupBy(
            F.concat(F.lit(f"{self.root}/"), "output_path").alias("location"),
            F.col("written_size").alias("size"),
        )
        with_location_df = files.withColumn(
            "location", F.concat(F.lit(f"{root}/"), "file_path")
        )
        joined_df = with_location_df.join(
            grouped_outputs.agg(*named_exprs(digests="collect_set(digest)")),
            ["location", "size"],
            "left",
        )
        repartitioned_df = joined_df.repartition(
            files.sparkSession.sparkContext.defaultParallelism, "location"
        )
        current_digest = stored_file_digest(
            root, F.when(F.isnotnull("digests"), F.col("file_path"))
        )
        hashed_df = repartitioned_df.withColumn("present", current_digest)
        return hashed_df.where("array_contains(digests, present) IS NOT TRUE").select(
            *files.columns
        )

    def claim(self, drafts: DataFrame) -> DataFrame:
        """Record the output_path and digest of `drafts`, and return them without the rejected ones.

        An input whose output path is already taken, or is also requested by another input, is
        reduced to a single 'error' row.
        """
        grouped_claims = self._table.read().groupBy(
            "output_path", F.col("owner").alias("file_path")
        )
        prior_claims_df = grouped_claims.agg(
            *named_exprs(digests="collect_set(digest)")
        )
        is_owned = "digests IS NOT NULL AND (present IS NULL OR array_contains(digests, present))"
        is_duplicate_path = (
            "count(*) OVER (PARTITION BY coalesce(output_path, file_path || '/')) > 1"
        )
        conflict_expr = f"if(NOT ({is_owned}) AND (present IS NOT NULL OR {is_duplicate_path}), output_path, NULL)"
        rejection_exprs = {
            "action": "if(clash IS NULL, action, 'error')",
            "error": "coalesce('The output ' || clash || ' would replace another file', error)",
            **{
                name: f"if(clash IS NULL, {name}, NULL)"
                for name in ("output_path", "frames", "size")
            },
        }
        is_new = (
            "output_path IS NOT NULL AND array_contains(digests, digest) IS NOT TRUE"
        )
        claimed_df, metrics = materialize_with_metrics(
            drafts.withColumn("present", stored_file_digest(self.root, "output_path"))
            .join(prior_claims_df, ["output_path", "file_path"], "left")
            .selectExpr("*", f"{conflict_expr} AS taken")
            .selectExpr("*", "min(taken) OVER (PARTITION BY file_path) AS clash")
            .where("clash IS NULL OR clash = output_path")
            .withColumns({name: F.expr(expr) for name, expr in rejection_exprs.items()})
            .selectExpr(*drafts.columns, f"{is_new} AS is_new"),
            new="count_if(is_new)",
        )
        if metrics["new"]:
            ledger_columns = named_exprs(owner="file_path", written_size="size")
            self._table.append(
                claimed_df.where("is_new").select(
                    "output_path", "digest", *ledger_columns
                )
            )
        return claimed_df.drop("is_new")
