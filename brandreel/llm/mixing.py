"""Mix corpus sources to target weights by downsampling and upsampling whole documents."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandreel.functions.measures import named_exprs
from brandreel.llm.columns import WORD_PATTERN, temp_column_name, sanitize_text
from brandreel.llm.cube_sampling import draw_balanced_sample, run_flight_phase
from brandreel.operators.ranking import with_row_number
from brandreel.operators.skew import lookup_join
from brandreel.runtime import materialize_with_metrics, store_as_table

# Takes a DataFrame with one row per source and adds a non-negative `weight` column.
Weighting = Callable[[DataFrame], DataFrame]


def fixed_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name. The key None matches documents with a null source."""
    if min([default_weight, *weights.values()]) < 0:
        raise ValueError("Weights must not be negative.")

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), weight)
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(default_weight)))

    return add_weights


def cycled_weights(*weights: float) -> Weighting:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(sources, [F.asc_nulls_last("source")], "position")
        weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", F.get(F.lit(list(weights)), weight_index)
        ).drop("position")

    return add_weights


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for sampling `volume` times the corpus word count, split by source `weighting`.

    Each source is capped at `max_epochs` times its own word count, and any shortfall is
    redistributed to the others by weight. A source is balanced in random blocks of about
    `block_rows` documents, so a large source is spread across many tasks. The cube method's landing
    phase runs once per source. It may miss the word target by the fraction `tolerance` before it
    relaxes the document count constraint.
    """

    weighting: Weighting
    volume: float = 1.0
    max_epochs: int = 3
    block_rows: int = 1000
    seed: int = 0
    tolerance: float = 0.005


def plan_mixture(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    The columns are doc_id, source, `size` (in words), source_size, `target`, `copies` and `taken`
    (words sampled). With r = target / source_size, a document gets floor(r) copies, plus one more
    with probability r - floor(r). The draws are balanced with the cube method, so each source meets
    both its word target and r times its document count. The result is independent of partitioning.

    A null text has size 0, and null is treated as a separate source. A source with no words has a
    target of 0. Duplicate rows and rows with a null id are each sampled. Other columns are dropped.
    """
    return _sample_documents(docs, mixture).drop("row_key")


def apply_mixture(
    docs: DataFrame, mixture: MixtureConfig, interleave: bool = True
) -> DataFrame:
    """Return the rows of `docs` unchanged, each repeated as many times as `plan_mixture` specifies.

    `interleave` costs one shuffle and gives a deterministic pseudo-random order. Any contiguous
    range of rows then reflects the mixture's proportions, and copies of a document are spread out
    rather than packed into one training sequence.

    Rows with the same id, source and text are treated as duplicates, and one represents them all.
    """
    copy_counts = (
        _sample_documents(docs, mixture)
        .groupBy("row_key")
        .agg(*named_exprs(n="count(*)", copies="sum(copies)"))
    )
    selected, metrics = materialize_with_metrics(
        copy_counts.where("copies > 0"),
        store_as_table,
        keys="count(*)",
        repeated="count_if(n > 1)",
    )
    key_col = temp_column_name()
    copies_col = temp_column_name()
    keyed = docs.withColumn(key_col, _build_row_key())
    deduplicated = keyed.dropDuplicates([key_col]) if metrics["repeated"] else keyed
    lookup = selected.select("row_key", "copies").toDF(key_col, copies_col)
    joined = lookup_join(
        deduplicated, lookup, [key_col], lookup_rows=metrics["keys"], counted_in=lookup
    )
    mixed = joined.withColumn(copies_col, F.explode(F.sequence(F.lit(1), copies_col)))
    if interleave:
        shuffle_key = F.xxhash64(key_col, copies_col, F.lit(mixture.seed))
        mixed = (
            mixed.withColumn(key_col, shuffle_key)
            .repartition(key_col)
            .sortWithinPartitions(key_col)
        )
    return mixed.drop(key_col, copies_col)


def _build_row_key() -> Column:
    content_hash = F.xxhash64(F.isnull("source"), "source", F.isnull("text"), "text")
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.hex(content_hash))


def _sample_documents(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    rows = docs.select(
        "doc_id",
        F.col("source").cast("string"),
        F.expr("coalesce('=' || source, '') AS source_key"),
        _build_row_key().alias("row_key"),
        F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
    )
    doc_sizes = store_as_table(
        rows.groupBy(*rows.columns).agg(*named_exprs(repeats="count(*)"))
    )
    targets, metrics = _compute_source_targets(doc_sizes, mixture)
    with_targets = lookup_join(
        doc_sizes, targets, ["source_key"], lookup_rows=metrics["sources"]
    )
    n_blocks = (metrics["largest"] or 0) / mixture.block_rows
    fan_in = max(mixture.block_rows // 2, 2)
    units = _assign_blocks(with_targets, mixture)
    decided_dfs = []

    # Merge the units left undecided by each flight phase into fewer blocks and repeat. They end up
    # in the source's block 0, which is held back so the final flight and landing have enough units.
    while n_blocks > 1:
        after_flight = store_as_table(
            _sample_blocks(units.where("block > 0"), len(decided_dfs))
        )
        decided_dfs.append(after_flight.where("chance IN (0, 1)"))
        pending = units.where("block = 0").union(
            after_flight.where("chance NOT IN (0, 1)")
        )
        units = pending.withColumn("block", F.expr(f"block div {fan_in}"))
        n_blocks = n_blocks / fan_in
    sampled = reduce(
        DataFrame.union,
        decided_dfs,
        _sample_blocks(units, len(decided_dfs), mixture.tolerance),
    )
    return sampled.selectExpr(
        *("doc_id", "source", "size", "source_size", "target", "row_key"),
        *("epochs + bigint(chance) AS copies", "copies * size AS taken"),
    )


def _sample_blocks(
    units: DataFrame, level: int, tolerance: float | None = None
) -> DataFrame:
    """Update inclusion probabilities per block: flight phase, then landing if given `tolerance`."""

    def sample_block(block: pa.Table) -> pa.Table:
        expanded = block.take(np.arange(len(block)).repeat(block["repeats"]))
        rows = expanded.sort_by([("lot", "ascending"), ("chance", "ascending")])
        [first_row] = rows.slice(0, 1).to_pylist()
        sizes = rows["size"].to_numpy()
        probs = rows["chance"].to_numpy()
        rng = np.random.default_rng(
            [first_row["lot"] % 2**64, first_row["block"], level]
        )
        if tolerance is None:
            updated_probs = run_flight_phase(sizes, probs, rng)
        else:
            updated_probs = draw_balanced_sample(
                sizes, probs, rng, tolerance * first_row["target"]
            )
        updated_columns = {
            "chance": updated_probs.astype(float),
            "repeats": np.ones(len(rows), np.int64),
        }
        return pa.table(dict(zip(rows.column_names, rows.columns)) | updated_columns)

    # The rows are small but CPU-heavy, so fix the partition count to stop AQE coalescing by size.
    n_partitions = int(units.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = units.repartition(n_partitions, "source", "block").groupBy(
        "source", "block"
    )
    return blocks.applyInArrow(sample_block, units.schema.toNullable())


def _assign_blocks(rows: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Hash each row to a `block` of its source and spread its `repeats` over consecutive blocks."""
    exploded = rows.selectExpr(
        "*",
        f"xxhash64(row_key, {mixture.seed}) AS lot",
        f"ceil(documents / {mixture.block_rows}) AS blocks",
        f"least(target / greatest(source_size, 1), {mixture.max_epochs}) AS rate",
    ).selectExpr("*", "explode(sequence(0, least(repeats, blocks) - 1)) AS turn")
    return exploded.selectExpr(
        *("doc_id", "source", "size", "source_size", "target", "row_key", "lot"),
        *("floor(rate) AS epochs", "rate - floor(rate) AS chance"),
        "(pmod(lot, blocks) + turn) % blocks AS block",
        "(repeats - turn - 1) div blocks + 1 AS repeats",
    )


def _compute_source_targets(
    doc_sizes: DataFrame, mixture: MixtureConfig
) -> tuple[DataFrame, dict]:
    """Return source_key, documents, source_size and target per source, plus corpus-wide metrics."""
    totals = doc_sizes.groupBy("source_key", "source").agg(
        *named_exprs(documents="sum(repeats)", source_size="sum(size * repeats)")
    )
    metric_exprs = {
        "sources": "count(*)",
        "words": "sum(source_size)",
        "largest": "max(documents)",
    }
    sources, metrics = materialize_with_metrics(
        mixture.weighting(totals), store_as_table, **metric_exprs
    )
    budget = mixture.volume * (metrics["words"] or 0)
    cap_expr = f"{mixture.max_epochs} * source_size"

    # Water-filling: raise the words per unit of weight until no additional source hits its cap.
    words_per_weight = 0.0
    while True:
        is_capped = f"weight * {words_per_weight!r}D > {cap_expr}"
        capped_words, uncapped_weight = sources.selectExpr(
            f"sum(if({is_capped}, {cap_expr}, 0))",
            f"sum(if({is_capped}, 0, double(weight)))",
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            break
        words_per_weight = (budget - capped_words) / uncapped_weight
    target_expr = f"least(weight * {words_per_weight!r}D, double({cap_expr})) AS target"
    return (
        sources.selectExpr("source_key", "documents", "source_size", target_expr),
        metrics,
    )
