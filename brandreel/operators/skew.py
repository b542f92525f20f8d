"""Skew-resistant joins that keep tasks balanced on hot keys without dropping any rows."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandreel.functions.measures import named_exprs
from brandreel.limits import MIB
from brandreel.operators.key_filter import MAX_FILTER_KEYS, mark_possible_matches
from brandreel.runtime import materialize, materialize_counted, materialize_with_metrics

# A key is hot if it alone would give a task more rows than this.
HOT_KEY_ROWS = 20_000
# Only the most frequent keys are handled separately; any other key has under 0.1% of the rows.
MAX_HOT_KEYS = 1000
MAX_SALT_BUCKETS = 4096
MAX_BROADCAST_ROWS = 200_000
# Broadcast threshold for rows of unknown width, measured as serialized JSON.
MAX_BROADCAST_BYTES = 32 * MIB
# Hot keys only affect the query plan, so they are detected in a sample. A key at the hot threshold
# contributes about this many sampled rows.
_TARGET_SAMPLE_ROWS = 2000


def fits_broadcast(count: float) -> bool:
    """Return whether `count` narrow rows, such as paths or words, are few enough to broadcast."""
    return count <= MAX_BROADCAST_ROWS


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    lookup_rows: int | None = None,
    counted_in: DataFrame | None = None,
    hot: Sequence | None = None,
) -> DataFrame:
    """Join `rows`, which may be heavily skewed, to a `lookup` with a few rows per key.

    A narrow lookup is broadcast if `lookup_rows` is known and small. Otherwise, rows whose last
    join key is hot are broadcast-joined to just their lookup rows, or salted if even those are too
    large; the remaining rows use a regular join. `counted_in` optionally provides a cheaper
    DataFrame than `rows` for detecting hot keys, and `hot` the keys themselves, including null.
    `how` can be any join type that does not keep unmatched lookup rows.

    Semi and anti joins with a known `lookup_rows` of at most `MAX_FILTER_KEYS` first prefilter the
    rows that definitely have no match, so that little more than the matching rows is shuffled.
    """
    keys = list(keys)
    lookup_size = math.inf if lookup_rows is None else lookup_rows
    if fits_broadcast(lookup_size):
        return rows.join(F.broadcast(lookup), keys, how)
    is_semi_or_anti = how in ("left_semi", "left_anti")
    if not (
        is_semi_or_anti
        and lookup_size <= MAX_FILTER_KEYS
        and _key_types_match(rows, lookup, keys)
    ):
        return _join_hot_keys_separately(rows, lookup, keys, how, counted_in, hot)

    candidates, unmatched = _split_by_possible_match(rows, lookup, keys)
    hot = hot and [value for value in hot if value is not None]
    joined = _join_hot_keys_separately(candidates, lookup, keys, how, counted_in, hot)
    return joined.unionByName(unmatched) if how == "left_anti" else joined


def _key_types_match(rows: DataFrame, lookup: DataFrame, keys: list[str]) -> bool:
    return rows.select(*keys).dtypes == lookup.select(*keys).dtypes


def _split_by_possible_match(
    rows: DataFrame, lookup: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those that may have a match in `lookup` and those that cannot."""
    flag_col = f"_{uuid.uuid4().hex}"
    flagged = mark_possible_matches(rows, lookup, keys, flag_col)
    # Keep the filter nondeterministic: Spark pushes semi and anti joins below deterministic
    # filters, which would shuffle all rows.
    candidates = flagged.where(F.col(flag_col) & (F.spark_partition_id() >= 0))
    return candidates.drop(flag_col), flagged.where(~F.col(flag_col)).drop(flag_col)


def _join_hot_keys_separately(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    counted_in: DataFrame | None,
    hot: Sequence | None,
) -> DataFrame:
    if hot is None:
        hot = find_hot_keys(rows if counted_in is None else counted_in, keys[-1])
    if not hot:
        return rows.join(lookup, keys, how)
    is_hot = F.col(keys[-1]).isin([value for value in hot if value is not None])
    is_hot_or_null = is_hot | F.isnull(keys[-1])
    hot_joined = _join_hot_rows(
        rows.where(is_hot_or_null), lookup.where(is_hot), keys, how
    )
    return rows.where(~is_hot_or_null).join(lookup, keys, how).unionByName(hot_joined)


def _join_hot_rows(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    row_json_sql = (
        f"to_json(struct({', '.join(f'`{name}`' for name in lookup.columns)}))"
    )
    lookup, metrics = materialize_with_metrics(
        lookup, bytes=f"coalesce(sum(octet_length({row_json_sql})), 0)"
    )
    if metrics["bytes"] <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), keys, how)
    return _salted_join(rows, lookup, keys, how)


def _salted_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Salt the most frequent keys in `rows` and replicate their `lookup` rows to every bucket."""
    key_col, num_buckets_col, salt_col = (f"_{uuid.uuid4().hex}" for _ in range(3))
    num_buckets = F.least(F.ceil(F.count("*") / HOT_KEY_ROWS), F.lit(MAX_SALT_BUCKETS))
    buckets_per_key = rows.groupBy(F.struct(*keys).alias(key_col)).agg(
        num_buckets.alias(num_buckets_col)
    )
    top_keys = F.broadcast(
        materialize(
            buckets_per_key.orderBy(F.desc(num_buckets_col)).limit(MAX_HOT_KEYS)
        )
    )

    def add_salt(df: DataFrame, salt_func: Callable[[Column], Column]) -> DataFrame:
        with_buckets = df.join(top_keys, F.struct(*keys) == F.col(key_col), "left")
        return with_buckets.withColumn(
            salt_col, salt_func(F.coalesce(num_buckets_col, F.lit(1)))
        ).drop(key_col, num_buckets_col)

    # Materialize because a retried task might otherwise assign different salts.
    salted = materialize(add_salt(rows, _assign_salt))
    return salted.join(
        add_salt(lookup, _explode_salts).hint("merge"), [*keys, salt_col], how
    ).drop(salt_col)


def _assign_salt(count: Column) -> Column:
    return F.pmod(F.hash(F.monotonically_increasing_id()), count)


def _explode_salts(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Add per-group SQL `aggregates` to materialized `rows`. The `keys` must not be null.

    A window function would give the same result but send each group to a single task.
    """
    groups, num_groups = materialize_counted(
        rows.groupBy(*keys).agg(*named_exprs(**aggregates))
    )
    return lookup_join(rows, groups, keys, lookup_rows=num_groups)


def left_join_all(
    inputs: Sequence[DataFrame],
    key: str,
    counted_in: Sequence[DataFrame] | None = None,
    bucketed: bool = False,
) -> DataFrame:
    """Left-join the other `inputs` to the first on a non-null `key` that may repeat in any of them.

    Every input is shuffled once. If a key would produce too many rows for one task, the input with
    the most rows for that key is salted and the others are replicated to every salt bucket.
    `counted_in` optionally provides, for each input, a DataFrame with the same keys that is cheaper
    to scan. If the inputs are identically `bucketed` by the key, only hot-key rows are shuffled.
    """
    bucket_counts, salted_side_by_key = _plan_salting(counted_in or inputs, key)
    if not bucket_counts:
        return _merge_join_all(inputs, [key])
    if not bucketed:
        return _salted_merge_join(inputs, key, bucket_counts, salted_side_by_key)
    is_hot = F.col(key).isin(list(bucket_counts))
    hot_joined = _salted_merge_join(
        [rows.where(is_hot) for rows in inputs], key, bucket_counts, salted_side_by_key
    )
    return _merge_join_all([rows.where(~is_hot) for rows in inputs], [key]).unionByName(
        hot_joined
    )


def _salted_merge_join(
    inputs: Sequence[DataFrame], key: str, slices: dict, salted_side_by_key: dict
) -> DataFrame:
    map_args = (F.lit(item) for pair in slices.items() for item in pair)
    is_hot = F.col(key).isin(list(slices))
    num_buckets = F.when(is_hot, F.create_map(*map_args)[F.col(key)]).otherwise(1)
    all_salts = _explode_salts(num_buckets)
    assigned_salt = _assign_salt(num_buckets)

    def salt_input(index: int) -> DataFrame:
        salted_keys = [
            value for value, side in salted_side_by_key.items() if side == index
        ]
        is_salted = F.col(key).isin(salted_keys)
        rows = inputs[index].where(~is_salted).withColumn("_slice", all_salts)
        if salted_keys:
            # Materialize because a retried task might otherwise assign different salts.
            salted = materialize(
                inputs[index].where(is_salted).withColumn("_slice", assigned_salt)
            )
            rows = rows.unionByName(salted)
        return rows.withColumn(f"_dealt_{index}", is_salted)

    flag_cols = [f"_dealt_{index}" for index in range(len(inputs))]
    joined = _merge_join_all(
        [salt_input(index) for index in range(len(inputs))], [key, "_slice"]
    )
    # Drop buckets that received no salted rows, which would otherwise look like unmatched keys.
    is_populated = ~is_hot | F.expr(" OR ".join(flag_cols))
    return joined.where(is_populated).drop("_slice", *flag_cols)


def _merge_join_all(inputs: Sequence[DataFrame], keys: list[str]) -> DataFrame:
    # Force a sort-merge join so Spark does not broadcast wide rows that are small on disk.
    return reduce(
        lambda left, right: left.join(right.hint("merge"), keys, "left"), inputs
    )


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the likely hot values of `key` in `rows`, including null, most frequent first."""
    counts = rows.select(key).sample(_sample_fraction(), seed=0).groupBy(key).count()
    hot_keys = counts.where(f"{_estimated_rows_sql('count')} > {HOT_KEY_ROWS}")
    return [row[key] for row in hot_keys.orderBy(F.desc("count")).take(MAX_HOT_KEYS)]


def _sample_fraction() -> float:
    return min(1.0, _TARGET_SAMPLE_ROWS / HOT_KEY_ROWS)


def _estimated_rows_sql(sample_count: str) -> str:
    """Return SQL that estimates a key's row count from its `sample_count`.

    The first sampled row only shows that the key exists, so it is not scaled up.
    """
    return f"bigint(if({sample_count} > 1, 1 + ({sample_count} - 1) / {_sample_fraction()}D, {sample_count}))"


def _plan_salting(inputs: Sequence[DataFrame], key: str) -> tuple[dict, dict]:
    """Return each hot key's number of salt buckets and the index of the input to salt."""
    sides = range(len(inputs))
    tagged = reduce(
        DataFrame.union, (inputs[i].selectExpr(key, f"{i} AS side") for i in sides)
    )
    counts_sql = ", ".join(_estimated_rows_sql(f"count_if(side = {i})") for i in sides)
    output_rows_sql = " * ".join(f"greatest(counts[{i}], 1D)" for i in sides)
    hot_key_stats = (
        tagged.sample(_sample_fraction(), seed=0)
        .groupBy(key)
        .agg(F.expr(f"array({counts_sql}) AS counts"))
        .selectExpr("*", f"{output_rows_sql} AS combinations")
        .where(f"combinations > {HOT_KEY_ROWS}")
        .orderBy(F.desc("combinations"))
        .take(MAX_HOT_KEYS)
    )
    bucket_counts = {
        row[key]: min(
            math.ceil(row.combinations / HOT_KEY_ROWS),
            max(row.counts),
            MAX_SALT_BUCKETS,
        )
        for row in hot_key_stats
    }
    return bucket_counts, {
        row[key]: row.counts.index(max(row.counts)) for row in hot_key_stats
    }
