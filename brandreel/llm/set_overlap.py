"""Exact Jaccard similarity comparisons between materialized shingle sets.

If `folder` is given, intermediate tables are written to it and results are valid only while it exists.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandreel.functions.measures import named_exprs
from brandreel.llm.differences import delta_encode_sets
from brandreel.llm.words import lengths_to_offsets
from brandreel.operators.graphs import connected_components
from brandreel.operators.ranking import top_n_per_group
from brandreel.operators.skew import fits_broadcast, lookup_join
from brandreel.runtime import materialize_with_metrics, store_as_table

# Target size of the blocks a task compares, and the fixed overhead per row, both in shingles.
BLOCK_SHINGLES = 100_000
ROW_WEIGHT = 20
# Cost is measured in shingle lookups. Up to this threshold, comparing directly is faster than pruning.
LITTLE_WORK = 1e9
_WORK_TO_MOVE_A_SHINGLE = 20
_WORK_TO_OPEN_A_GROUP = 50_000


def store_with_count(
    rows: DataFrame, folder: str | None = None
) -> tuple[DataFrame, int]:
    """Materialize `rows` as a table in the shared folder and return it with its row count."""
    store = partial(store_as_table, folder=folder)
    stored, metrics = materialize_with_metrics(rows, store, total="count(*)")
    return stored, metrics["total"]


def filter_by_doc_ids(
    rows: DataFrame,
    ids: DataFrame,
    how: str = "left_semi",
    folder: str | None = None,
    count: int | None = None,
) -> DataFrame:
    """Keep the `rows` whose unique doc_id is in the single-column `ids`, or drop them with 'left_anti'.

    Pass `count` if `ids` is already materialized. If small enough to broadcast, it is used as is.
    """
    lookup_ids = ids.toDF("doc_id")
    if count is None or not fits_broadcast(count):
        lookup_ids, count = store_with_count(lookup_ids.distinct(), folder)
    # Only a null doc_id can repeat and cause skew, and a semi join drops nulls before the shuffle.
    hot_keys = [None] if how == "left_anti" else []
    return lookup_join(
        rows, lookup_ids, ["doc_id"], how, lookup_rows=count, hot=hot_keys
    )


def verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, percent: int, folder: str | None = None
) -> DataFrame:
    """Keep the `pairs` (a, b) whose `sets` (doc_id, shingles) have Jaccard similarity >= `percent`%."""
    pairs, count = store_with_count(pairs, folder)
    if not count:
        return pairs

    def join_shingle_set(rows: DataFrame, id_col: str) -> DataFrame:
        matching_sets = filter_by_doc_ids(
            sets, pairs.select(id_col), folder=folder, count=count
        )
        return rows.join(
            matching_sets.toDF(id_col, f"set_{id_col}").hint("merge"), id_col
        )

    if fits_broadcast(count):
        with_set_a = sets.toDF("a", "set_a").join(F.broadcast(pairs), "a")
    else:
        with_set_a = join_shingle_set(pairs, "a")
    with_both_sets = join_shingle_set(with_set_a, "b")
    # Substitute |A| + |B| - overlap for the union size so the intersection is computed only once.
    overlap = "size(array_intersect(set_a, set_b))"
    size_sum = "(size(set_a) + size(set_b))"
    return with_both_sets.where(
        f"{100 + percent}L * {overlap} >= {percent}L * {size_sum}"
    ).select("a", "b")


def find_cross_component_links(
    sets: DataFrame, percent: int, folder: str | None = None
) -> DataFrame:
    """Return verified edges (a, b) connecting every two components that have a similar document pair.

    `sets` has columns doc_id, component and shingles. Exact bounds prune it to groups of documents
    on the boundary between components. Documents outside a group's dominant (`main`) component form
    the probe side (`seeker`) and are compared block by block with the whole group, the build side
    (`host`). This avoids comparisons within a large component and never materializes candidate pairs.
    """

    def sort_and_search(tile: pa.Table) -> pa.Table:
        sort_keys = [
            ("is_host", "descending"),
            ("is_main", "descending"),
            ("doc_id", "ascending"),
        ]
        return _search_tile(tile.sort_by(sort_keys), percent)

    tiles = comparison_tiles(sets, percent, folder)
    grouped = tiles.groupBy("family", "group", "host_block", "seeker_block")
    return grouped.applyInArrow(sort_and_search, "a long, b long")


def comparison_tiles(
    sets: DataFrame, percent: int, folder: str | None = None
) -> DataFrame:
    """Return a row per document, tile and side: build (`host`) or probe (`seeker`).

    If the estimated cost exceeds `LITTLE_WORK`, as with pages generated from one template, documents
    are delta-encoded against their template and regrouped, so only the deltas are shuffled.
    """
    store = partial(store_as_table, folder=folder)
    boundary_docs = _find_boundary_documents(sets, percent, folder)
    members = store(boundary_docs.selectExpr("*", "main AS family", "main AS group"))
    layouts, metrics = materialize_with_metrics(
        _plan_block_layouts(members), store, work="sum(work)", n="count(*)"
    )
    demand_expr = f"{2 * percent}L * size(shingles) AS demand"
    token_sets = sets.selectExpr("doc_id", "shingles AS tokens", demand_expr)
    count = metrics["n"]
    if count and metrics["work"] > LITTLE_WORK:
        token_sets = store(
            delta_encode_sets(
                store(_with_boundary_cluster(sets, members)), percent, store
            )
        )
        members = _group_by_rare_token(token_sets, percent, folder)
        layouts, count = store_with_count(
            _choose_cheapest_layouts(store(_plan_block_layouts(members))), folder
        )
    tiled = (
        lookup_join(members, layouts, ["family", "group"], lookup_rows=count)
        .join(token_sets.select("doc_id", "tokens", "demand").hint("merge"), "doc_id")
        .selectExpr("*", "component = main AS is_main")
        .selectExpr("*", "explode(array_distinct(array(true, is_main))) AS is_host")
    )
    for block_col, on_side in (
        ("host_block", "is_host"),
        ("seeker_block", "NOT is_host"),
    ):
        hashed_block = f"array(pmod(xxhash64(doc_id), {block_col}s))"
        all_blocks = f"sequence(0, {block_col}s - 1)"
        tiled = tiled.selectExpr(
            "*", f"explode(if({on_side}, {hashed_block}, {all_blocks})) AS {block_col}"
        )
    return tiled.select(
        *("family", "group", "host_block", "seeker_block", "is_host", "is_main"),
        *("doc_id", "component", "tokens", "demand"),
    )


def _search_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return one edge from each probe row to each other component that has a matching build row.

    Build rows must come first. Probe documents also appear on the build side, so a pair of them is
    compared only once, from the one with the higher id.
    """
    ids, components, demands = (
        tile[name].to_numpy() for name in ("doc_id", "component", "demand")
    )
    offsets = lengths_to_offsets(pc.list_value_length(tile["tokens"]).to_numpy())
    _, codes = np.unique(
        pc.list_flatten(tile["tokens"]).to_numpy(), return_inverse=True
    )
    n_build, n_main = (pc.sum(tile[name]).as_py() for name in ("is_host", "is_main"))
    in_probe = np.zeros(len(codes), np.int64)
    edges = []
    for probe in range(n_build, len(tile)):
        probe_codes = codes[offsets[probe] : offsets[probe + 1]]
        build_end = n_main + np.searchsorted(ids[n_main:n_build], ids[probe])
        in_probe[probe_codes] = 1
        overlaps = np.diff(
            lengths_to_offsets(in_probe[codes[: offsets[build_end]]])[
                offsets[: build_end + 1]
            ]
        )
        in_probe[probe_codes] = 0
        is_similar = (
            2 * (100 + percent) * overlaps >= demands[:build_end] + demands[probe]
        )
        matches = np.flatnonzero(
            is_similar & (components[:build_end] != components[probe])
        )
        _, first_indices = np.unique(components[matches], return_index=True)
        edges += [
            {"a": ids[probe], "b": build_id} for build_id in ids[matches[first_indices]]
        ]
    return pa.Table.from_pylist(edges, pa.schema({"a": pa.int64(), "b": pa.int64()}))


def _find_boundary_documents(
    sets: DataFrame, percent: int, folder: str | None = None
) -> DataFrame:
    """Return documents that may match across components, keyed by the dominant (`main`) component."""
    entries = _filter_cross_component_candidates(
        _build_prefix_index(sets, percent, folder), folder
    )
    return entries.selectExpr(
        "main", "doc_id", "component", "demand AS size"
    ).distinct()


def _plan_block_layouts(members: DataFrame) -> DataFrame:
    """Compute the block counts and estimated search cost (`work`) of each group with probe rows."""
    weight = f"sum(size + {ROW_WEIGHT})"
    probe_filter = "FILTER (WHERE component != main)"
    cost_per_shingle = f"(count(*) {probe_filter} + {_WORK_TO_MOVE_A_SHINGLE})"
    layouts = members.groupBy("family", "group").agg(
        *named_exprs(
            host_blocks=f"ceil({weight} / {BLOCK_SHINGLES})",
            seeker_blocks=f"ceil({weight} {probe_filter} / {BLOCK_SHINGLES})",
            work=f"double({weight}) * {cost_per_shingle} + {_WORK_TO_OPEN_A_GROUP}",
        )
    )
    return layouts.where("seeker_blocks > 0")


def _with_boundary_cluster(sets: DataFrame, boundary_docs: DataFrame) -> DataFrame:
    """Return the sets of boundary documents, with a cluster id (`family`) for connected boundaries."""
    clusters = connected_components(
        boundary_docs.selectExpr("doc_id AS a", "main AS b")
    )
    boundary_sets = sets.join(boundary_docs, "doc_id", "left_semi")
    joined = boundary_sets.join(clusters.toDF("doc_id", "family"), "doc_id", "left")
    return joined.withColumn("family", F.coalesce("family", "doc_id"))


def _group_by_rare_token(
    deltas: DataFrame, percent: int, folder: str | None
) -> DataFrame:
    """Assign each cluster's documents to one group per rare token and to group 0, the whole cluster.

    A shared null sentinel is appended to each token list to catch matches with no token in common.
    """
    min_demands = deltas.groupBy("family").agg(*named_exprs(least_demand="min(demand)"))
    enriched = lookup_join(deltas, min_demands, ["family"]).selectExpr(
        "*", "size(tokens) AS size"
    )
    entries = enriched.selectExpr(
        "*", "posexplode(tokens || array(NULL)) AS (position, token)"
    )
    prefix_entries = entries.selectExpr(
        *("doc_id", "component", "family", "size", "demand", "least_demand"),
        "xxhash64(family, token) | 1 AS shingle",
        f"{2 * (100 + percent)}L * (size - position) - demand AS max_partner",
    ).where("max_partner >= least_demand")
    by_token = _filter_cross_component_candidates(
        prefix_entries, folder
    ).withColumnRenamed("shingle", "group")
    by_cluster = _with_dominant_component(enriched, "family", folder).selectExpr(
        "*", "0L AS group"
    )
    columns = ("family", "group", "main", "doc_id", "component", "size")
    return store_as_table(
        by_token.select(*columns).union(by_cluster.select(*columns)), folder
    )


def _choose_cheapest_layouts(layouts: DataFrame) -> DataFrame:
    """Keep each cluster's per-token groups, or only group 0 if searching the whole cluster is cheaper."""
    choices = layouts.groupBy("family").agg(
        *named_exprs(is_whole="sum(if(group = 0, work, -work)) < 0")
    )
    return lookup_join(layouts, choices, ["family"]).where("is_whole = (group = 0)")


def _filter_cross_component_candidates(
    entries: DataFrame, folder: str | None
) -> DataFrame:
    """Keep the `entries` that could match another component's entry for the same shingle.

    Each entry's `demand` must be at most the other's `max_partner`. This implements prefix and
    positional filtering (Xiao et al., "Efficient similarity joins for near duplicate detection",
    2008).
    """
    entries = store_as_table(entries, folder)
    keys = ["shingle", "demand"]
    limits = entries.groupBy(*keys, "component").agg(
        *named_exprs(limit="max(max_partner)")
    )
    # Per shingle and demand, the top two components by limit suffice to tell if any other can match.
    top_limits = top_n_per_group(limits, keys, [F.desc("limit"), "component"], 2).drop(
        "position"
    )
    top_limits = store_as_table(
        top_limits.toDF("shared", "rival_demand", "rival", "rival_limit"), folder
    )
    join_condition = """shingle = shared AND component != rival
              AND rival_demand <= max_partner AND demand <= rival_limit"""
    candidates = store_as_table(
        entries.join(top_limits, F.expr(join_condition), "left_semi"), folder
    )
    return _with_dominant_component(candidates, "shingle", folder)


def _with_dominant_component(
    rows: DataFrame, key: str, folder: str | None
) -> DataFrame:
    """Add a `main` column holding the most frequent component for each `key`."""
    sizes = rows.groupBy(key, "component").count()
    largest = sizes.groupBy(key).agg(
        *named_exprs(main="max_by(component, struct(count, component))")
    )
    dominant_components, count = store_with_count(largest, folder)
    return lookup_join(rows, dominant_components, [key], lookup_rows=count)


def _build_prefix_index(sets: DataFrame, percent: int, folder: str | None) -> DataFrame:
    """Index the rarest shingles of each set as (doc_id, component, demand, shingle, max_partner).

    Here `demand` is the set size. If a shingle is the rarest that two sets share, their overlap is
    limited to it and the shingles after it, so the other set can have at most `max_partner` shingles
    and still match. Shingles found in only one component are skipped, as they cannot link two.
    """
    doc_shingles = sets.selectExpr(
        "doc_id",
        "component",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    shingle_stats = doc_shingles.groupBy("shingle").agg(
        *named_exprs(frequency="count(*)", is_shared="min(component) < max(component)")
    )
    shared_shingles, count = store_with_count(
        shingle_stats.where("is_shared").drop("is_shared"), folder
    )
    ranked = (
        lookup_join(doc_shingles, shared_shingles, ["shingle"], lookup_rows=count)
        .groupBy("doc_id", "component", "size")
        .agg(
            *named_exprs(
                rarest_first="sort_array(collect_list(struct(frequency, shingle))).shingle"
            )
        )
    )
    prefix_length = (
        f"int(greatest(size(rarest_first) - ({percent} * size + 99) div 100 + 1, 0))"
    )
    return ranked.selectExpr(
        *("doc_id", "component", "size", "size(rarest_first) AS n_shared"),
        f"posexplode(slice(rarest_first, 1, {prefix_length})) AS (position, shingle)",
    ).selectExpr(
        *("doc_id", "component", "size AS demand", "shingle"),
        f"(n_shared - position) * {100 + percent}L div {percent} - size AS max_partner",
    )
