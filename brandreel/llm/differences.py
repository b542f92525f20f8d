"""Delta-encode shingle sets against a template of their family's majority shingles.

Pages generated from one template share nearly every shingle, so shared shingles cannot identify
the near-duplicates among them, but the shingles they add or omit can. For any template, two sets
have the same symmetric difference as their deltas, so comparing the deltas is lossless.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from brandreel.functions.measures import named_exprs
from brandreel.operators.skew import lookup_join


def delta_encode_sets(
    sets_df: DataFrame,
    threshold_pct: int,
    materialize_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return doc_id, component, family, `tokens` and `demand` for materialized sets with a family.

    `tokens` holds the delta shingles shared with another family member, rarest first. `demand` is
    the set's contribution to the required overlap: two members match if their demands sum to at
    most 2 * (100 + threshold_pct) times the number of tokens they share.
    """
    family_sizes_df = sets_df.groupBy("family").agg(*named_exprs(members="count(*)"))
    by_shingle = sets_df.selectExpr("family", "explode(shingles) AS shingle").groupBy(
        "family", "shingle"
    )
    counts_df = lookup_join(
        by_shingle.count(), family_sizes_df, ["family"], counted_in=sets_df
    )
    # A template's size is at most twice the family's mean set size.
    majority_by_family = counts_df.where("2 * count > members").groupBy("family")
    templates_df = materialize_fn(
        majority_by_family.agg(*named_exprs(template="collect_list(shingle)"))
    )

    template_expr = "coalesce(template, array())"
    delta_expr = f"array_except(shingles, {template_expr}) || array_except({template_expr}, shingles)"
    deltas_df = materialize_fn(
        lookup_join(sets_df, templates_df, ["family"], "left").selectExpr(
            *("doc_id", "component", "family", f"{delta_expr} AS differing"),
            f"{100 + threshold_pct}L * size(differing) - {100 - threshold_pct}L * size(shingles) AS demand",
        )
    )
    tokens_df = deltas_df.selectExpr("doc_id", "family", "explode(differing) AS token")
    shared_tokens_df = materialize_fn(
        tokens_df.groupBy("family", "token").count().where("count > 1")
    )
    by_doc = lookup_join(tokens_df, shared_tokens_df, ["family", "token"]).groupBy(
        "doc_id"
    )
    doc_tokens_df = by_doc.agg(
        *named_exprs(tokens="sort_array(collect_list(struct(count, token))).token")
    )
    return deltas_df.join(doc_tokens_df, "doc_id", "left").selectExpr(
        "doc_id", "component", "family", "coalesce(tokens, array()) AS tokens", "demand"
    )
