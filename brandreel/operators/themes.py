"""Cluster free-text trend names into themes.

Name variants (the `wording` column) normalize to the same name if they differ only in spacing, word
order, suffixes or a trailing place or audience ('slow mornings in the park'). Negations and
particles are significant, so 'dress up' and 'dress down' stay distinct. Distinct names are merged
only if their evidence consistently shares distinctive terms. Every rule is an equi-join on a key,
which avoids an all-pairs comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandreel.analyses import TREND
from brandreel.functions.measures import named_exprs
from brandreel.functions.text import name_key, words
from brandreel.functions.vocabulary import POLARITY_WORDS, extract_stems
from brandreel.operators.answers import select_latest_answers, normalize_name_columns
from brandreel.operators.graphs import connected_components
from brandreel.operators.ranking import top_n_per_group
from brandreel.operators.skew import lookup_join, with_group_aggregates
from brandreel.runtime import materialize, materialize_counted

# A stem is `cited` by a name if it meets the minimum share of that name's evidence and the minimum
# lift over all other names. It is also `typical` if count * ln(lift) meets the minimum significance.
MIN_CITED_SHARE = 0.4
MIN_CITED_LIFT = 3
MIN_TYPICAL_SIGNIFICANCE = 8

_QUALIFIER_PATTERN = r"\s+(?:at|for|in)\s.*"


def discover_trend_themes(trends: DataFrame, max_variants: int = 5) -> DataFrame:
    """Aggregate per theme: counts, most frequent category and evidence, and top name variants."""
    mentions, mention_count = _materialize_trend_mentions(trends)
    members, member_count = materialize_counted(_assign_themes(mentions, mention_count))
    with_theme = lookup_join(
        mentions, members.drop("mentions"), ["wording"], lookup_rows=member_count
    )
    theme_counts = with_theme.groupBy("theme").agg(
        *named_exprs(files="count(DISTINCT file_path)", mentions="count(*)")
    )
    variant_counts = members.groupBy("theme").agg(*named_exprs(wordings="count(*)"))
    top_variants = (
        top_n_per_group(
            members, ["theme"], [F.desc("mentions"), "wording"], max_variants
        )
        .groupBy("theme")
        .agg(
            *named_exprs(
                main_wordings="sort_array(collect_list(struct(position, wording))).wording"
            )
        )
    )
    modes = (
        with_theme.unpivot("theme", ["trend_category", "evidence"], "field", "value")
        .where("value != ''")
        .groupBy("theme", "field", "value")
        .count()
        .groupBy("theme")
        .pivot("field", ["trend_category", "evidence"])
        .agg(*named_exprs(usual="min_by(value, struct(-count, value))"))
    )
    return (
        theme_counts.join(variant_counts, "theme")
        .join(top_variants, "theme")
        .join(modes, "theme", "left")
    )


def trend_theme_members(trends: DataFrame) -> DataFrame:
    """Return each variant's mention count and theme, labeled by the theme's most frequent variant."""
    return _assign_themes(*_materialize_trend_mentions(trends))


def _materialize_trend_mentions(trends: DataFrame) -> tuple[DataFrame, int]:
    columns = (
        "file_path",
        "item.trend_name AS wording",
        "item.trend_category",
        "item.evidence",
    )
    mentions = normalize_name_columns(
        select_latest_answers(trends, TREND, *columns, each="emerging_trends"),
        "wording",
    )
    return materialize_counted(
        mentions.withColumn("trend_category", name_key("trend_category"))
    )


def _assign_themes(mentions: DataFrame, mention_count: int) -> DataFrame:
    """Map variants of a name to one graph `node`, and each connected component to a theme."""
    variants, variant_count = materialize_counted(_normalize_wordings(mentions))
    with_node = lookup_join(mentions, variants, ["wording"], lookup_rows=variant_count)
    edges = _link_by_evidence(
        *materialize_counted(_build_evidence_profiles(with_node, mention_count))
    )
    members = variants.join(connected_components(edges), "node", "left").selectExpr(
        "wording", "mentions", "coalesce(component, node) AS component"
    )
    theme_expr = "min_by(wording, struct(-mentions, wording))"
    return with_group_aggregates(
        materialize(members), ["component"], theme=theme_expr
    ).drop("component")


def _normalize_wordings(mentions: DataFrame) -> DataFrame:
    """Return each variant's mention count and `node`, the sorted stems of its canonical spelling.

    The canonical spelling is the most frequent one. A trailing qualifier is stripped only if the
    remainder also occurs as a variant.
    """

    def strip_separators(variant: Column | str) -> Column:
        return F.coalesce(
            F.nullif(F.array_join(words(variant), ""), F.lit("")), variant
        )

    mention_counts = mentions.groupBy("wording").agg(*named_exprs(mentions="count(*)"))
    unqualified = F.regexp_replace("wording", _QUALIFIER_PATTERN, "")
    variants, variant_count = materialize_counted(
        mention_counts.withColumns(
            {
                "whole": strip_separators("wording"),
                "bare": strip_separators(unqualified),
            }
        )
    )
    canonical = variants.groupBy("whole").agg(
        F.expr("min_by(wording, struct(-mentions, wording))")
    )
    for key in ("whole", "bare"):
        spellings = canonical.toDF(key, f"usual_{key}")
        variants = lookup_join(
            variants, spellings, [key], "left", lookup_rows=variant_count
        )
    spelling = F.coalesce("usual_bare", "usual_whole")
    node = F.nullif(F.array_join(F.sort_array(extract_stems(spelling)), " "), F.lit(""))
    return variants.select(
        "wording", "mentions", F.coalesce(node, spelling).alias("node")
    )


def _build_evidence_profiles(mentions: DataFrame, mention_count: int) -> DataFrame:
    """Return per-node mention counts (`sightings`), `cited` stems and rarest-first `typical` stems."""
    evidence_counts = materialize(mentions.groupBy("node", "evidence").count())
    stem_counts = materialize(
        with_group_aggregates(evidence_counts, ["node"], sightings="sum(count)")
        .withColumn("stem", F.explode(extract_stems("evidence")))
        .groupBy("node", "sightings", "stem")
        .agg(*named_exprs(citations="sum(count)"))
    )
    background_rate = (
        f"(all_citations - citations + 1) / ({mention_count} - sightings + 1)"
    )
    significant_stems = "collect_list(if(telling, struct(all_citations, stem), NULL))"
    return (
        with_group_aggregates(stem_counts, ["stem"], all_citations="sum(citations)")
        .selectExpr("*", f"citations / sightings / ({background_rate}) AS lift")
        .where(
            f"citations >= {MIN_CITED_SHARE} * sightings AND lift >= {MIN_CITED_LIFT}"
        )
        .selectExpr(
            "*",
            f"citations > 1 AND citations * ln(lift) >= {MIN_TYPICAL_SIGNIFICANCE} AS telling",
        )
        .groupBy("node", "sightings")
        .agg(
            *named_exprs(
                cited="collect_list(stem)",
                typical=f"sort_array({significant_stems}).stem",
            )
        )
    )


def _link_by_evidence(profiles: DataFrame, profile_count: int) -> DataFrame:
    """Link each node to the more frequent node, if any, whose typical stems it cites the most.

    The source must cite three of the target's typical stems (both if there are only two), and the
    target's typical stems must cover at least two thirds of the source's. Names that differ only by
    a negation or a particle are never linked.
    """
    candidates = lookup_join(
        find_link_candidates(profiles), profiles, ["node"], lookup_rows=profile_count
    )
    targets = profiles.selectExpr(
        "node AS b", "sightings AS b_sightings", "typical AS b_typical"
    )
    return (
        lookup_join(candidates, targets, ["b"], lookup_rows=profile_count)
        .where("b_sightings > sightings OR b_sightings = sightings AND b < node")
        .where(_topic_stems("node") != _topic_stems("b"))
        .selectExpr("*", "size(array_intersect(cited, b_typical)) AS shared")
        .where("shared >= least(3, size(b_typical))")
        .where("3 * size(array_intersect(typical, b_typical)) >= 2 * size(typical)")
        .groupBy(F.expr("node AS a"))
        .agg(*named_exprs(b="max_by(b, struct(shared, b_sightings, b))"))
    )


def find_link_candidates(profiles: DataFrame) -> DataFrame:
    """Pair each `node` with every target `b` whose typical stems it may cite enough of to link.

    Uses prefix filtering: the two rarest of three cited stems never include the target's most common
    stem, so that stem is left out of the join keys. Names that share only that stem and one other
    are therefore never paired, however many of them there are.
    """
    prefix_pairs = _explode_pairs_sql(
        "slice(typical, 1, greatest(size(typical) - 1, 2))"
    )
    target_pairs, pair_count = materialize_counted(
        _select_link_targets(profiles).selectExpr("node AS b", prefix_pairs)
    )
    source_pairs = profiles.selectExpr("node", _explode_pairs_sql("cited"))
    # A stem pair can have any number of targets, so the rows of a hot key must not be broadcast.
    matches = lookup_join(
        source_pairs, target_pairs, ["pair"], lookup_rows=pair_count, hot=()
    )
    return matches.select("node", "b").distinct()


def _select_link_targets(profiles: DataFrame) -> DataFrame:
    """Keep the two most frequent nodes with distinct topics for each set of typical stems.

    Nodes with the same set pass the same evidence checks, and the same-topic filter excludes at most
    one of the two. Any node that could link to a pruned target can therefore link to a retained one
    that is at least as frequent.
    """
    top_per_topic = (
        profiles.where("size(typical) > 1")
        .groupBy("typical", _topic_stems("node").alias("topic"))
        .agg(
            *named_exprs(
                node="min_by(node, struct(-sightings, node))", most="max(sightings)"
            )
        )
    )
    return top_n_per_group(top_per_topic, ["typical"], [F.desc("most"), "node"], 2)


def _topic_stems(node_column: str) -> Column:
    """Return a node's stems, excluding negations and particles."""
    return F.array_except(
        F.split(node_column, " "), extract_stems(F.lit(" ".join(POLARITY_WORDS)))
    )


def _explode_pairs_sql(stems_expr: str) -> str:
    pairs_expr = f"transform(filter({stems_expr}, it -> it > first), second -> first || ' ' || second)"
    return f"explode(flatten(transform({stems_expr}, first -> {pairs_expr}))) AS pair"
