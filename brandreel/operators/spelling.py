"""Fuzzy-match brand names within edit distance 1, using equi-joins rather than pairwise checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandreel.analyses import MENTIONS, SENTIMENT
from brandreel.functions.measures import named_exprs
from brandreel.functions.text import name_key
from brandreel.operators.answers import select_answers, normalize_name_columns
from brandreel.operators.graphs import connected_components
from brandreel.operators.skew import with_group_aggregates
from brandreel.runtime import materialize

# Shorter names are too similar to one another for a single edit to reliably indicate a typo.
MIN_FUZZY_LENGTH = 5


def count_brand_spellings(sentiment: DataFrame, mentions: DataFrame) -> DataFrame:
    """Count the `occurrences` of each brand name `spelling` across all stored answers."""
    spelling_sql = "item.brand_name AS spelling"
    detected = select_answers(
        sentiment, SENTIMENT, spelling_sql, each="brands_detected"
    )
    mentioned = select_answers(mentions, MENTIONS, spelling_sql, each="brand_mentions")
    spellings = detected.union(mentioned).where("spelling IS NOT NULL")
    return spellings.groupBy("spelling").agg(*named_exprs(occurrences="count(*)"))


def resolve_brand_names(spellings: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Match each spelling to a `brand` in the lexicon at an edit `distance` of 0 or 1.

    Exact matches take precedence, then the lexicographically smallest brand. Both columns are null
    if no brand matches.
    """
    brands = normalize_name_columns(lexicon.where("kind = 'brand'"), "term")
    brand_keys = (
        brands.select("term", _explode_match_keys("term"))
        .groupBy("key")
        .agg(*named_exprs(brand="min(term)"))
    )
    spelling_keys = spellings.withColumn("name", name_key("spelling")).select(
        "spelling", "occurrences", _explode_match_keys("name")
    )
    best_match_sql = (
        "min(if(brand IS NULL, NULL, struct(least(place, 1) AS distance, brand)))"
    )
    return (
        spelling_keys.join(brand_keys, "key", "left")
        .groupBy("spelling", "occurrences")
        .agg(*named_exprs(best=best_match_sql))
        .selectExpr("spelling", "occurrences", "best.brand", "best.distance")
    )


def brand_spelling_groups(spellings: DataFrame) -> DataFrame:
    """Cluster lowercase brand names into connected components linked by single edits.

    Each group is named after its most frequent member.
    """
    brands = materialize(
        normalize_name_columns(
            spellings.withColumnRenamed("spelling", "brand"), "brand"
        )
        .groupBy("brand")
        .agg(*named_exprs(occurrences="sum(occurrences)"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    node_keys = brands.selectExpr(
        "node AS a", f"explode({_edit_keys_sql('brand')}) AS key"
    )
    # Names that share a key form a clique, so an edge to one representative is enough.
    shared_keys = (
        node_keys.groupBy("key")
        .agg(*named_exprs(b="min(a)", names="count(*)"))
        .where("names > 1")
    )
    components = connected_components(node_keys.join(shared_keys, "key"))
    members = brands.join(components, "node", "left").selectExpr(
        "brand", "occurrences", "coalesce(component, node) AS component"
    )
    return with_group_aggregates(
        materialize(members),
        ["component"],
        group_name="min_by(brand, struct(-occurrences, brand))",
        group_size="count(*)",
    ).drop("component")


def _edit_keys_sql(column: str) -> str:
    """Return SQL for the blocking keys of `column`, one per deletion or insertion position.

    Two different names share a key if and only if their Levenshtein distance is 1. Keys are hashed,
    so their total size grows linearly with the name's length rather than quadratically.
    """
    prefix_length = "gap div 2"
    suffix_start = "(gap + 1) div 2 + 1"
    pattern_sql = f"concat({prefix_length}, ':', left({column}, {prefix_length}), substr({column}, {suffix_start}))"
    return f"""if(length({column}) >= {MIN_FUZZY_LENGTH},
                  transform(sequence(0, 2 * length({column})), gap -> unhex(md5({pattern_sql}))),
                  array())"""


def _explode_match_keys(column: str) -> Column:
    keys_sql = f"concat(array(unhex(md5('=' || {column}))), {_edit_keys_sql(column)})"
    return F.expr(f"posexplode({keys_sql}) AS (place, key)")
