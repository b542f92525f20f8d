"""Brand insights from each file's latest answers. Brand names are lowercased and trimmed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandreel.analyses import MENTIONS, SENTIMENT, TREND, VIDEO
from brandreel.functions.measures import named_exprs
from brandreel.functions.paths import get_source_path
from brandreel.functions.text import distinct_name_keys, name_key
from brandreel.functions.times import utc_day, utc_week
from brandreel.operators.answers import (
    join_by_file,
    filter_by_stage,
    select_latest_answers,
    normalize_name_columns,
)
from brandreel.operators.graphs import page_rank
from brandreel.operators.outcomes import (
    FAILS_COMPLIANCE,
    NEEDS_MODERATION,
    brands_per_video,
    compliance_outcomes,
    moderation_outcomes,
)
from brandreel.operators.ranking import top_n_per_group
from brandreel.operators.skew import lookup_join
from brandreel.runtime import materialize_counted, materialize_with_metrics

# Longer brand lists are split into N x N tiles to spread pair generation across tasks.
_BRANDS_PER_TILE = 64


def get_latest_appearances(sentiment: DataFrame, *columns: str) -> DataFrame:
    """Return one row per named brand in each video's latest sentiment answer, plus `columns`."""
    appearances = select_latest_answers(
        sentiment,
        SENTIMENT,
        "item.brand_name AS brand",
        *columns,
        each="brands_detected",
    )
    return normalize_name_columns(appearances, "brand")


def brand_share_of_voice(sentiment: DataFrame) -> DataFrame:
    """Compute each brand's video count and share of voice per week and content category.

    Chunks of the same source video count as one video.
    """
    appearances = get_latest_appearances(
        sentiment, "file_path", "ingested_at", "payload.content_category"
    )
    video_counts = appearances.groupBy(
        utc_week("ingested_at").alias("week"),
        F.coalesce(name_key("content_category"), F.lit("unknown")).alias("category"),
        "brand",
    ).agg(F.count_distinct(get_source_path("file_path")).alias("videos"))
    totals = video_counts.groupBy("week", "category").agg(
        *named_exprs(total="sum(videos)")
    )
    return video_counts.join(totals, ["week", "category"]).selectExpr(
        "week", "category", "brand", "videos", "videos / total AS share"
    )


def brand_sentiment_trend(sentiment: DataFrame) -> DataFrame:
    """Compute each brand's mean sentiment (-1 to 1) per upload day and rolling 7-day window."""
    appearances = get_latest_appearances(sentiment, "ingested_at", "item.sentiment")
    daily = appearances.groupBy("brand", utc_day("ingested_at").alias("day")).agg(
        *named_exprs(
            appearances="count(*)",
            score="count_if(sentiment = 'positive') - count_if(sentiment = 'negative')",
        )
    )
    window_7d = "OVER (PARTITION BY brand ORDER BY unix_date(day) RANGE 6 PRECEDING)"
    return daily.selectExpr(
        "brand",
        "day",
        "appearances",
        "score / appearances AS net_sentiment",
        f"sum(appearances) {window_7d} AS appearances_7d",
        f"sum(score) {window_7d} / sum(appearances) {window_7d} AS net_sentiment_7d",
    )


def brand_pairs(sentiment: DataFrame) -> DataFrame:
    """Return brand pairs that co-occur in videos, with their lift (observed / expected count).

    Pairs are generated from each video's own brand list, so every generated pair is in the result.
    Videos with identical lists are pre-aggregated.
    """
    brand_lists, metrics = materialize_with_metrics(
        brands_per_video(sentiment).where("size(brands) > 0").groupBy("brands").count(),
        videos="coalesce(sum(count), 0)",
    )
    brand_totals, brand_count = materialize_counted(
        brand_lists.selectExpr("explode(brands) AS brand", "count")
        .groupBy("brand")
        .agg(*named_exprs(files="sum(count)"))
    )
    multi_brand_lists = brand_lists.where("size(brands) > 1").selectExpr(
        "brands AS firsts", "brands AS seconds", "count"
    )
    pairs = _count_pairs(multi_brand_lists, "brand_a < brand_b")
    joined_df = pairs
    for side in ("a", "b"):
        side_totals = brand_totals.toDF(f"brand_{side}", f"files_{side}")
        joined_df = lookup_join(
            joined_df,
            side_totals,
            [f"brand_{side}"],
            lookup_rows=brand_count,
            counted_in=pairs,
        )
    lift_expr = (
        f"double(files) * {metrics['videos']} / (double(files_a) * files_b) AS lift"
    )
    return joined_df.selectExpr(
        "brand_a", "brand_b", "files", "files_a", "files_b", lift_expr
    )


def brand_rivalry_rank(sentiment: DataFrame) -> DataFrame:
    """Compute brand PageRank, with edges from each video's primary brands to its competitors.

    `challengers` is the brand's in-degree.
    """
    brand_roles = select_latest_answers(
        sentiment,
        SENTIMENT,
        "payload.brands_detected.brand_name AS names",
        "payload.brands_detected.role AS roles",
    )
    primaries, competitors = (
        distinct_name_keys(F.expr(f"filter(names, (name, i) -> roles[i] = '{role}')"))
        for role in ("primary", "competitor")
    )
    brand_lists = brand_roles.groupBy(
        primaries.alias("firsts"), competitors.alias("seconds")
    ).count()
    edges = _count_pairs(brand_lists, "brand_a != brand_b").toDF(
        "source", "target", "weight"
    )
    return page_rank(edges).selectExpr(
        "node AS brand", "in_degree AS challengers", "score"
    )


def seen_versus_spoken(sentiment: DataFrame, mentions: DataFrame) -> DataFrame:
    """Count the videos where each brand is only seen, only spoken or both, and sentiment conflicts.

    Only videos with a payload from both models are included.
    """
    seen = select_latest_answers(
        sentiment,
        SENTIMENT,
        "file_path",
        "payload IS NOT NULL AS answered",
        "payload.brands_detected.brand_name AS seen_names",
        "payload.brands_detected.sentiment AS seen_sentiments",
    )
    spoken = select_latest_answers(
        filter_by_stage(mentions, VIDEO),
        MENTIONS,
        "file_path",
        "payload IS NOT NULL AS answered",
        "payload.brand_mentions.brand_name AS spoken_names",
        "payload.brand_mentions.sentiment AS spoken_sentiments",
    )
    stack_args = ", ".join(
        f"'{side}', {side}_names, {side}_sentiments" for side in ("seen", "spoken")
    )
    exploded_df = (
        join_by_file(seen.where("answered"), spoken.where("answered"))
        .selectExpr("file_path", f"stack(2, {stack_args}) AS (side, names, sentiments)")
        .selectExpr(
            "file_path",
            "side",
            "inline(arrays_zip(names, sentiments)) AS (brand, tone)",
        )
    )
    conflict_expr = " OR ".join(
        f"any(side = 'seen' AND tone <=> '{seen_tone}') AND any(side = 'spoken' AND tone <=> '{spoken_tone}')"
        for seen_tone, spoken_tone in (
            ("positive", "negative"),
            ("negative", "positive"),
        )
    )
    return (
        normalize_name_columns(exploded_df, "brand")
        .groupBy("file_path", "brand")
        .agg(
            *named_exprs(
                seen="any(side = 'seen')",
                spoken="any(side = 'spoken')",
                opposed=conflict_expr,
            )
        )
        .groupBy("brand")
        .agg(
            *named_exprs(
                seen_only="count_if(NOT spoken)",
                spoken_only="count_if(NOT seen)",
                seen_and_spoken="count_if(seen AND spoken)",
                conflicts="count_if(opposed)",
            )
        )
    )


def brand_risk_exposure(
    sentiment: DataFrame, moderation: DataFrame, compliance: DataFrame
) -> DataFrame:
    """Compute each brand's total, flagged and failing video counts and mean safety score."""
    outcomes = moderation_outcomes(moderation), compliance_outcomes(compliance)
    videos = join_by_file(brands_per_video(sentiment), *outcomes, how="left")
    return (
        videos.selectExpr("*", "explode(brands) AS brand")
        .groupBy("brand")
        .agg(
            *named_exprs(
                files="count(*)",
                flagged_files=f"count_if({NEEDS_MODERATION})",
                failing_files=f"count_if({FAILS_COMPLIANCE})",
                mean_safety_score="avg(brand_safety_score)",
            )
        )
    )


def paid_versus_organic(mentions: DataFrame) -> DataFrame:
    """Compute the volume and positive share of each brand's paid and organic mentions.

    Results are reported per stage and rolled up under the stage 'all'.
    """
    latest_mentions = select_latest_answers(
        mentions,
        MENTIONS,
        "stage",
        "file_path",
        "item.brand_name AS brand",
        "item.sentiment",
        """if(item.mention_type IN ('paid', 'organic'), item.mention_type, 'unknown')
           AS mention_type""",
        "if(item.mention_count > 0, item.mention_count, 1) AS weight",
        each="brand_mentions",
    )
    per_file = (
        normalize_name_columns(latest_mentions, "brand")
        .groupBy("stage", "file_path", "brand", "mention_type")
        .agg(
            *named_exprs(
                weight="sum(weight)",
                positive="sum(if(sentiment = 'positive', weight, 0))",
            )
        )
    )
    return (
        per_file.withColumn("stage", F.expr("explode(array(stage, 'all'))"))
        .groupBy("brand", "mention_type", "stage")
        .agg(
            *named_exprs(
                files="count(*)",
                mentions="sum(weight)",
                positive_share="sum(positive) / sum(weight)",
            )
        )
    )


def campaign_shortlist(
    sentiment: DataFrame,
    trends: DataFrame,
    compliance: DataFrame,
    moderation: DataFrame,
    limit: int = 3,
) -> DataFrame:
    """Return each primary brand's top `limit` videos by campaign opportunity score.

    Only positive videos approved by both moderation and compliance are eligible.
    """
    positive_videos = select_latest_answers(
        sentiment,
        SENTIMENT,
        "file_path",
        "payload.primary_brand AS brand",
        "payload.overall_sentiment",
    ).where("overall_sentiment IN ('positive', 'very_positive')")
    scored_videos = select_latest_answers(
        trends,
        TREND,
        "file_path",
        "payload.campaign_opportunity_score",
        "payload.campaign_angle_suggestion AS campaign_angle",
    ).where("campaign_opportunity_score IS NOT NULL")
    outcomes = moderation_outcomes(moderation), compliance_outcomes(compliance)
    candidates = (
        join_by_file(
            normalize_name_columns(positive_videos, "brand"), scored_videos, *outcomes
        )
        .where("brand != 'none'")
        .where("moderation_action = 'approve' AND approval_recommendation = 'approve'")
    )
    order_by = [F.desc("campaign_opportunity_score"), "file_path"]
    return top_n_per_group(candidates, ["brand"], order_by, limit).selectExpr(
        "brand", "position", "file_path", "campaign_opportunity_score", "campaign_angle"
    )


def _count_pairs(brand_lists: DataFrame, condition: str) -> DataFrame:
    """Count `files` for each (brand_a, brand_b) in `firsts` x `seconds` that matches `condition`.

    Each input row represents `count` videos. Long lists are split into tiles and repartitioned so
    that no single task has to generate all the pairs of one list.
    """

    def explode_slices(array_col: str) -> str:
        starts = f"sequence(1, greatest(size({array_col}), 1), {_BRANDS_PER_TILE})"
        return f"explode(transform({starts}, at -> slice({array_col}, at, {_BRANDS_PER_TILE})))"

    return (
        brand_lists.selectExpr(
            "count", "seconds", f"{explode_slices('firsts')} AS firsts"
        )
        .selectExpr("count", "firsts", f"{explode_slices('seconds')} AS seconds")
        .repartition("firsts", "seconds")
        .selectExpr("count", "seconds", "explode(firsts) AS brand_a")
        .selectExpr("count", "brand_a", "explode(seconds) AS brand_b")
        .where(condition)
        .groupBy("brand_a", "brand_b")
        .agg(*named_exprs(files="sum(count)"))
    )
