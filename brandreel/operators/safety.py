"""Safety and compliance insights from each file's latest answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandreel.analyses import (
    COMPLIANCE,
    FLAGGED_MODERATION_ACTIONS,
    MENTIONS,
    MODERATION,
    TREND,
    VIDEO,
    Analysis,
)
from brandreel.functions.measures import named_exprs
from brandreel.functions.paths import get_chunk_number, get_source_path
from brandreel.functions.times import parse_duration_seconds
from brandreel.limits import MAX_COMPLETION_BYTES
from brandreel.operators.answers import (
    filter_by_stage,
    select_answers,
    select_latest_answers,
)
from brandreel.operators.chunking import chunk_seconds
from brandreel.operators.outcomes import (
    brands_per_video,
    compliance_outcomes,
    moderation_outcomes,
)
from brandreel.operators.skew import lookup_join

HARM_CATEGORIES = tuple(MODERATION.shape.fields["moderation_categories"].fields)

_ACTIONS_STRICTEST_FIRST = f"array{(*FLAGGED_MODERATION_ACTIONS, 'approve')}"


def harm_category_levels(moderation: DataFrame) -> DataFrame:
    """Count total and approved videos per harm category and level, with each level's share."""
    stack_args = ", ".join(f"'{name}', levels.{name}" for name in HARM_CATEGORIES)
    answered = select_latest_answers(
        moderation,
        MODERATION,
        "payload IS NOT NULL AS answered",
        "payload.moderation_categories AS levels",
        "payload.moderation_action",
    ).where("answered")
    counts = (
        answered.selectExpr(
            "*", f"stack({len(HARM_CATEGORIES)}, {stack_args}) AS (category, level)"
        )
        .groupBy(
            "category", "level", F.expr("moderation_action <=> 'approve' AS approved")
        )
        .count()
    )
    per_level = counts.groupBy("category", "level").agg(
        *named_exprs(files="sum(count)", approved_files="sum(if(approved, count, 0))")
    )
    per_category = counts.groupBy("category").agg(*named_exprs(total="sum(count)"))
    return per_level.join(F.broadcast(per_category), "category").selectExpr(
        *per_level.columns, "files / total AS share"
    )


def flagged_moments_timeline(
    moderation: DataFrame,
    probed: DataFrame,
    max_chunk_bytes: int = MAX_COMPLETION_BYTES,
) -> DataFrame:
    """Return each flagged moment with its offset in seconds in the analysed file and source video.

    `max_chunk_bytes` is the size limit that was used to split the videos in `probed` into chunks.
    """
    moments = select_latest_answers(
        moderation,
        MODERATION,
        "file_path",
        "position",
        "item.category",
        "item.severity",
        "item.timestamp_approx",
        each="flagged_moments",
    ).withColumns(
        {
            "offset_s": parse_duration_seconds("timestamp_approx"),
            "source_path": get_source_path("file_path"),
            "chunk": get_chunk_number("file_path"),
        }
    )
    chunk_durations = probed.select(
        F.expr("file_path AS source_path"), chunk_seconds(max_chunk_bytes)
    )
    source_paths = moderation.select(get_source_path("file_path").alias("source_path"))
    return lookup_join(
        moments, chunk_durations, ["source_path"], "left", counted_in=source_paths
    ).selectExpr(
        "file_path",
        "position",
        "category",
        "severity",
        "offset_s",
        "source_path",
        "offset_s + if(chunk IS NULL, 0D, chunk * chunk_s) AS source_offset_s",
    )


def source_video_verdicts(
    sentiment: DataFrame, compliance: DataFrame, moderation: DataFrame
) -> DataFrame:
    """Roll chunks up to their source video: strictest action, lowest score and all brands."""
    answers = (
        brands_per_video(sentiment)
        .unionByName(compliance_outcomes(compliance), allowMissingColumns=True)
        .unionByName(moderation_outcomes(moderation), allowMissingColumns=True)
    )
    per_file = answers.groupBy("file_path").agg(
        *named_exprs(
            action="max(moderation_action)",
            score="min(brand_safety_score)",
            brands="any_value(brands, true)",
        )
    )
    action_rank_sql = f"nullif(array_position({_ACTIONS_STRICTEST_FIRST}, action), 0)"
    return (
        per_file.selectExpr("*", "posexplode_outer(brands) AS (place, brand)")
        .groupBy(get_source_path("file_path").alias("source_path"))
        .agg(
            *named_exprs(
                files="count_if(coalesce(place, 0) = 0)",
                strictest_action=f"min_by(action, {action_rank_sql})",
                min_safety_score="min(score)",
                brands="sort_array(collect_set(brand))",
            )
        )
    )


def undisclosed_sponsorships(
    trends: DataFrame, mentions: DataFrame, compliance: DataFrame
) -> DataFrame:
    """Find videos with a sponsored product or paid mention but no verified, adequate disclosure."""
    sponsored_products = select_latest_answers(
        trends,
        TREND,
        "file_path",
        "array_size(filter(payload.products_identified.is_sponsored, it -> it)) AS products",
    )
    paid_mentions = select_latest_answers(
        filter_by_stage(mentions, VIDEO),
        MENTIONS,
        "file_path",
        "array_size(filter(payload.brand_mentions.mention_type, it -> it = 'paid')) AS mentions",
    )
    disclosures = select_latest_answers(
        compliance,
        COMPLIANCE,
        "file_path",
        "payload.disclosure_compliance.disclosure_present AS disclosed",
        "payload.disclosure_compliance.ftc_compliant AS adequate",
    )
    finding_sql = """CASE WHEN max(disclosed) IS NULL THEN 'unchecked'
                      WHEN NOT max(disclosed) THEN 'undisclosed'
                      WHEN NOT max(adequate) THEN 'inadequate' END"""
    return (
        sponsored_products.unionByName(paid_mentions, allowMissingColumns=True)
        .unionByName(disclosures, allowMissingColumns=True)
        .groupBy("file_path")
        .agg(
            *named_exprs(
                sponsored_products="coalesce(sum(products), 0)",
                paid_mentions="coalesce(sum(mentions), 0)",
                finding=finding_sql,
            )
        )
        .where("sponsored_products + paid_mentions > 0 AND finding IS NOT NULL")
    )


def release_decisions(moderation: DataFrame, compliance: DataFrame) -> DataFrame:
    """Label each video 'block', 'waiting', 'release' or 'review' from its latest row per input.

    The inputs may be streams. Aggregating their union keeps one state row per video, whereas a
    stream-stream join would keep every input row in state.
    """

    def select_verdicts(
        results: DataFrame, analysis: Analysis, verdict_field: str
    ) -> DataFrame:
        struct_sql = f"struct(analyzed_at, {analysis.document}, payload.{verdict_field}) AS {analysis.name}"
        return select_answers(results, analysis, "file_path", struct_sql)

    latest = (
        select_verdicts(moderation, MODERATION, "moderation_action")
        .unionByName(
            select_verdicts(compliance, COMPLIANCE, "approval_recommendation"), True
        )
        .groupBy("file_path")
        .agg(*named_exprs(moderation="max(moderation)", compliance="max(compliance)"))
    )
    action = "moderation.moderation_action"
    recommendation = "compliance.approval_recommendation"
    return latest.selectExpr(
        "file_path",
        action,
        recommendation,
        f"""CASE WHEN {action} = 'remove' OR {recommendation} = 'reject' THEN 'block'
                 WHEN moderation IS NULL OR compliance IS NULL THEN 'waiting'
                 WHEN {action} = 'approve' AND {recommendation} = 'approve' THEN 'release'
                 ELSE 'review' END AS decision""",
        "greatest(moderation.analyzed_at, compliance.analyzed_at) AS decided_at",
    )
