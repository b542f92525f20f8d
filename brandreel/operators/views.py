"""Flattened, typed views of the stored model responses. Rows are not deduplicated."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from brandreel.analyses import (
    COMPLIANCE,
    FILE_ANALYSES,
    MENTIONS,
    MODERATION,
    SENTIMENT,
    TRANSCRIPTION,
    TREND,
    VIDEO,
    Analysis,
)
from brandreel.operators.answers import (
    PAYLOAD_JSON_EXPR,
    filter_by_stage,
    parse_answers,
    select_answers,
    select_answers_sql,
)
from brandreel.operators.skew import left_join_all


@dataclass(frozen=True)
class FlatView:
    """A projection of one result table, optionally exploding the array field named by `each`."""

    analysis: Analysis
    columns: tuple[str, ...]
    each: str | None = None

    def of(self, results: DataFrame, *column_names: str) -> DataFrame:
        """Apply the view to `results`. Pass `column_names` to prune columns and skip their casts."""
        exprs_by_name = {
            column.replace(".", " ").split()[-1]: column for column in self.columns
        }
        columns = [exprs_by_name[name] for name in column_names or exprs_by_name]
        return select_answers(results, self.analysis, *columns, each=self.each)

    def sql(self, results_sql: str) -> str:
        """Return the view as a SQL query over the subquery `results_sql`."""
        return select_answers_sql(
            results_sql, self.analysis, *self.columns, each=self.each
        )


BRAND_SENTIMENT_FLAT = FlatView(
    SENTIMENT,
    each="brands_detected",
    columns=(
        "file_path",
        "file_name",
        "payload.primary_brand",
        "payload.overall_sentiment",
        "payload.sentiment_confidence",
        "payload.competitive_positioning",
        "payload.target_audience_inferred AS target_audience",
        "payload.content_category",
        "item.brand_name AS detected_brand",
        "item.sentiment AS brand_specific_sentiment",
        "item.role AS brand_role",
        "item.screen_time_pct",
        "analyzed_at",
    ),
)

CONTENT_SAFETY_SUMMARY = FlatView(
    MODERATION,
    columns=(
        "file_path",
        "file_name",
        "payload.overall_safety_rating AS safety_rating",
        "payload.harmful_content_detected AS harmful_detected",
        "payload.age_rating",
        "payload.moderation_action",
        "payload.moderation_categories.violence AS violence_level",
        "payload.moderation_categories.sexual_content AS sexual_content_level",
        "payload.moderation_categories.hate_speech AS hate_speech_level",
        "payload.moderation_categories.profanity AS profanity_level",
        "payload.platform_suitability.youtube AS youtube_safe",
        "payload.platform_suitability.tiktok AS tiktok_safe",
        "payload.platform_suitability.instagram AS instagram_safe",
        "analyzed_at",
    ),
)

COMPLIANCE_SUMMARY = FlatView(
    COMPLIANCE,
    columns=(
        "file_path",
        "file_name",
        "payload.brand_placement_quality AS placement_quality",
        "payload.messaging_alignment",
        "payload.tone_assessment.tone_brand_fit AS tone_fit",
        "payload.disclosure_compliance.disclosure_present",
        "payload.disclosure_compliance.ftc_compliant",
        "payload.brand_safety_score",
        "payload.approval_recommendation",
        "analyzed_at",
    ),
)

PRODUCTS_FLAT = FlatView(
    TREND,
    each="products_identified",
    columns=(
        "file_path",
        "position",
        "item.product_name",
        "item.category",
        "item.brand",
        "item.usage_context",
        "item.is_sponsored",
        "item.novel_use_case",
        "item.novel_use_description",
        "payload.creator_demographics.estimated_age_range AS creator_age_range",
        "payload.campaign_opportunity_score",
        "analyzed_at",
    ),
)

TRENDS_FLAT = FlatView(
    TREND,
    each="emerging_trends",
    columns=(
        "file_path",
        "position",
        "item.trend_name",
        "item.trend_category",
        "item.confidence",
        "item.evidence",
        "analyzed_at",
    ),
)

SAFETY_FLAGS_FLAT = FlatView(
    COMPLIANCE,
    each="safety_flags",
    columns=(
        "file_path",
        "position",
        "item.flag_type",
        "item.severity",
        "item.description",
        "item.timestamp_approx",
        "payload.approval_recommendation",
        "coalesce(payload.required_edits, array()) AS required_edits",
        "analyzed_at",
    ),
)

BRAND_MENTIONS_FLAT = FlatView(
    MENTIONS,
    each="brand_mentions",
    columns=(
        "stage",
        "file_path",
        "position",
        "item.brand_name",
        "item.sentiment",
        "item.mention_type",
        "item.mention_context",
        "item.product_category",
        "item.mention_count",
        "payload.marketing_insights.content_category",
        "transcribed_at",
    ),
)


def video_combined_view(
    catalog: DataFrame, results: Mapping[Analysis, DataFrame], sharded: bool = False
) -> DataFrame:
    """Join each cataloged video to the payload, error and timestamp of its analyses and transcript.

    Unprocessed videos are kept with nulls, and duplicate keys in any table fan out the result. If
    the warehouse is `sharded`, its co-located tables are parsed and joined in place.
    """
    videos = filter_by_stage(catalog, VIDEO).select("file_path", "file_name")
    results = {**results, TRANSCRIPTION: filter_by_stage(results[TRANSCRIPTION], VIDEO)}
    raw_results = [results[analysis] for analysis in FILE_ANALYSES]
    if sharded:
        results = {
            analysis: parse_answers(results[analysis], analysis.document, "variant")
            for analysis in FILE_ANALYSES
        }
    parsed = [
        _build_analysis_view(analysis).of(results[analysis])
        for analysis in FILE_ANALYSES
    ]
    combined = left_join_all(
        [videos, *parsed], "file_path", [videos, *raw_results], sharded
    )
    return combined.selectExpr(*_combined_columns())


def video_combined_view_sql(
    videos_sql: str, result_queries: Mapping[Analysis, str]
) -> str:
    """Build the SQL equivalent of `video_combined_view` from catalog and result subqueries."""
    subqueries = {
        analysis.name: _build_analysis_view(analysis).sql(result_queries[analysis])
        for analysis in FILE_ANALYSES
    }
    joins = " ".join(
        f"LEFT JOIN ({sql}) AS {name} USING (file_path)"
        for name, sql in subqueries.items()
    )
    return f"""SELECT /*+ MERGE({", ".join(subqueries)}) */ {", ".join(_combined_columns())}
               FROM ({videos_sql}) {joins}"""


def _build_analysis_view(analysis: Analysis) -> FlatView:
    return FlatView(
        analysis,
        columns=(
            "file_path",
            f"{PAYLOAD_JSON_EXPR} AS {analysis.document}",
            f"error AS {analysis.name}_error",
            f"{analysis.stamp} AS {_combined_timestamp_column(analysis)}",
        ),
    )


def _combined_timestamp_column(analysis: Analysis) -> str:
    return (
        analysis.stamp
        if analysis is TRANSCRIPTION
        else f"{analysis.name}_{analysis.stamp}"
    )


def _combined_columns() -> list[str]:
    return [
        "file_path",
        "file_name",
        *(analysis.document for analysis in FILE_ANALYSES),
        *(f"{analysis.name}_error" for analysis in FILE_ANALYSES),
        *(_combined_timestamp_column(analysis) for analysis in FILE_ANALYSES),
    ]
