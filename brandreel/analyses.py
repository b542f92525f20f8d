"""Definitions of the six analyses: prompt, response schema and result table."""

from __future__ import annotations

from dataclasses import dataclass

from brandreel.shapes import (
    BOOLEAN,
    NUMBER,
    STRING,
    STRING_LIST,
    ListType,
    RecordType,
    partial_record,
    string_enum,
    optional,
    record,
)

VIDEO = "video"
AUDIO = "audio"
STAGES = (VIDEO, AUDIO)


@dataclass(frozen=True, eq=False)
class Analysis:
    """A model prompt that is run on each file, and its append-only result table.

    Each row of `table` holds the file's path and name, the JSON response in the column named by
    `document`, and the run timestamp in the column named by `stamp`.
    """

    name: str
    table: str
    document: str
    shape: RecordType
    prompt: str
    stamp: str = "analyzed_at"
    stages: tuple[str, ...] = (VIDEO,)
    keeps_ingested_at: bool = False

    @property
    def columns(self) -> dict[str, str]:
        """Names and types of the result table's columns, in order."""
        return {
            "file_path": "string",
            **({"stage": "string"} if len(self.stages) > 1 else {}),
            "file_name": "string",
            **({"ingested_at": "timestamp"} if self.keeps_ingested_at else {}),
            self.document: "string",
            self.stamp: "timestamp",
        }

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    def __repr__(self) -> str:
        return f"Analysis({self.name})"


# The field names and enum values below must match those in the stored responses.

SENTIMENT = Analysis(
    name="sentiment",
    table="brand_sentiment_results",
    document="brand_sentiment_json",
    keeps_ingested_at=True,
    prompt=(
        "List every brand that can be seen or heard in the attached video. Say for each one how "
        "it shows up, what part it plays, how favourably it comes across and which cues tell you "
        "so. Then rate the video as a whole, with a confidence from 0 to 1. Reply with one JSON "
        "object that follows the schema."
    ),
    shape=record(
        primary_brand=STRING,
        overall_sentiment=string_enum(
            "very_positive", "positive", "neutral", "negative", "very_negative"
        ),
        sentiment_confidence=NUMBER,
        brands_detected=ListType(
            record(
                brand_name=STRING,
                sentiment=string_enum("positive", "neutral", "negative"),
                role=string_enum("primary", "competitor", "incidental"),
                visibility_types=STRING_LIST,
                sentiment_drivers=STRING_LIST,
                screen_time_pct=optional(NUMBER),
            )
        ),
        competitive_positioning=STRING,
        key_visual_cues=STRING_LIST,
        key_audio_cues=STRING_LIST,
        target_audience_inferred=STRING,
        content_category=STRING,
    ),
)

TREND = Analysis(
    name="trend",
    table="product_trend_results",
    document="trend_json",
    prompt=(
        "Which products do people use in the attached video, in what situation, and is any use "
        "sponsored or unusual? Name the styles or habits that look like new trends, with your "
        "evidence, describe the creator, and score from 1 to 10 how well the video would seed a "
        "campaign. Reply with one JSON object that follows the schema."
    ),
    shape=record(
        products_identified=ListType(
            record(
                product_name=STRING,
                category=STRING,
                brand=optional(STRING),
                usage_context=STRING,
                is_sponsored=BOOLEAN,
                novel_use_case=optional(BOOLEAN),
                novel_use_description=optional(STRING),
            )
        ),
        emerging_trends=ListType(
            record(
                trend_name=STRING,
                trend_category=string_enum(
                    "aesthetic", "behavioral", "product_usage", "lifestyle", "cultural"
                ),
                confidence=string_enum("low", "medium", "high"),
                evidence=STRING,
            )
        ),
        creator_demographics=partial_record(
            estimated_age_range=STRING,
            lifestyle_signals=STRING_LIST,
            setting=STRING,
            content_style=STRING,
        ),
        campaign_opportunity_score=NUMBER,
        campaign_angle_suggestion=STRING,
    ),
)

COMPLIANCE = Analysis(
    name="compliance",
    table="compliance_results",
    document="compliance_json",
    prompt=(
        "Review the attached video as a sponsor would before signing it off. Judge how the brand "
        "is placed, whether message and tone suit it, and whether any payment is disclosed as "
        "advertising rules demand. Flag whatever could embarrass the brand, score its safety from "
        "1 to 10 and recommend a decision. Reply with one JSON object that follows the schema."
    ),
    shape=record(
        brand_placement_quality=string_enum(
            "excellent", "good", "acceptable", "poor", "hidden"
        ),
        brand_placement_timing_seconds=optional(ListType(NUMBER)),
        messaging_alignment=string_enum(
            "fully_aligned", "mostly_aligned", "partially_aligned", "misaligned"
        ),
        tone_assessment=record(
            creator_tone=STRING,
            tone_brand_fit=string_enum("excellent", "good", "fair", "poor"),
            tone_notes=optional(STRING),
        ),
        disclosure_compliance=record(
            disclosure_present=BOOLEAN,
            disclosure_type=optional(STRING),
            disclosure_timing=optional(STRING),
            ftc_compliant=BOOLEAN,
        ),
        safety_flags=ListType(
            record(
                flag_type=string_enum(
                    "profanity",
                    "competitor_mention",
                    "controversial_topic",
                    "off_brand_imagery",
                    "alcohol",
                    "violence",
                    "sexual_content",
                    "political",
                ),
                severity=string_enum("low", "medium", "high", "critical"),
                description=STRING,
                timestamp_approx=optional(STRING),
            )
        ),
        brand_safety_score=NUMBER,
        approval_recommendation=string_enum(
            "approve", "approve_with_edits", "reject", "escalate"
        ),
        required_edits=optional(STRING_LIST),
    ),
)

MODERATION = Analysis(
    name="moderation",
    table="content_moderation_results",
    document="moderation_json",
    prompt=(
        "Grade the attached video in each harm category of the schema and note when each "
        "worrying moment occurs. Say which platforms and which ages it suits, and what a "
        "moderator should do with it. Reply with one JSON object that follows the schema."
    ),
    shape=partial_record(
        overall_safety_rating=string_enum(
            "safe", "low_risk", "medium_risk", "high_risk", "unsafe"
        ),
        harmful_content_detected=BOOLEAN,
        moderation_categories=partial_record(
            violence=string_enum("none", "mild", "moderate", "severe"),
            sexual_content=string_enum("none", "suggestive", "explicit"),
            hate_speech=string_enum("none", "mild", "moderate", "severe"),
            self_harm=string_enum("none", "referenced", "depicted"),
            dangerous_activities=string_enum("none", "mild", "moderate", "severe"),
            substance_use=string_enum("none", "referenced", "depicted", "promoted"),
            profanity=string_enum("none", "mild", "moderate", "heavy"),
            misinformation_risk=string_enum("none", "low", "medium", "high"),
            child_safety=string_enum("safe", "concern", "violation"),
        ),
        flagged_moments=ListType(
            partial_record(
                timestamp_approx=STRING,
                category=STRING,
                severity=STRING,
                description=STRING,
            )
        ),
        platform_suitability=partial_record(
            youtube=BOOLEAN,
            tiktok=BOOLEAN,
            instagram=BOOLEAN,
            facebook=BOOLEAN,
            linkedin=BOOLEAN,
        ),
        age_rating=string_enum("all_ages", "13_plus", "16_plus", "18_plus"),
        moderation_action=string_enum(
            "approve", "flag_for_review", "restrict", "remove"
        ),
    ),
)

TRANSCRIPTION = Analysis(
    name="transcription",
    table="transcriptions",
    document="transcription_result",
    stamp="transcribed_at",
    stages=STAGES,
    prompt="Write down everything that is said in the attached recording.",
    shape=partial_record(text=STRING),
)

MENTIONS = Analysis(
    name="mentions",
    table="brand_mention_results",
    document="brand_analysis",
    stamp="transcribed_at",
    stages=STAGES,
    prompt=(
        "The text between the two lines of dashes is what was said in a recording.\n-----\n"
        "{transcript}"
        "\n-----\nList its brand mentions. Give for each the context, the sentiment, and whether "
        "it is paid or organic. Add a short summary, a content category and the key themes. Reply "
        "with one JSON object that follows the schema."
    ),
    shape=record(
        brand_mentions=ListType(
            record(
                brand_name=STRING,
                sentiment=string_enum("positive", "neutral", "negative", "mixed"),
                mention_type=string_enum("organic", "paid", "unknown"),
                mention_context=STRING,
                product_category=optional(STRING),
                mention_count=optional(NUMBER),
                sentiment_reasoning=optional(STRING),
            )
        ),
        total_brands_identified=NUMBER,
        transcript_summary=STRING,
        marketing_insights=partial_record(
            content_category=STRING,
            key_themes=STRING_LIST,
            paid_mention_count=NUMBER,
            organic_mention_count=NUMBER,
        ),
    ),
)

VIDEO_ANALYSES = (SENTIMENT, TREND, COMPLIANCE, MODERATION)
FILE_ANALYSES = (*VIDEO_ANALYSES, TRANSCRIPTION)
ANALYSES = (*FILE_ANALYSES, MENTIONS)

# Moderation actions that require human review, most severe first.
FLAGGED_MODERATION_ACTIONS = ("remove", "restrict", "flag_for_review")
# Recommendations that count as a failed compliance audit.
FAILING_RECOMMENDATIONS = ("reject", "escalate", "approve_with_edits")
