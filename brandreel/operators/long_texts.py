"""Split transcripts to fit a text model's input limit, and merge the per-part answers.

Adjacent parts overlap, but each character offset is owned by exactly one part. To deduplicate
mentions, each one is counted only in the part that owns its start offset. That part contains the
whole mention plus some context. Truncated words at a part's edges fall in the adjacent part's
range, so anything the model extracts from them is discarded.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandreel.analyses import MENTIONS
from brandreel.functions.measures import named_exprs
from brandreel.functions.text import name_key
from brandreel.models import TextLimit
from brandreel.operators.answers import parse_answers
from brandreel.shapes import INTEGER, ListType, RecordType

_MENTION_SHAPE = MENTIONS.shape.fields["brand_mentions"].element

# The mentions analysis, with its prompt and response schema adapted for a single part.
PART_MENTIONS = replace(
    MENTIONS,
    prompt=(
        f"{MENTIONS.prompt} The text may begin and end in the middle of a sentence. Give every "
        "place where a brand is named an entry of its own, with the number of characters before it "
        "as start."
    ),
    shape=RecordType(
        {
            **MENTIONS.shape.fields,
            "brand_mentions": ListType(
                RecordType({**_MENTION_SHAPE.fields, "start": INTEGER})
            ),
        }
    ),
)
PART_OPENING, PART_CLOSING = PART_MENTIONS.prompt.split("{transcript}")

# `cut` is the split ID: it identifies a file's transcript version and the settings used to split it.
PART_KEYS = ("file_path", "cut", "part")
PART_COLUMNS = "cut bigint, part int, parts int, own_start int, own_end int"


def with_split_id(transcripts: DataFrame, limit: TextLimit) -> DataFrame:
    """Add `cut`, the split ID shared by all parts of a transcript."""
    split_settings = F.lit([limit.max_chars, limit.overlap])
    return transcripts.withColumn(
        "cut", F.xxhash64("transcript", "transcribed_at", split_settings)
    )


def split_transcripts(transcripts: DataFrame, limit: TextLimit) -> DataFrame:
    """Explode each transcript into one row per part, replacing `transcript` with the part's text.

    `part` is the part index and `parts` is the part count. Each part owns the offsets
    [own_start, own_end) of its text. A transcript that is null or within the limit yields a single
    part. Every character appears in at least one part.
    """
    max_chars = limit.max_chars
    overlap = limit.overlap
    stride = limit.max_chars - limit.overlap
    part_count = f"int(greatest(1, ceil((length(transcript) - {overlap}) / {stride})))"
    part_text = f"substr(transcript, at * {stride} + 1, {max_chars})"
    part_texts = f"transform(sequence(0, parts - 1), at -> {part_text})"
    passthrough_cols = [name for name in transcripts.columns if name != "transcript"]
    parts = transcripts.selectExpr("*", f"{part_count} AS parts").selectExpr(
        *passthrough_cols, "parts", f"posexplode({part_texts}) AS (part, transcript)"
    )
    return parts.selectExpr(
        "*",
        f"if(part = 0, 0, {limit.lead}) AS own_start",
        f"if(part = parts - 1, {max_chars}, {stride + limit.lead}) AS own_end",
    )


def part_prompt(text: Column | str) -> Column:
    """Insert a part's text into the prompt template. Returns null if the text is null."""
    return F.concat(F.lit(PART_OPENING), text, F.lit(PART_CLOSING))


def merge_part_answers(answers: DataFrame) -> DataFrame:
    """Merge stored per-part `answers` into one mentions row per fully answered transcript.

    Mentions with the same brand, sentiment and type are merged into one entry with their count and
    the first mention's context. Entries without a start offset are deduplicated by context instead.
    Summaries are concatenated in order, themes are unioned, and the most frequent category is used.
    If any part failed or has no payload, the row holds an error instead of a payload. The document
    also records the number of `calls`, and is null for a transcript with no text.
    """
    group_cols = ["file_path", "stage", "file_name", "transcribed_at", "cut", "parts"]
    parsed = parse_answers(answers, MENTIONS.document, PART_MENTIONS.shape.sql_type)
    in_owned_range = "(it.start >= own_start OR part = 0) AND (it.start < own_end OR part = parts - 1)"
    parts = parsed.selectExpr(
        *(
            *group_cols,
            "part",
            "payload.transcript_summary AS summary",
            "payload.marketing_insights.*",
        ),
        f"{MENTIONS.document} IS NOT NULL AS was_asked",
        "coalesce(error, if(was_asked AND payload IS NULL, 'no payload', NULL)) AS error",
        f"filter(payload.brand_mentions, it -> it.start IS NULL OR {in_owned_range}) AS mentions",
    )
    per_transcript = parts.groupBy(*group_cols).agg(
        *named_exprs(
            answered="count(DISTINCT part)",
            calls="count(DISTINCT part) FILTER (WHERE was_asked)",
            error="min_by('Part ' || (part + 1) || ': ' || error, if(error IS NULL, NULL, part))",
            summaries="sort_array(collect_list(struct(part, summary))).summary",
            themes="sort_array(collect_list(struct(part, key_themes))).key_themes",
            category="mode(content_category, true)",
        )
    )
    merged = per_transcript.where("answered = parts").join(
        _merge_mention_entries(parts), ["file_path", "cut"], "left"
    )

    def mention_count_expr(mention_type: str) -> str:
        counts = (
            f"filter(entries, it -> it.mention_type = '{mention_type}').mention_count"
        )
        return f"aggregate({counts}, 0D, (sum, count) -> sum + count) AS {mention_type}_mention_count"

    payload = f"""struct(
        entries AS brand_mentions,
        coalesce(brands, 0) AS total_brands_identified,
        array_join(array_distinct(array_compact(summaries)), ' ') AS transcript_summary,
        struct(category AS content_category,
               array_distinct(array_compact(flatten(array_compact(themes)))) AS key_themes,
               {mention_count_expr("paid")}, {mention_count_expr("organic")}) AS marketing_insights)"""
    document = (
        f"to_json(struct(if(error IS NULL, {payload}, NULL) AS value, error, calls))"
    )
    return merged.withColumn("entries", F.coalesce("entries", F.array())).selectExpr(
        *group_cols[:4], f"if(calls > 0, {document}, NULL) AS {MENTIONS.document}"
    )


def _merge_mention_entries(parts: DataFrame) -> DataFrame:
    """Return each split transcript's merged `entries` in text order and its count of `brands`."""
    mentions = parts.selectExpr("file_path", "cut", "part", "inline(mentions)")
    brand_mentions = mentions.withColumn("brand", name_key("brand_name")).where(
        "brand IS NOT NULL"
    )
    group_cols = ["file_path", "cut", "brand", "sentiment", "mention_type"]
    detail_fields = ", ".join(
        name for name in _MENTION_SHAPE.fields if name != "mention_count"
    )
    dedup_key = F.expr("if(start IS NULL, mention_context, part || ':' || start)")
    deduplicated = brand_mentions.groupBy(*group_cols, dedup_key).agg(
        *named_exprs(
            first=f"min(struct(part, start, {detail_fields}))",
            count="max(if(start IS NULL, greatest(mention_count, 1), 1))",
        )
    )
    entries = deduplicated.groupBy(*group_cols).agg(
        *named_exprs(first="min(first)", mention_count="sum(count)")
    )
    sortable_entry = (
        f"struct(part, start, struct({detail_fields}, mention_count) AS entry)"
    )
    return (
        entries.select("file_path", "cut", "brand", "first.*", "mention_count")
        .groupBy("file_path", "cut")
        .agg(
            *named_exprs(
                entries=f"sort_array(collect_list({sortable_entry})).entry",
                brands="size(collect_set(brand))",
            )
        )
    )
