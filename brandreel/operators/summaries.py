"""Transcript summaries, categories and themes derived from word statistics, without an LLM."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandreel.functions.measures import named_exprs
from brandreel.functions.text import lower_case, split_sentences, words
from brandreel.functions.vocabulary import CATEGORY_SEEDS, STOP_WORDS, word_array
from brandreel.operators.skew import lookup_join
from brandreel.runtime import materialize_counted

DEFAULT_CATEGORY = "general"

# Additive smoothing: a word's category affinity is halved at this many supporting transcripts.
_SMOOTHING_COUNT = 5
# Affinity that must be exceeded to assign a category. Also every word's baseline theme weight.
_WEAK_AFFINITY = 0.2


def summarize_transcripts(
    transcripts: DataFrame,
    seeds: Mapping[str, str] = CATEGORY_SEEDS,
    num_themes: int = 5,
    num_passages: int = 2,
    max_passage_length: int = 200,
) -> DataFrame:
    """Replace the `transcript` column with summary, content_category and key_themes.

    Word-to-category affinities are learned from transcripts containing a category's `seeds`, and
    each transcript is assigned the category with the highest total affinity. Its themes are the top
    `num_themes` words by frequency and distinctiveness, and its summary is the `num_passages`
    passages containing the most themes. A passage is a sentence, or a chunk of one if the sentence
    exceeds `max_passage_length` characters.
    """
    keys = ["_row"]
    with_row_id = transcripts.withColumn("_row", F.monotonically_increasing_id())
    texts, text_count = materialize_counted(with_row_id)
    vocabulary, vocabulary_size = materialize_counted(
        _build_vocabulary(texts, text_count, seeds)
    )
    # Repartition by row ID once, so the per-row aggregations need not shuffle the exploded words.
    texts = texts.repartition(*keys)
    word_counts = (
        texts.select(*keys, F.explode(words(lower_case("transcript"))).alias("word"))
        .groupBy(*keys, "word")
        .count()
    )
    profiles = (
        lookup_join(word_counts, vocabulary, ["word"], lookup_rows=vocabulary_size)
        .groupBy(*keys, "category")
        .agg(
            *named_exprs(
                lean="sum(sqrt(count) * lean)",
                themes=_top_n_sql(
                    "collect_list(struct(-sqrt(count) * weight AS rank, word))",
                    num_themes,
                ),
            )
        )
        .groupBy(*keys)
        .agg(
            *named_exprs(
                category=f"""max_by(category, struct(float(lean), category))
                             FILTER (WHERE lean > {_WEAK_AFFINITY})""",
                key_themes=_top_n_sql("flatten(collect_list(themes))", num_themes)
                + ".word",
            )
        )
    )
    enriched = texts.join(profiles.hint("merge"), keys, "left").selectExpr(
        *texts.columns,
        f"coalesce(category, '{DEFAULT_CATEGORY}') AS content_category",
        "coalesce(key_themes, array()) AS key_themes",
    )
    passthrough_columns = [name for name in transcripts.columns if name != "transcript"]
    summary = _extract_summary(num_passages, max_passage_length).alias("summary")
    return enriched.select(
        *passthrough_columns, summary, "content_category", "key_themes"
    )


def _build_vocabulary(
    texts: DataFrame, text_count: int, seeds: Mapping[str, str]
) -> DataFrame:
    """Return each content `word` with its main `category`, affinity (`lean`) and theme `weight`."""
    seed_matches = (
        F.struct(
            F.size(F.array_intersect(word_array(seed_words.split()), "words")).alias(
                "hits"
            ),
            F.lit(category).alias("category"),
        )
        for category, seed_words in seeds.items()
    )
    content_words = F.array_except(
        words(lower_case("transcript")), word_array(STOP_WORDS)
    )
    category_counts = (
        texts.select(content_words.alias("words"))
        .withColumn("seeded", F.array_max(F.array(*seed_matches)))
        .selectExpr(
            "if(seeded.hits > 0, seeded.category, NULL) AS category",
            "explode(words) AS word",
        )
        .groupBy("word", "category")
        .count()
    )
    # Affinity is the margin of a word's main category over all other categories combined.
    affinity = f"coalesce(greatest(2 * main.count - seeded, 0) / (seeded + {_SMOOTHING_COUNT}), 0)"
    weight = f"ln(1 + {text_count} / (texts + {_SMOOTHING_COUNT})) * ({_WEAK_AFFINITY} + lean)"
    return (
        category_counts.groupBy("word")
        .agg(
            *named_exprs(
                texts="sum(count)",
                seeded="sum(count) FILTER (WHERE category IS NOT NULL)",
                main="max(struct(count, category)) FILTER (WHERE category IS NOT NULL)",
            )
        )
        .where(r"word RLIKE r'\p{L}'")
        .selectExpr(
            "word", "main.category", f"{affinity} AS lean", f"{weight} AS weight"
        )
    )


def _top_n_sql(array_expr: str, limit: int) -> str:
    return f"slice(sort_array({array_expr}), 1, {limit})"


def _extract_summary(num_passages: int, max_length: int) -> Column:
    """Concatenate the passages with the most themes across the whole text, in original order."""
    chunk_pattern = F.lit(
        rf"(?s)\S.{{0,{max_length - 1}}}(?<!\s)(?!\S)|\S{{1,{max_length}}}"
    )

    def score_passage(passage: Column, index: Column) -> Column:
        theme_count = F.size(
            F.array_intersect("key_themes", words(lower_case(passage)))
        )
        return F.struct(
            -theme_count, F.struct(index, passage.alias("text")).alias("passage")
        )

    sentences = split_sentences(F.expr("coalesce(transcript, '')"))
    chunks = F.transform(sentences, lambda x: F.regexp_extract_all(x, chunk_pattern, 0))
    ranked = F.sort_array(
        F.transform(F.array_distinct(F.flatten(chunks)), score_passage)
    )
    return F.array_join(
        F.sort_array(F.slice(ranked, 1, num_passages)["passage"])["text"], " "
    )
