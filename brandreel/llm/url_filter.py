"""URL filtering for web pages: explicit rules first, then weighted terms found in the URL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandreel.llm.columns import (
    ascii_lower,
    map_texts,
    sanitize_text,
    with_struct_fields,
)
from brandreel.llm.phrases import PhraseFinder
from brandreel.llm.url_rules import UrlRule, apply_rules
from brandreel.llm.url_terms import BLOCK_THRESHOLD, TERM_WEIGHTS

_TERM_MATCHES_TYPE = pa.struct(
    {"terms": pa.list_(pa.string()), "term_weight": pa.float64()}
)


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] | DataFrame = (),
    vocabulary: Mapping[str, float] = TERM_WEIGHTS,
    blocking_weight: float = BLOCK_THRESHOLD,
) -> DataFrame:
    """Add host, path, terms, term_weight, rule and verdict columns to `pages`, based on `url`.

    `rules` is a list or a DataFrame of any size, applied as described in `url_rules`. If no rule
    matches, a URL is blocked when the weights of the distinct `vocabulary` terms anywhere in the
    decoded URL sum to at least `blocking_weight`. A term must be a whole run of letters or be
    concatenated only with other terms: 'pokerbets' matches two terms and 'sussex' none.

    The host is everything between the first '://' and the next '/', '?' or '#'. A URL without '://'
    has an empty host and path. A null URL also has no terms, and is allowed. URLs are searched in
    full, regardless of length.
    """
    weights = {term.lower(): weight for term, weight in vocabulary.items()}
    finder = PhraseFinder(weights)

    def score_urls(urls: pa.Array) -> pa.Array:
        matches = (
            _find_whole_word_terms(unquote(url).lower(), finder)
            for url in urls.to_pylist()
        )
        return pa.array(
            [(terms, sum(map(weights.get, terms), 0.0)) for terms in matches],
            _TERM_MATCHES_TYPE,
        )

    host, path = (
        F.regexp_extract(sanitize_text("url"), "://([^/?#]*)([^?#]*)", n)
        for n in (1, 2)
    )
    parsed = pages.withColumns({"host": ascii_lower(host), "path": path})
    scored = with_struct_fields(
        apply_rules(parsed, rules), map_texts(score_urls, _TERM_MATCHES_TYPE, "url")
    )
    term_verdict = F.when(F.col("term_weight") >= blocking_weight, "block").otherwise(
        "allow"
    )
    return scored.withColumn("verdict", F.coalesce("verdict", term_verdict))


def _find_whole_word_terms(url: str, finder: PhraseFinder) -> list[str]:
    """Return the sorted, distinct terms in runs of adjacent matches between two word boundaries."""
    matches = list(finder.find(url))
    valid_starts = {
        start for start, _, _ in matches if not url[start - 1 : start].isalpha()
    }
    valid_ends = {end for _, end, _ in matches if not url[end : end + 1].isalpha()}
    for start, end, _ in matches:
        if start in valid_starts:
            valid_starts.add(end)
    for start, end, _ in reversed(matches):
        if end in valid_ends:
            valid_ends.add(start)
    return sorted(
        {
            term
            for start, end, term in matches
            if start in valid_starts and end in valid_ends
        }
    )
