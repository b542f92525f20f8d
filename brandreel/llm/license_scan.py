"""Detect license notices and SPDX tags in text, and score how restrictive they are."""

from __future__ import annotations

import re
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame

from brandreel.llm.columns import map_texts, with_struct_fields
from brandreel.llm.license_terms import (
    RESTRICTION_SCORES,
    LicenseExpression,
    LicenseTerms,
    evaluate_expression,
)
from brandreel.llm.phrases import PhraseFinder

# Maps each license notice phrase, as lowercase words, to its license family.
BASE_NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
NOTICES = BASE_NOTICES | {
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc0 1 0": "public-domain",
    "dedicated to the public domain": "public-domain",
    "released into the public domain": "public-domain",
    "general public licence": "gpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "alle rechte vorbehalten": "reserved",
    "tous droits réservés": "reserved",
    "todos los derechos reservados": "reserved",
}

_SPDX_TAG = "spdx license identifier"
_TAG_SEPARATOR_PATTERN = re.compile(r"[ \t]*:?[ \t]*")
_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Lowercases A-Z and replaces every non-alphanumeric ASCII byte with a space.
_NORMALIZATION_TABLE = bytes(
    value if _WORD_PATTERN.match(chr(value)) else 32 for value in range(256)
).lower()

_STRING_LIST_TYPE = pa.list_(pa.string())
_NOTICE_TYPE = pa.struct(
    {"word": pa.int64(), "phrase": pa.string(), "label": pa.string()}
)
_TAG_TYPE = pa.struct(
    {
        "word": pa.int64(),
        "expression": pa.string(),
        "chosen": _STRING_LIST_TYPE,
        "restriction": pa.float64(),
    }
)
_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "notices": pa.list_(_NOTICE_TYPE),
        "tags": pa.list_(_TAG_TYPE),
        "labels": _STRING_LIST_TYPE,
        "restriction": pa.float64(),
    }
)


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Add n_words, `notices`, `tags`, their sorted `labels` and a `restriction` score to `docs`.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0. Matching is
    case-insensitive for A-Z. Each occurrence of a phrase as consecutive words is a notice. A tag is
    an SPDX-License-Identifier with its evaluated expression; malformed tags are labeled 'unknown'.

    `restriction` ranges from 0 to 1 and is the score of the strictest finding. A phrase nested in a
    longer phrase or in an expression is listed but not scored. With no findings, as for a null or
    empty text, the arrays are empty and the score is 0. That means no license was stated, not that
    reuse is permitted.
    """
    phrase_labels = {
        " ".join(_words(phrase)): label for phrase, label in notices.items()
    }
    finder = PhraseFinder(f" {phrase} " for phrase in [*phrase_labels, _SPDX_TAG])

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_scan_text(text, finder, phrase_labels) for text in texts.to_pylist()],
            _FINDINGS_TYPE,
        )

    return with_struct_fields(docs, map_texts(scan_batch, _FINDINGS_TYPE))


def _words(text: str) -> list[str]:
    return list(
        filter(None, text.encode().translate(_NORMALIZATION_TABLE).decode().split(" "))
    )


def _scan_text(
    text: str, finder: PhraseFinder, phrase_labels: Mapping[str, str]
) -> dict:
    words = _words(text)
    padded_text = f" {' '.join(words)} "
    notices, tag_indices, scored_spans = [], [], []
    prev_start = word_index = 0
    for start, _, padded_phrase in sorted(finder.find(padded_text)):
        word_index += padded_text.count(" ", prev_start, start)
        prev_start, phrase = start, padded_phrase[1:-1]
        if phrase == _SPDX_TAG:
            tag_indices.append(word_index)
        else:
            notices.append((word_index, phrase, phrase_labels[phrase]))
            restriction = RESTRICTION_SCORES.get(
                phrase_labels[phrase], RESTRICTION_SCORES["unknown"]
            )
            scored_spans.append((word_index, phrase.count(" ") + 1, restriction))

    tags = []
    families = {label for _, _, label in notices}
    word_ends = (
        [match.end() for match in _WORD_PATTERN.finditer(text)] if tag_indices else []
    )
    for tag_index in tag_indices:
        start = _TAG_SEPARATOR_PATTERN.match(
            text, word_ends[tag_index + _SPDX_TAG.count(" ")]
        ).end()
        tag_families, terms, end = _evaluate_tag(text, start)
        tags.append(
            (tag_index, text[start:end] or None, terms.licenses, terms.restriction)
        )
        scored_spans.append(
            (
                tag_index,
                len(_words(f"{_SPDX_TAG} {text[start:end]}")),
                terms.restriction,
            )
        )
        families.update(tag_families)
    return {
        "n_words": len(words),
        "notices": notices,
        "tags": tags,
        "labels": sorted(families),
        "restriction": _max_outermost_restriction(scored_spans),
    }


def _evaluate_tag(text: str, start: int) -> LicenseExpression:
    try:
        return evaluate_expression(text, start)
    except ValueError:
        return LicenseExpression(
            ("unknown",), LicenseTerms(RESTRICTION_SCORES["unknown"], ()), start
        )


def _max_outermost_restriction(scored_spans: list[tuple[int, int, float]]) -> float:
    """Return the highest restriction of the non-nested (start word, length, restriction) spans."""
    max_restriction, max_end = 0.0, 0
    for start, length, restriction in sorted(
        scored_spans, key=lambda span: (span[0], -span[1])
    ):
        if start + length > max_end:
            max_restriction = max(max_restriction, restriction)
            max_end = start + length
    return max_restriction
