"""Text normalization, tokenization and whole-word matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_CHARACTER = r"[\p{L}\p{N}]"


def lower_case(text: Column | str) -> Column:
    """Lowercase text using Unicode rules. Plain `lower` would depend on each executor's locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def name_key(text: Column | str) -> Column:
    """Normalize a free-text name for comparison: lowercased, trimmed, and null if blank."""
    return lower_case(F.nullif(F.trim(text), F.lit("")))


def distinct_name_keys(names: Column | str) -> Column:
    """Return the sorted, distinct, non-blank `name_key`s of an array of names; never null."""
    keys = F.array_except(F.transform(names, name_key), F.expr("array(string(NULL))"))
    return F.sort_array(F.coalesce(keys, F.array()))


def split_sentences(text: Column | str) -> Column:
    """Split text into sentences on ASCII whitespace that follows '.', '!' or '?'."""
    return F.split(F.btrim(text, F.lit(" \t\n\v\f\r")), r"(?<=[.!?])\s+")


def words(text: Column | str) -> Column:
    """Extract the sequences of letters and digits from text, in order."""
    return F.regexp_extract_all(text, F.lit(f"{_WORD_CHARACTER}+"), 0)


def tokens(text: Column | str) -> Column:
    """Tokenize text into words, with every other non-space character as a separate token."""
    return F.regexp_extract_all(text, F.lit(f"{_WORD_CHARACTER}+|[^ ]"), 0)


def whole_term_pattern(term: Column | str) -> Column:
    """Build a regex that matches the literal `term` with no adjacent letter or digit."""
    escaped_term = F.regexp_replace(term, r"\p{Punct}", r"\\$0")
    # Put the literal first, as that is fastest to search for. U+10000 is redundant in the character
    # class, but makes Java's lookbehind step by code points instead of UTF-16 code units.
    lookbehind = f"(?<![{_WORD_CHARACTER}\U00010000]%1$s)"
    return F.format_string(f"%1$s{lookbehind}(?!{_WORD_CHARACTER})", escaped_term)
