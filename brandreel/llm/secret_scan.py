"""Detect credentials in text using known patterns and Shannon entropy."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandreel.llm.columns import map_texts

_KEYWORD_PATTERN = "(?i:password|passwd|secret|token|api_?key)"
_CANDIDATE_PATTERN = "[A-Za-z0-9+/_-]{20,}"

# Maps each kind to a regex whose first group captures the secret, and that group's minimum length.
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            _KEYWORD_PATTERN + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
        ),
        6,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}


class CharacterClass(NamedTuple):
    """Alphabets with a window size and a minimum entropy, in bits per character, to flag a window."""

    alphabets: tuple[str, ...]
    window: int
    least_bits: float


# Each threshold is about 0.4 bits below the mean entropy of a random window.
CHARACTER_CLASSES = {
    "hex": CharacterClass(("[0-9a-f_-]", "[0-9A-F_-]"), 24, 3.0),
    "base36": CharacterClass(("[0-9a-z/_-]", "[0-9A-Z/_-]"), 20, 3.45),
    "base64": CharacterClass(("[0-9A-Za-z+/_-]",), 20, 3.7),
}

_WORD_OR_NUMBER_PATTERN = (
    r"(?:[a-z]*+(?:[A-Z][a-z]{2,}+)*+|[A-Z][a-z]|[A-Z]++)\d*+(?![^-_/+])"
)
_PLACEHOLDER_PATTERN = "(?i:example|placeholder|changeme|abcdefgh|01234567)"
# High-entropy strings that are not secrets. A pattern must match an entire candidate, or an entire
# single-alphabet run within it.
ALLOW_LIST = (
    rf"{_WORD_OR_NUMBER_PATTERN}(?:[-_/+]{_WORD_OR_NUMBER_PATTERN})*+",  # words, numbers, identifiers and paths
    r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",  # UUIDs
    r"sha(?:1|256|384|512)-.+",  # integrity checksums
    # Documentation placeholders. In a path, every segment long enough to be a key must contain one.
    rf"(?=.*{_PLACEHOLDER_PATTERN})(?:(?:(?=[^/]*{_PLACEHOLDER_PATTERN})[^/]++|[^/]{{0,19}}+)(?:/|\Z))++",
)
_QUOTE_REMAINDER_PATTERNS = {
    quote: re.compile(rf"[^{quote}\n]{{0,1000}}+(?={quote})") for quote in "\"'"
}


class Secret(NamedTuple):
    """A detected span in code points, end exclusive. It may include a keyword before the value."""

    kind: str
    start: int
    end: int
    value_start: int


_SECRETS = pa.list_(
    pa.struct({"kind": pa.string()} | dict.fromkeys(Secret._fields[1:], pa.int64()))
)


def scan_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """Add a `secrets` column: an array of `Secret` structs, empty for null or clean texts.

    The leftmost non-overlapping matches of each pattern in `SECRET_PATTERNS` are always reported.
    High-entropy spans are reported as kind 'entropy' unless those matches cover them or they are on
    the `allow_list`. Spans are sorted by start, then by kind in pattern order with 'entropy' last.
    """
    allow_regex = _compile_alternation(allow_list)

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_find_secrets(text, allow_regex) for text in _prefilter_texts(texts)],
            _SECRETS,
        )

    return docs.withColumn("secrets", map_texts(scan, _SECRETS))


def redact_secrets(
    docs: DataFrame, mask: str = "[REDACTED]", allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Replace each value detected by `scan_secrets` with `mask`. Overlapping values share one mask.

    A quoted value is masked up to its closing quote, regardless of the characters it contains.
    Keywords, null texts and texts without secrets are left unchanged.
    """
    allow_regex = _compile_alternation(allow_list)

    def redact(texts: pa.Array) -> pa.Array:
        findings = (
            (text, _find_secrets(text, allow_regex)) for text in _prefilter_texts(texts)
        )
        redacted = [
            _mask_secrets(text, secrets, mask) if secrets else None
            for text, secrets in findings
        ]
        return pa.array(redacted, pa.string())

    return docs.withColumn("text", F.coalesce(map_texts(redact, pa.string()), "text"))


def sliding_window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window of `window` characters.

    The entropy is log2(window) - sum(n log2 n) / window over the character counts n. The sum is
    updated incrementally, since each step changes only two of its terms.
    """
    n_log_n = [0.0] + [n * math.log2(n) for n in range(1, window + 1)]
    counts, total = Counter(), 0.0
    for index, char_in in enumerate(text):
        if index >= window:
            char_out = text[index - window]
            counts[char_out] -= 1
            total += n_log_n[counts[char_out]] - n_log_n[counts[char_out] + 1]
        counts[char_in] += 1
        total += n_log_n[counts[char_in]] - n_log_n[counts[char_in] - 1]
        if index >= window - 1:
            yield math.log2(window) - total / window


def _compile_alternation(patterns: Sequence[str]) -> re.Pattern:
    return re.compile("|".join(f"(?:{pattern})" for pattern in patterns))


def _prefilter_texts(texts: pa.Array) -> list[str]:
    """Replace texts that contain no keyword or candidate with empty strings, in one vectorized pass."""
    needs_scan = pc.match_substring_regex(
        texts, f"{_KEYWORD_PATTERN}|{_CANDIDATE_PATTERN}"
    )
    return pc.if_else(needs_scan, texts, "").to_pylist()


def _find_secrets(text: str, allow_regex: re.Pattern) -> list[Secret]:
    secrets = [
        Secret(kind, match.start(), match.end(), match.start(1))
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    covered = bytearray(len(text))
    for secret in secrets:
        covered[secret.start : secret.end] = b"\1" * (secret.end - secret.start)
    for candidate in re.finditer(_CANDIDATE_PATTERN, text):
        if not allow_regex.fullmatch(candidate[0]):
            for span_start, span_end in _find_high_entropy_spans(
                candidate[0], allow_regex
            ):
                start = candidate.start() + span_start
                end = candidate.start() + span_end
                if not all(covered[start:end]):
                    secrets.append(Secret("entropy", start, end, start))
    return sorted(secrets, key=lambda secret: secret.start)


def _find_high_entropy_spans(
    candidate: str, allow_regex: re.Pattern
) -> list[list[int]]:
    """Return the spans covered by high-entropy windows within the maximal runs of each alphabet."""
    spans = []
    for alphabets, window, min_entropy in CHARACTER_CLASSES.values():
        runs = (
            run
            for alphabet in alphabets
            for run in re.finditer(f"{alphabet}{{{window},}}", candidate)
        )
        for run in runs:
            if run[0] != candidate and allow_regex.fullmatch(run[0].strip("/_-")):
                continue
            entropies = enumerate(sliding_window_entropies(run[0], window), run.start())
            windows = (
                (start, start + window)
                for start, entropy in entropies
                if entropy >= min_entropy
            )
            spans += _merge_spans(windows, *run.span(), window)
    min_window = min(char_class.window for char_class in CHARACTER_CLASSES.values())
    return _merge_spans(sorted(spans), 0, len(candidate), min_window)


def _merge_spans(
    spans: Iterable[Sequence[int]], lower: int, upper: int, window: int
) -> list[list[int]]:
    """Merge sorted `spans` in [lower, upper), closing gaps shorter than `window`, even at the ends."""
    merged: list[list[int]] = []
    for start, end in spans:
        end = end if end + window <= upper else upper
        if merged and start < merged[-1][1] + window:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start if start >= lower + window else lower, end])
    return merged


def _mask_secrets(text: str, secrets: list[Secret], mask: str) -> str:
    parts, position = [], 0
    for start, end in sorted(
        (secret.value_start, _find_value_end(text, secret)) for secret in secrets
    ):
        if start >= position:
            parts += [text[position:start], mask]
        position = max(position, end)
    return "".join(parts) + text[position:]


def _find_value_end(text: str, secret: Secret) -> int:
    pattern = (
        _QUOTE_REMAINDER_PATTERNS.get(text[secret.value_start - 1])
        if secret.kind == "assign"
        else None
    )
    match = pattern and pattern.match(text, secret.end)
    return match.end() if match else secret.end
