"""Tests for the secret, license and URL scans. All credentials and URLs are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from brandreel.llm import queries
from brandreel.llm.license_scan import BASE_NOTICES, scan_licenses
from brandreel.llm.license_terms import RESTRICTION_SCORES, evaluate_expression
from brandreel.llm.secret_scan import (
    ALLOW_LIST,
    redact_secrets,
    scan_secrets,
    sliding_window_entropies,
)
from brandreel.llm.url_filter import judge_urls
from brandreel.llm.url_rules import UrlRule
from brandreel.llm.url_terms import SOFT_TERMS, STRICT_TERMS
from tests.builders import make_df
from tests.comparison import collect_dicts, collect_sorted_rows
from tests.llm.corpus import (
    PAGES_SCHEMA,
    ascii_lower,
    make_documents_df,
    read_table_rows,
)

RANDOM_KEY = "q7ZxP2mK9vTb4LwR8sNc1YhD6fJg3UaE"


def find_pattern_secrets(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": [
            match
            for match in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(match[2]) >= 6
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 20
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24
        ],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return [
        "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
    ]


def test_pattern_secrets_match_regex_reference(spark, corpus_dir):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(queries.secret_spans(spark, corpus_dir))
    }
    assert len(rows_by_id) == len(read_table_rows(corpus_dir))
    for doc in read_table_rows(corpus_dir):
        row, spans = rows_by_id[doc["doc_id"]], find_pattern_secrets(doc["text"] or "")
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row["spans"]) == spans
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)


@given(st.text("abc012", max_size=60), st.integers(1, 24))
def test_incremental_entropy_matches_shannon_formula(text, window_size):
    window_counts = (
        Counter(text[i : i + window_size]) for i in range(len(text) - window_size + 1)
    )
    expected = [
        -sum(n / window_size * math.log2(n / window_size) for n in counts.values())
        for counts in window_counts
    ]
    assert list(sliding_window_entropies(text, window_size)) == pytest.approx(
        expected, abs=1e-9
    )


def test_detects_full_span_of_random_keys_in_each_alphabet(spark):
    rng = random.Random(0)
    base32 = string.ascii_uppercase + "234567"
    base64 = string.ascii_letters + string.digits + "+/"
    alphabets = ["0123456789ABCDEF", base32, base64]
    keys = [
        "".join(rng.choices(alphabet, k=40))
        for alphabet in alphabets
        for _ in range(100)
    ]
    rows = collect_sorted_rows(
        scan_secrets(make_documents_df(spark, (f"é {key}." for key in keys))), "secrets"
    )
    full_span_row = ([{"kind": "entropy", "start": 2, "end": 42, "value_start": 2}],)
    assert rows.count(full_span_row) >= 0.98 * len(keys)


@pytest.mark.parametrize(
    "before, after", [("key_", ""), ("/srv/app" * 4 + "/", "/raw" * 8)]
)
def test_embedded_key_is_scored_by_its_own_character_class(spark, before, after):
    # The keys are fake test data.
    rng = random.Random(0)
    keys = ["".join(rng.choices("0123456789ABCDEF", k=64)) for _ in range(100)]
    rows = collect_dicts(
        scan_secrets(make_documents_df(spark, (before + key + after for key in keys)))
    )
    assert [len(row["secrets"]) for row in rows] == [1] * len(keys)
    for [secret] in (row["secrets"] for row in rows):
        assert secret["start"] <= len(before) and len(before) + 64 <= secret["end"]


def test_allow_list_applies_to_substring_of_candidate(spark):
    # The UUID is fake test data.
    docs_df = make_documents_df(spark, ["id_9F1C9A1E-4B1C-49E1-A91F-9C4C1B9E4F41"])
    assert collect_sorted_rows(scan_secrets(docs_df), "secrets.kind") == [([],)]
    assert collect_sorted_rows(scan_secrets(docs_df, []), "secrets.kind") == [
        (["entropy"],)
    ]


def test_allow_list_suppresses_only_entropy_findings(spark):
    allowed_texts = [
        "Heizoelrueckstossabdaempfung",
        "AbstractSingletonProxyFactoryBean2",
        "/usr/lib/jvm/java17/quick_brown-fox",
        "9f1c2a7e-4b3d-48e6-a05f-6d8c1b2e3f47",
        f"sha384-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
        RANDOM_KEY,
    ]
    docs_df = make_documents_df(spark, [*allowed_texts, f"token={RANDOM_KEY}"])
    flagged_df = scan_secrets(docs_df, [*ALLOW_LIST, RANDOM_KEY]).where(
        "size(secrets) > 0"
    )
    assert collect_sorted_rows(flagged_df, "doc_id", "secrets.kind") == [
        (len(allowed_texts), ["assign"])
    ]
    assert (
        scan_secrets(docs_df, []).where("size(secrets) > 0").count()
        == len(allowed_texts) + 1
    )


def test_sliding_window_locates_key_in_low_entropy_string(spark):
    scanned_df = scan_secrets(
        make_documents_df(spark, ["z0" * 50 + RANDOM_KEY + "z0" * 50])
    )
    [([secret],)] = collect_sorted_rows(scanned_df, "secrets")
    assert 85 < secret["start"] <= 100 and 132 <= secret["end"] < 147


def test_redaction_masks_values_and_rescan_finds_no_secrets(spark):
    texts = [None, "plain", f'😀 token = "{"3c9f" * 8}" and {RANDOM_KEY}, done']
    redacted_df = redact_secrets(make_documents_df(spark, texts))
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == [
        (0, None),
        (1, "plain"),
        (2, '😀 token = "[REDACTED]" and [REDACTED], done'),
    ]
    assert scan_secrets(redacted_df).where("size(secrets) > 0").isEmpty()


def test_redacts_secrets_under_examples_path_or_with_punctuation(spark):
    texts = [
        f"https://h.test/examples/hooks/{RANDOM_KEY}",
        'password = "hunter2!Tail#99" or "x"',
    ]
    texts.append("token='abcdef, it\nisn't")
    redacted_rows = collect_sorted_rows(
        redact_secrets(make_documents_df(spark, texts)), "text"
    )
    assert not any(RANDOM_KEY[i : i + 4] in redacted_rows[0][0] for i in range(28))
    assert redacted_rows[1:] == [
        ('password = "[REDACTED]" or "x"',),
        ("token='[REDACTED], it\nisn't",),
    ]


def test_base_notices_match_naive_phrase_search(spark, corpus_dir):
    expected = []
    for doc in read_table_rows(corpus_dir):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(doc["text"]))
        matches = {
            i: label
            for phrase, label in BASE_NOTICES.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        }
        position_range = (min(matches, default=None), max(matches, default=None))
        labels = ",".join(sorted(set(matches.values())))
        expected.append(
            (doc["doc_id"], len(words), len(matches), *position_range, labels)
        )
    actual = collect_sorted_rows(queries.license_findings(spark, corpus_dir))
    assert [row[:6] for row in actual] == sorted(expected)
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) <= {"", *labels.split(",")}
        assert 0 < score <= 1 if labels else score == 0


@pytest.mark.parametrize(
    "expression, chosen, family",
    [
        ("MIT", ["mit"], "mit"),
        ("GPL-2.0+ OR MIT. More prose", ["mit"], "mit"),
        ("MIT OR GPL-3.0-only AND AGPL-3.0", ["mit"], "mit"),
        ("(MIT OR GPL-3.0-only) AND AGPL-3.0 */", ["agpl-3.0", "mit"], "agpl"),
        (
            "GPL-2.0 WITH LLVM-exception and ISC)",
            ["gpl-2.0 with llvm-exception", "isc"],
            "lgpl",
        ),
        ("GPL-2.0 WITH Own-exception", ["gpl-2.0 with own-exception"], "gpl"),
        ("CC-BY-NC-SA-4.0\nOR MIT", ["cc-by-nc-sa-4.0"], "cc-by-nc"),
        ("(" * 5000 + "LicenseRef-own" + ")" * 5000, ["licenseref-own"], "unknown"),
    ],
    ids=lambda value: str(value)[:30],
)
def test_spdx_expressions_respect_precedence_and_parentheses(
    expression, chosen, family
):
    assert evaluate_expression(expression).terms == (
        RESTRICTION_SCORES[family],
        tuple(chosen),
    )


@pytest.mark.parametrize(
    "text", ["", "OR MIT", "MIT AND", "(MIT", "()", "(MIT OR ISC) WITH x"]
)
def test_rejects_malformed_spdx_expressions(text):
    with pytest.raises(ValueError):
        evaluate_expression(text)


@given(
    st.lists(
        st.lists(st.sampled_from(sorted(RESTRICTION_SCORES)), min_size=1), min_size=1
    )
)
def test_or_expression_scores_as_least_restrictive_clause(clauses):
    expression = " OR ".join(" AND ".join(clause) for clause in clauses)
    expected = min(max(map(RESTRICTION_SCORES.get, clause)) for clause in clauses)
    assert evaluate_expression(expression).terms.restriction == expected


def test_spdx_tags_and_longer_phrases_override_nested_matches(spark):
    texts = [
        "é /* SPDX-License-Identifier: CC-BY-NC-4.0 OR MIT */",
        "GNU Lesser General Public License",
        "spdx-license-identifier: (MIT\nSPDX-License-Identifier:",
        "MIT License. All rights reserved.",
    ]
    scanned_df = scan_licenses(make_documents_df(spark, texts))
    assert collect_sorted_rows(
        scanned_df, "doc_id", "labels", "restriction", "tags.word", "tags.expression"
    ) == [
        (
            0,
            ["cc-by", "cc-by-nc", "mit"],
            RESTRICTION_SCORES["mit"],
            [1],
            ["CC-BY-NC-4.0 OR MIT"],
        ),
        (1, ["gpl", "lgpl"], RESTRICTION_SCORES["lgpl"], [], []),
        (2, ["unknown"], RESTRICTION_SCORES["unknown"], [0, 4], [None, None]),
        (3, ["mit", "reserved"], 1.0, [], []),
    ]


def test_url_rules_match_python_reference(spark, corpus_dir):
    rows_by_id = {
        row["page_id"]: row
        for row in collect_dicts(queries.url_verdicts(spark, corpus_dir))
    }
    assert len(rows_by_id) == len(read_table_rows(corpus_dir, "pages"))
    for page in read_table_rows(corpus_dir, "pages"):
        host_and_path = (
            (page["url"] or "").partition("://")[2].split("?")[0].split("#")[0]
        )
        host = ascii_lower(host_and_path.split("/")[0])
        path, row = host_and_path[len(host) :], rows_by_id[page["page_id"]]
        matching_rules = {
            rule.host + rule.path: rule.verdict
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        }
        longest_match = max(matching_rules, key=len, default=None)
        assert (row["host"], row["path"], row["rule"]) == (host, path, longest_match)
        assert row["verdict"] in (
            [matching_rules[longest_match]] if longest_match else ["allow", "block"]
        )


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    cases = {
        "http://CASINO7.test/": (["casino"], "block"),
        "http://a.test/%63asino": (["casino"], "block"),
        "http://a.test/poker?adult": (["adult", "poker"], "block"),
        "http://pokerbets.test/": (["bets", "poker"], "block"),
        f"http://a.test/{'x/' * 500_000}warez": (["warez"], "block"),
        "http://poker.test/poker/poker": (["poker"], "allow"),
        "http://college.test/adult-education/free-courses": (["adult"], "allow"),
        "http://clinic.test/pharmacy/track-order": (["pharmacy"], "allow"),
        "http://mail.test/help/spam/click-to-report": (["spam"], "allow"),
        "http://sussex.test/specialist/alphabets/better": ([], "allow"),
        "http://trusted.test/casino": (["casino"], "allow"),
        "http://tied.test/": ([], "block"),
    }
    tied_rules = [UrlRule(verdict, "tied.test") for verdict in ("allow", "block")]
    rules = [UrlRule("allow", "trusted.test"), *tied_rules]
    verdicts_df = judge_urls(make_df(spark, PAGES_SCHEMA, enumerate(cases)), rules)
    assert {
        row["url"]: (row["terms"], row["verdict"]) for row in collect_dicts(verdicts_df)
    } == cases


def test_verdicts_match_brute_force_word_segmentation(spark):
    def find_segmentations(word):
        prefixes = (
            word[:length]
            for length in range(1, len(word) + 1)
            if word[:length] in strict_terms | soft_terms
        )
        return (
            [
                [prefix, *rest]
                for prefix in prefixes
                for rest in find_segmentations(word[len(prefix) :])
            ]
            if word
            else [[]]
        )

    strict_terms, soft_terms = (
        set(" ".join(terms.values()).split()) for terms in (STRICT_TERMS, SOFT_TERMS)
    )
    rng = random.Random(0)
    parts = [*sorted(strict_terms)[::4], *sorted(soft_terms), *"/-.7/-.7sxé" * 20]
    urls = ["".join(rng.choices(parts, k=7)) for _ in range(2000)]
    for row in collect_dicts(judge_urls(make_df(spark, PAGES_SCHEMA, enumerate(urls)))):
        words = re.findall(r"[^\W\d]+", row["url"])
        terms = {
            term
            for word in words
            for segmentation in find_segmentations(word)
            for term in segmentation
        }
        verdict = "block" if terms & strict_terms or len(terms) > 1 else "allow"
        assert (row["terms"], row["verdict"]) == (sorted(terms), verdict)
