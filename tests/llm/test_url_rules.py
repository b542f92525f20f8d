"""Tests for URL rule tables, checked against a brute-force reference. All URLs are fake."""

import random

import pytest
from pyspark.sql import functions as F

from brandreel.llm.url_filter import judge_urls
from brandreel.llm.url_rules import UrlRule, read_rule_list
from tests.builders import make_df
from tests.comparison import sort_rows, collect_sorted_rows
from tests.llm.corpus import PAGES_SCHEMA

RULES_SCHEMA = "verdict string, host string, path string"


def generate_host_and_path(rng, max_labels, max_path_length):
    host = ".".join(rng.choices(["a", "b", "ab", ""], k=rng.randint(1, max_labels)))
    return (
        host,
        ("/" + "".join(rng.choices("qé/", k=max_path_length)))[
            : rng.randint(0, max_path_length)
        ],
    )


@pytest.mark.parametrize("huge", [False, True])
def test_rule_table_matches_brute_force(spark, request, huge):
    def reference_verdict(host, path):
        host_rules = (rule for rule in rules if f".{host}".endswith(f".{rule.host}"))
        matches = [
            (len(rule.name), rule.verdict, rule.name)
            for rule in host_rules
            if path.startswith(rule.path)
        ]
        return max(matches, default=(0, "allow", None))[1:]

    if huge:
        request.getfixturevalue("as_if_huge")
    rng = random.Random(0)
    rules = [
        UrlRule(rng.choice(["allow", "block"]), *generate_host_and_path(rng, 3, 4))
        for _ in range(40)
    ]
    host_path_pairs = [generate_host_and_path(rng, 4, 6) for _ in range(1000)]
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        enumerate(f"http://{host}{path}" for host, path in host_path_pairs),
    )
    expected = [
        (page_id, *reference_verdict(*pair))
        for page_id, pair in enumerate(host_path_pairs)
    ]
    assert {row[1] for row in expected} == {"allow", "block"}
    for input_rules in (rules, make_df(spark, RULES_SCHEMA, rules)):
        assert (
            collect_sorted_rows(
                judge_urls(pages_df, input_rules), "page_id", "verdict", "rule"
            )
            == expected
        )


def test_handles_edge_case_rules_and_pages(spark):
    rules = [
        ("block", "BAD.test", None),
        ("block", None, "/"),
        (None, "ok.test", ""),
    ] * 2
    blocked_urls = [
        "http://bad.test",
        "http://bad.test",
        f"http://{'a.' * 200_000}bad.test/x",
    ]
    allowed_urls = [None, "", "http://ok.test/", "http://notbad.test/"]
    conflicting_cols = {
        name: F.lit("mine") for name in ("rule", "domain", "prefix", "best", "x.y")
    }
    pages_df = make_df(
        spark, PAGES_SCHEMA, ((1, url) for url in blocked_urls + allowed_urls)
    ).withColumns(conflicting_cols)
    verdicts_df = judge_urls(pages_df, make_df(spark, RULES_SCHEMA, rules))
    assert collect_sorted_rows(
        verdicts_df, "url", "rule", "verdict", "domain"
    ) == sort_rows(
        [(url, "bad.test", "block", "mine") for url in blocked_urls]
        + [(url, None, "allow", "mine") for url in allowed_urls]
    )
    assert (
        collect_sorted_rows(
            judge_urls(pages_df, make_df(spark, RULES_SCHEMA, [])), "verdict"
        )
        == [("allow",)] * 7
    )
    assert judge_urls(pages_df.limit(0), make_df(spark, RULES_SCHEMA, rules)).isEmpty()


def test_reads_common_blocklist_formats(spark, tmp_path):
    lines = [
        "# a list",
        "",
        "a.test",
        "0.0.0.0 b.test # ads",
        " https://c.test/x?y",
        "cafe.be # x",
    ]
    (tmp_path / "list [1].txt").write_text("\n".join(lines))
    assert collect_sorted_rows(
        read_rule_list(spark, str(tmp_path / "list [1].txt")), "host", "path"
    ) == [("a.test", ""), ("b.test", ""), ("c.test", "/x"), ("cafe.be", "")]
