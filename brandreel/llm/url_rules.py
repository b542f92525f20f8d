"""Allow and block rules for hosts and paths, scaling from a few rules to full blocklists.

A rule matches its host and all subdomains, for paths that start with the rule's path. The longest
matching rule wins. Ties prefer a block rule, then the lexicographically greatest name.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandreel.functions.measures import named_exprs
from brandreel.llm.columns import ascii_lower, with_struct_fields
from brandreel.operators.skew import lookup_join
from brandreel.runtime import materialize_counted, materialize_with_metrics
from brandreel.sources.filesystem import escape_glob

Verdict = Literal["allow", "block"]


class UrlRule(NamedTuple):
    """A verdict for a lowercase host and its subdomains, for paths that start with `path`."""

    verdict: Verdict
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )

    @property
    def name(self) -> str:
        return self.host + self.path


def read_rule_list(
    spark: SparkSession, path: str, verdict: Verdict = "block"
) -> DataFrame:
    """Read a rules DataFrame from the text files at `path`, which list one host or URL per line.

    Ignores URL schemes, the leading IP address in hosts files, query strings, '#' comments and
    blank lines. A bare host matches every path.
    """
    line_pattern = r"^\s*(?:[0-9a-fA-F]*[.:][0-9a-fA-F.:]*\s+(?=[^\s#]))?(?:\w+://)?([^\s/?#]*)([^\s?#]*)"
    host, prefix = (F.regexp_extract("value", line_pattern, group) for group in (1, 2))
    lines = spark.read.text(escape_glob(path))
    rules = lines.select(
        F.lit(verdict).alias("verdict"), host.alias("host"), prefix.alias("path")
    )
    return rules.where("host != ''")


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule] | DataFrame) -> DataFrame:
    """Add the winning `rule` for each page's host and path and its `verdict`, or nulls if none.

    A list of rules compiles to a single expression and needs no shuffle. A DataFrame of verdict,
    host and path is joined and can be any size. In that case a null path matches every path,
    duplicate rows count once, and rows with a null host or an unknown verdict are ignored.
    """
    if isinstance(rules, DataFrame):
        decisions, count = materialize_counted(
            _match_rule_table(pages.select("host", "path"), rules)
        )
        base_pages = pages.drop("rule", "verdict")
        return lookup_join(
            base_pages, decisions, ["host", "path"], "left", lookup_rows=count
        )
    ranked = sorted(
        rules, key=lambda rule: (len(rule.name), rule.verdict, rule.name), reverse=True
    )
    host, path = F.col("host"), F.col("path")
    matches = (
        F.when(rule.fits(host, path), _decision_struct(rule.name, rule.verdict))
        for rule in ranked
    )
    return with_struct_fields(pages, F.coalesce(*matches, _decision_struct(None, None)))


def _decision_struct(rule: str | None, verdict: str | None) -> Column:
    fields = {"rule": rule, "verdict": verdict}
    return F.struct(
        *(F.lit(value).cast("string").alias(name) for name, value in fields.items())
    )


def _match_rule_table(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return host, path, rule and verdict for each distinct row of `urls` that matches a rule.

    A host can have millions of rules but only a few distinct path lengths. Each URL therefore uses
    only its own prefixes of those lengths as join keys, and is never joined to non-matching rules.
    """
    valid_rules = rules.where("host IS NOT NULL AND verdict IN ('allow', 'block')")
    keys = (
        ascii_lower(F.col("host")).alias("domain"),
        F.expr("coalesce(path, '') AS prefix"),
    )
    distinct_rules, metrics = materialize_with_metrics(
        valid_rules.groupBy(*keys).agg(*named_exprs(verdict="max(verdict)")),
        count="count(*)",
        labels="coalesce(max(size(split(domain, '[.]'))), 1)",
    )
    prefix_lengths, domain_count = materialize_counted(
        distinct_rules.groupBy("domain").agg(
            *named_exprs(lengths="collect_set(length(prefix))")
        )
    )
    domains_expr = f"transform(sequence(1, {metrics['labels']}), n -> substring_index(host, '.', -n))"
    url_domains = urls.selectExpr(
        "*", f"explode(array_distinct({domains_expr})) AS domain"
    )
    prefixes_expr = (
        "transform(filter(lengths, n -> n <= length(path)), n -> left(path, n))"
    )
    domain_matches = lookup_join(
        url_domains, prefix_lengths, ["domain"], lookup_rows=domain_count
    )
    candidates = domain_matches.selectExpr(
        "host", "path", "domain", f"explode({prefixes_expr}) AS prefix"
    )
    matches = lookup_join(
        candidates, distinct_rules, ["prefix", "domain"], lookup_rows=metrics["count"]
    )
    best_rule_expr = (
        "max(struct(length(domain || prefix), verdict, domain || prefix AS rule))"
    )
    decisions = matches.groupBy("host", "path").agg(*named_exprs(best=best_rule_expr))
    return decisions.select("host", "path", "best.rule", "best.verdict")
