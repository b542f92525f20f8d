"""Tests for conversation alignment and repair. All turns, including malformed ones, are synthetic."""

import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brandreel.llm import queries, turn_alignment
from brandreel.llm.conversations import (
    repair_conversations,
    build_repair_reports,
    explode_repaired_turns,
)
from brandreel.llm.turn_alignment import find_best_edits
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.brute_force import build_conversation_report, build_conversation_reports
from tests.llm.corpus import CONVERSATIONS_SCHEMA, EDGE_CASE_TURNS, read_table_rows


def enumerate_repairs(pattern, cost=0, audit="", roles=""):
    """Yield the cost and audit string of each edit sequence that produces a well-formed conversation."""
    if not re.fullmatch("s?(ua)*u?", roles):
        return
    if not pattern and re.fullmatch("(s?(ua)+)?", roles):
        yield cost, audit
    edits = [] if audit.endswith("II") else [(pattern, 2, "I", role) for role in "ua"]
    if pattern:
        edits.append((pattern[1:], 3, "D", ""))
    if pattern[:1].isalpha():
        edits.append((pattern[1:], pattern[0].isupper(), "K", pattern[0].lower()))
        edits += [(pattern[1:], 2 + pattern[0].isupper(), "R", role) for role in "ua"]
    for remaining, edit_cost, edit, role in edits:
        yield from enumerate_repairs(
            remaining, cost + edit_cost, audit + edit, roles + role
        )


def make_turns(pattern):
    texts = (
        f"{i}{'.' * symbol.islower()}" * symbol.isalpha()
        for i, symbol in enumerate(pattern)
    )
    return list(zip(range(len(pattern)), pattern.lower(), texts))


def generate_conversation(
    conv_id,
    num_turns,
    roles=("user", "assistant", "user", "assistant", "system", "tool"),
):
    rng = random.Random(conv_id or 0)
    return [
        (
            conv_id,
            rng.choice([None, *[rng.randrange(2 * num_turns)] * 20]),
            rng.choice(roles),
            rng.choice(["", "Again.", *[f"{i}", f"{i}.", f"{i}?"] * 4]),
        )
        for i in range(num_turns)
    ]


def test_short_patterns_get_minimum_cost_repair():
    for length in range(4):
        for pattern in map("".join, product("suaoSUAO-", repeat=length)):
            assert find_best_edits(pattern) == min(enumerate_repairs(pattern)), pattern


@pytest.mark.parametrize("span", [1, 5, 100])
@settings(deadline=None)
@given(st.text("suaoSUAO-uaua", max_size=50))
def test_edits_are_independent_of_span_length(span, pattern):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(turn_alignment, "SPAN_TURNS", span)
        assert (
            find_best_edits(pattern)
            == build_conversation_report(make_turns(pattern))[5:7]
        )


def test_reports_match_brute_force(spark, corpus_dir):
    expected = build_conversation_reports(
        row.values() for row in read_table_rows(corpus_dir, "conversations")
    )
    assert_same_rows(
        collect_sorted_rows(queries.conversation_repairs(spark, corpus_dir)), expected
    )


def test_repaired_turns_record_faults_and_edits(spark):
    messages = [
        ("assistant", "Hello."),
        ("user", ""),
        ("user", "Why?"),
        ("tool", "Because"),
    ]
    turns_df = make_df(
        spark, CONVERSATIONS_SCHEMA, ((1, i, *turn) for i, turn in enumerate(messages))
    )
    repaired_df = repair_conversations(turns_df)
    assert collect_sorted_rows(repaired_df, "turns.fault", "cost", "audit") == [
        ([None, "blank", None, "truncated"], 8, "IKDKR")
    ]
    assert collect_sorted_rows(
        explode_repaired_turns(repaired_df), "place", "turn", "role", "text", "edit"
    ) == [
        *[(0, None, "user", "", "I"), (1, 0, "assistant", "Hello.", "K")],
        *[(2, 2, "user", "Why?", "K"), (3, 3, "assistant", "Because", "R")],
    ]


def test_splitting_long_conversations_into_blocks_preserves_results(spark, as_if_huge):
    leading_blank_turns = [(14, i, "user", "") for i in range(30)] + [
        (14, 30, "system", "Late.")
    ]
    rows = [
        *generate_conversation(11, 300),
        *generate_conversation(None, 40),
        *generate_conversation(12, 90, ["user"]),
        *generate_conversation(13, 9),
    ]
    rows += [*EDGE_CASE_TURNS, *leading_blank_turns, *[(15, 1, "user", "Copy.")] * 50]
    repaired_df = repair_conversations(
        make_df(spark, CONVERSATIONS_SCHEMA, rows).repartition(3), block_turns=9
    )
    assert collect_sorted_rows(repaired_df, "max(size(turns))") == [(9,)]
    assert_same_rows(
        collect_sorted_rows(build_repair_reports(repaired_df)),
        build_conversation_reports(rows),
    )


def test_colliding_column_names_do_not_affect_reports(spark):
    extra_columns = (
        "key count block turns pattern plan cost audit place ends it at x.y".split()
    )
    turns_df = make_df(spark, CONVERSATIONS_SCHEMA, EDGE_CASE_TURNS).withColumns(
        {name: F.lit("mine") for name in extra_columns}
    )
    reports_df = build_repair_reports(repair_conversations(turns_df))
    assert_same_rows(
        collect_sorted_rows(reports_df), build_conversation_reports(EDGE_CASE_TURNS)
    )
