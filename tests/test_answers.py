"""Tests for parsing stored answer documents. The malformed documents are synthetic."""

import json

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from brandreel.analyses import ANALYSES, COMPLIANCE, MODERATION, SENTIMENT
from brandreel.jobs.maintenance import write_typed_results
from brandreel.operators import key_filter
from brandreel.operators.answers import (
    get_latest_rows,
    parse_answers,
    select_answers,
    select_latest_answers,
    parse_typed_answers,
)
from brandreel.operators.brands import brand_risk_exposure
from brandreel.operators.views import BRAND_SENTIMENT_FLAT
from brandreel.sources.library import Library
from tests import brute_force
from tests.builders import make_df, results
from tests.comparison import assert_same_rows, collect_dicts, collect_sorted_rows

PAYLOAD = {"primary_brand": "Acme", "unknown": None}
DETAILS = {"structured_output": [{"raw_message": PAYLOAD}]}

KEY_STRATEGY = st.sampled_from(
    ["value", "error", "structured_output", "raw_message", "Value", "text"]
)
VALUE_STRATEGY = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(0, 9)
    | st.sampled_from(["", "x", '"', "é\n"]),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(KEY_STRATEGY, children, max_size=3).map(
        lambda fields: dict(sorted(fields.items()))
    )
    | children.map(json.dumps),
    max_leaves=8,
)
DOCUMENT_STRATEGY = st.builds(
    lambda value, truncate_at, suffix: json.dumps(value, ensure_ascii=False)[
        :truncate_at
    ]
    + suffix,
    st.dictionaries(KEY_STRATEGY, VALUE_STRATEGY, max_size=2) | VALUE_STRATEGY,
    st.sampled_from([None] * 6 + [-1, 3]),
    st.sampled_from([""] * 6 + [" \n", "}", ",1", "] done", "{}", ",{}", ",7]"]),
)


def test_extracts_payload_from_every_layout(spark):
    layouts = {
        "bare": PAYLOAD,
        "details": DETAILS,
        "value": {"value": PAYLOAD, "error": None},
        "value_text": {"value": json.dumps(PAYLOAD)},
        "nested": {"value": json.dumps(DETAILS)},
    }
    typed_df = parse_typed_answers(
        results(spark, SENTIMENT, *layouts.items()), SENTIMENT
    )
    actual = collect_sorted_rows(
        typed_df, "file_path", "layout", "payload.primary_brand", "error", "field_count"
    )
    assert actual == [(name, name, "Acme", None, 2) for name in sorted(layouts)]


@settings(
    max_examples=12,
    deadline=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(DOCUMENT_STRATEGY, min_size=60, max_size=60))
def test_parsing_matches_python_reference_implementation(spark, documents):
    documents_df = make_df(
        spark, "document string", [(text,) for text in [None, *documents]]
    )
    parsed_df = parse_answers(documents_df, "document", "variant")
    for row in collect_dicts(
        parsed_df.selectExpr("document", "to_json(payload) AS payload", "error")
    ):
        payload = row["payload"] and json.loads(row["payload"])
        assert (payload, row["error"]) == brute_force.unwrap_document(row["document"])


def test_fields_are_cast_independently(spark):
    results_df = results(
        spark,
        SENTIMENT,
        ("a", {"sentiment_confidence": "0.9", "primary_brand": 7}),
        (
            "b",
            {
                "sentiment_confidence": "high",
                "Primary_Brand": "Acme",
                "content_category": "tech",
            },
        ),
    )
    fields = (
        "payload.sentiment_confidence",
        "payload.primary_brand",
        "payload.content_category",
    )
    assert collect_sorted_rows(select_answers(results_df, SENTIMENT, *fields)) == [
        (0.9, "7", None),
        (None, None, "tech"),
    ]


def test_duplicate_json_keys_parse_regardless_of_session_config(spark):
    strict_session = spark.newSession()
    strict_session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    results_df = results(
        strict_session,
        SENTIMENT,
        ("a", '{"primary_brand": "Acme", "primary_brand": "Zembla"}'),
    )
    answers_df = select_answers(results_df, SENTIMENT, "payload.primary_brand", "error")
    assert collect_sorted_rows(answers_df) == [("Zembla", None)]


def test_flattening_skips_non_arrays_and_nulls_fields_of_non_objects(spark):
    results_df = results(
        spark,
        SENTIMENT,
        ("a", {"brands_detected": [{"brand_name": "Acme"}, "Zembla", None]}),
        ("b", {"brands_detected": "none"}),
        ("c", {"brands_detected": {"brand_name": "Acme"}}),
    )
    flattened_df = BRAND_SENTIMENT_FLAT.of(results_df, "file_path", "detected_brand")
    assert collect_sorted_rows(flattened_df) == [
        ("a", "Acme"),
        ("a", None),
        ("a", None),
    ]


def test_latest_row_is_chosen_by_timestamp_then_document(spark):
    rows = [("a", "z", 1), ("a", None, 2), ("b", None, 1), ("b", "é", 1), ("b", "z", 1)]
    latest_df = get_latest_rows(results(spark, SENTIMENT, *rows), SENTIMENT)
    assert collect_sorted_rows(latest_df, "file_path", SENTIMENT.document) == [
        ("a", None),
        ("b", "é"),
    ]


@pytest.mark.parametrize("filter_rows", [1, 1 << 20])
def test_ties_are_broken_by_document_not_selected_fields(
    spark, monkeypatch, filter_rows
):
    monkeypatch.setattr(key_filter, "FILTER_WORDS", filter_rows)
    versions = [("z", "Old", 1), ("a", "Zembla", 2), ("b", "Acme", 2)]
    rows = [
        (str(file_id), {"note": note, "primary_brand": brand}, hours)
        for file_id in range(200)
        for note, brand, hours in versions[: 2 + file_id % 2]
    ]
    columns = ("int(file_path) % 2", "payload.primary_brand")
    latest_df = select_latest_answers(
        results(spark, SENTIMENT, *rows), SENTIMENT, *columns
    )
    assert collect_sorted_rows(latest_df) == [(0, "Zembla")] * 100 + [(1, "Acme")] * 100


def test_typed_tables_produce_same_reports_without_parsing(
    spark, odd_dir, tmp_path, capsys
):
    raw_dfs = Library(spark, odd_dir).results_of([SENTIMENT, MODERATION, COMPLIANCE])
    typed_dfs = [
        table.read() for table in write_typed_results(raw_dfs, str(tmp_path)).values()
    ]
    report_df = brand_risk_exposure(*typed_dfs)
    assert_same_rows(
        collect_sorted_rows(report_df),
        collect_sorted_rows(brand_risk_exposure(*raw_dfs.values())),
    )
    assert collect_sorted_rows(typed_dfs[0], SENTIMENT.document) == collect_sorted_rows(
        raw_dfs[SENTIMENT], SENTIMENT.document
    )

    BRAND_SENTIMENT_FLAT.of(typed_dfs[0], "detected_brand", "brand_role").explain(
        "formatted"
    )
    pruned_schema = "struct<payload:struct<brands_detected:array<struct<brand_name:string,role:string>>>>"
    assert f"ReadSchema: {pruned_schema}" in capsys.readouterr().out


def test_json_schema_lists_required_fields_and_enum_values():
    brand_schema = SENTIMENT.shape.json_schema()["properties"]["brands_detected"][
        "items"
    ]
    assert brand_schema["properties"]["role"]["enum"] == [
        "primary",
        "competitor",
        "incidental",
    ]
    assert set(brand_schema["properties"]) - set(brand_schema["required"]) == {
        "screen_time_pct"
    }
    assert MODERATION.shape.json_schema()["required"] == []
    assert all(json.dumps(analysis.shape.json_schema()) for analysis in ANALYSES)
