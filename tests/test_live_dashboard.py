"""Tests comparing the streaming dashboard with a full batch recompute, using synthetic data."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from brandreel.analyses import COMPLIANCE, MODERATION, SENTIMENT, VIDEO
from brandreel.cli import main
from brandreel.jobs.maintenance import purge_deleted
from brandreel.jobs.rewriting import replace_file_rows
from brandreel.operators import dashboard
from brandreel.operators.answers import get_best_rows
from brandreel.operators.histogram import histogram
from brandreel.operators.views import (
    BRAND_SENTIMENT_FLAT,
    COMPLIANCE_SUMMARY,
    CONTENT_SAFETY_SUMMARY,
)
from brandreel.runtime import run_concurrently
from brandreel.streaming.dashboard import LiveDashboard
from brandreel.streaming.running import await_all_queries
from tests.builders import make_df, listing, results
from tests.comparison import collect_sorted_rows
from tests.fakes import stopping_at


def make_sentiment_answer(*brands):
    return {
        "brands_detected": [
            {"brand_name": brand, "sentiment": "positive"} for brand in brands
        ]
    }


def make_moderation_answer(action, **platforms):
    return {"moderation_action": action, "platform_suitability": platforms}


def make_compliance_answer(recommendation, score):
    return {"approval_recommendation": recommendation, "brand_safety_score": score}


ANSWERS = {
    SENTIMENT: [
        ("a", make_sentiment_answer("Acme", None)),
        ("b", make_sentiment_answer("Bolt")),
        ("c", "{broken"),
    ],
    MODERATION: [
        *[("a", make_moderation_answer("remove"))] * 2,
        ("b", make_moderation_answer("restrict", tiktok=True)),
    ],
    COMPLIANCE: [
        ("a", make_compliance_answer("reject", None)),
        *[("b", make_compliance_answer("escalate", 90))] * 2,
        ("c", {}),
    ],
}


@pytest.fixture
def live(spark, warehouse, tmp_path):
    for analysis, rows in ANSWERS.items():
        warehouse.results(analysis).append(results(spark, analysis, *rows))
    return LiveDashboard(warehouse, str(tmp_path / "live [1]"))


def assert_dashboard_up_to_date(live):
    appearances, safety, compliance = (
        view.of(live.warehouse.results(view.analysis).read())
        for view in (BRAND_SENTIMENT_FLAT, CONTENT_SAFETY_SUMMARY, COMPLIANCE_SUMMARY)
    )
    query_pairs = {
        live.panel_values: partial(
            dashboard.panel_values, appearances, safety, compliance
        ),
        live.moderation_queue: partial(dashboard.moderation_queue, safety),
        live.compliance_queue: partial(dashboard.compliance_queue, compliance),
        live.safety_score_histogram: partial(
            histogram, compliance, "brand_safety_score"
        ),
    }

    def assert_same_rows(live_query, batch_query):
        assert collect_sorted_rows(live_query()) == collect_sorted_rows(batch_query())

    run_concurrently(
        live.warehouse.spark,
        (partial(assert_same_rows, *pair) for pair in query_pairs.items()),
    )


def test_all_panels_update_after_replacement_purge_and_compaction(
    spark, warehouse, live
):
    await_all_queries(*live.start(None))
    assert collect_sorted_rows(
        live.moderation_queue(), "queue_position", "file_path"
    ) == [(1, "a"), (2, "a"), (3, "b")]
    approved_df = results(
        spark, COMPLIANCE, ("a", make_compliance_answer("approve", 8.5))
    )
    replace_file_rows(warehouse.results(COMPLIANCE), approved_df, 1, approved_df)
    purge_deleted(
        warehouse, listing(spark, "a", "c").selectExpr("*", "'video' AS stage"), [VIDEO]
    )
    moderation_table = warehouse.results(MODERATION)
    moderation_table.replace(get_best_rows(moderation_table.read(), MODERATION))
    await_all_queries(*live.start(None))
    assert_dashboard_up_to_date(live)
    assert live.compliance_queue().isEmpty()

    replace_file_rows(moderation_table, make_df(spark, "file_path string", [("a",)]), 1)
    await_all_queries(*live.start(None))
    assert {*collect_sorted_rows(live.panel_values(), "panel")} == {
        ("kpi",),
        ("top_brands",),
        ("sentiment",),
        ("approval",),
    }


def test_crash_between_table_writes_in_one_batch_does_not_double_count(
    spark, live, capsys
):
    with stopping_at("failing"), pytest.raises(StreamingQueryException):
        await_all_queries(*live.start(None))
    main(["live", live.warehouse.root, live.folder, "--once"], spark)
    assert "compliance_fail_count" in capsys.readouterr().out
    assert_dashboard_up_to_date(live)
