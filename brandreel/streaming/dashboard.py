"""An incrementally maintained dashboard that can be read without parsing any stored answers.

Every chart is a sum over rows and every review queue is a multiset of rows, so both can be updated
from signed change rows: rows deleted by a retry, reanalysis or purge are subtracted. Each result
table has its own stream, which parses a batch once and merges it into the small aggregate tables
that back the panels.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from brandreel.operators import dashboard
from brandreel.operators.histogram import histogram
from brandreel.operators.outcomes import FAILS_COMPLIANCE, NEEDS_MODERATION
from brandreel.operators.views import (
    BRAND_SENTIMENT_FLAT,
    COMPLIANCE_SUMMARY,
    CONTENT_SAFETY_SUMMARY,
    FlatView,
)
from brandreel.runtime import materialize, run_concurrently
from brandreel.sources.table import KeyedTable
from brandreel.sources.warehouse import Warehouse
from brandreel.streaming.following import ChangeBatch, add_to_sums, stream_table_changes
from brandreel.streaming.running import ANALYSIS_INTERVAL


@dataclass(frozen=True)
class _SumAggregate:
    """A persisted sum. `amounts` maps signed rows of `view` to grouping keys and a `value`."""

    name: str
    view: FlatView
    amounts: Callable[[DataFrame], DataFrame]


def _make_chart_aggregate(
    name: str, view: FlatView, metrics: Sequence[str]
) -> _SumAggregate:
    def compute_deltas(df: DataFrame) -> DataFrame:
        metrics_df = dashboard.explode_metrics(df, metrics, "sign")
        return metrics_df.selectExpr("panel", "label", "bigint(sign * value) AS value")

    return _SumAggregate(name, view, compute_deltas)


def _make_multiset_aggregate(
    name: str, view: FlatView, condition: str, columns: Sequence[str]
) -> _SumAggregate:
    def compute_deltas(df: DataFrame) -> DataFrame:
        return df.where(condition).selectExpr(*columns, "bigint(sign) AS value")

    return _SumAggregate(name, view, compute_deltas)


_SCORE_COLUMN = "brand_safety_score"
_CHART_AGGREGATES = (
    _make_chart_aggregate(
        "appearances", BRAND_SENTIMENT_FLAT, dashboard.APPEARANCE_METRICS
    ),
    _make_chart_aggregate("safety", CONTENT_SAFETY_SUMMARY, dashboard.SAFETY_METRICS),
    _make_chart_aggregate(
        "approvals", COMPLIANCE_SUMMARY, dashboard.COMPLIANCE_METRICS
    ),
)
_MODERATION_QUEUE_AGGREGATE = _make_multiset_aggregate(
    "flagged",
    CONTENT_SAFETY_SUMMARY,
    NEEDS_MODERATION,
    dashboard.MODERATION_QUEUE_COLUMNS,
)
_COMPLIANCE_QUEUE_AGGREGATE = _make_multiset_aggregate(
    "failing", COMPLIANCE_SUMMARY, FAILS_COMPLIANCE, dashboard.COMPLIANCE_QUEUE_COLUMNS
)
_SCORE_AGGREGATE = _make_multiset_aggregate(
    "scores", COMPLIANCE_SUMMARY, f"{_SCORE_COLUMN} IS NOT NULL", [_SCORE_COLUMN]
)
_ALL_AGGREGATES = (
    *_CHART_AGGREGATES,
    _MODERATION_QUEUE_AGGREGATE,
    _COMPLIANCE_QUEUE_AGGREGATE,
    _SCORE_AGGREGATE,
)


class LiveDashboard:
    """Dashboard panels for `warehouse`, maintained under `folder` by the streams from `start`.

    The panels can be read from any session and match those of `operators.dashboard` for the rows
    processed so far. Before the first batch they match those of an empty warehouse.
    """

    def __init__(self, warehouse: Warehouse, folder: str):
        self.warehouse = warehouse
        self.folder = folder.rstrip("/")

    def start(self, interval: str | None = ANALYSIS_INTERVAL) -> list[StreamingQuery]:
        """Start or resume one stream per result table, with exactly-once updates across restarts."""
        views = (BRAND_SENTIMENT_FLAT, CONTENT_SAFETY_SUMMARY, COMPLIANCE_SUMMARY)
        return [self._follow(view, interval) for view in views]

    def panel_values(self) -> DataFrame:
        """Return the headline metrics, top brands and charts as (panel, label, value) rows."""
        counts = reduce(
            DataFrame.union,
            (self._table(aggregate).read() for aggregate in _CHART_AGGREGATES),
        )
        counts = counts.where("value > 0")
        # A platform with any result shows both its safe and unsafe bars, even if one count is 0.
        zero_bars = counts.where("startswith(panel, 'platform_')").selectExpr(
            "explode(array('platform_safe', 'platform_unsafe')) AS panel",
            "label",
            "0L AS value",
        )
        totals = counts.union(zero_bars).groupBy("panel", "label").sum("value")
        return dashboard.build_panels_from_counts(totals.toDF(*counts.columns))

    def moderation_queue(self) -> DataFrame:
        return dashboard.moderation_queue(self._rows(_MODERATION_QUEUE_AGGREGATE))

    def compliance_queue(self) -> DataFrame:
        return dashboard.compliance_queue(self._rows(_COMPLIANCE_QUEUE_AGGREGATE))

    def safety_score_histogram(self) -> DataFrame:
        scores = self._table(_SCORE_AGGREGATE).read().where("value > 0")
        return histogram(scores, _SCORE_COLUMN, weight="value")

    def _follow(self, view: FlatView, interval: str | None) -> StreamingQuery:
        targets = [
            (self._table(agg), agg.amounts)
            for agg in _ALL_AGGREGATES
            if agg.view is view
        ]

        def process_batch(batch: ChangeBatch) -> None:
            df = _with_sign_column(view).of(batch.rows)
            df = materialize(df) if len(targets) > 1 else df
            updates = (
                partial(add_to_sums, table, delta_fn(df), batch)
                for table, delta_fn in targets
            )
            run_concurrently(df.sparkSession, updates)

        checkpoint = f"{self.folder}/checkpoints/{view.analysis.name}"
        return stream_table_changes(
            self.warehouse.results(view.analysis), checkpoint, process_batch, interval
        )

    def _rows(self, multiset: _SumAggregate) -> DataFrame:
        row_counts = self._table(multiset).read().where("value > 0")
        return row_counts.selectExpr("*", "explode(sequence(1, value)) AS copy")

    def _table(self, aggregate: _SumAggregate) -> KeyedTable:
        spark = self.warehouse.spark
        empty_df = spark.createDataFrame(
            [], f"{aggregate.view.analysis.schema}, sign int"
        )
        schema = aggregate.amounts(
            _with_sign_column(aggregate.view).of(empty_df)
        ).schema.toNullable()
        return KeyedTable(
            spark, f"{self.folder}/{aggregate.name}", schema.toDDL(), schema.names[:-1]
        )


def _with_sign_column(view: FlatView) -> FlatView:
    return replace(view, columns=(*view.columns, "sign"))
