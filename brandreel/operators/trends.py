"""Product and trend rankings based on each video's latest trend analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandreel.analyses import TREND
from brandreel.functions.measures import named_exprs
from brandreel.functions.times import utc_week
from brandreel.operators.answers import select_latest_answers, normalize_name_columns
from brandreel.operators.ranking import top_n_per_group


def rising_trends(trends: DataFrame, limit: int = 10) -> DataFrame:
    """Return each week's top trends by week-over-week increase in video count."""
    trend_mentions = select_latest_answers(
        trends,
        TREND,
        "file_path",
        "analyzed_at",
        "item.trend_name AS trend",
        "item.confidence",
        each="emerging_trends",
    )
    weekly_counts = (
        normalize_name_columns(trend_mentions, "trend")
        .groupBy("file_path", utc_week("analyzed_at").alias("week"), "trend")
        .agg(*named_exprs(confident="any(confidence = 'high')"))
        .groupBy("week", "trend")
        .agg(*named_exprs(files="count(*)", confident_files="count_if(confident)"))
    )
    previous_week_window = "PARTITION BY trend ORDER BY unix_date(week) RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING"
    growing = weekly_counts.selectExpr(
        "*", f"coalesce(sum(files) OVER ({previous_week_window}), 0) AS previous_files"
    ).where("files > previous_files")
    return top_n_per_group(
        growing, ["week"], [F.expr("previous_files - files"), "trend"], limit
    )


def top_products_by_category(trends: DataFrame, limit: int = 5) -> DataFrame:
    """Return each category's top products by video count, with sponsored and novel-use counts."""
    products = select_latest_answers(
        trends,
        TREND,
        "file_path",
        "item.category",
        "item.product_name AS product",
        "item.is_sponsored",
        "item.novel_use_case",
        each="products_identified",
    )
    counts = (
        normalize_name_columns(products, "category", "product")
        .groupBy("file_path", "category", "product")
        .agg(*named_exprs(sponsored="any(is_sponsored)", novel="any(novel_use_case)"))
        .groupBy("category", "product")
        .agg(
            *named_exprs(
                files="count(*)",
                sponsored_files="count_if(sponsored)",
                novel_files="count_if(novel)",
            )
        )
    )
    return top_n_per_group(counts, ["category"], [F.desc("files"), "product"], limit)
