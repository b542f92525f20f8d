"""Cluster channels by their content category distribution."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brandreel.functions.measures import named_exprs
from brandreel.operators.ranking import with_row_number
from brandreel.operators.skew import lookup_join
from brandreel.runtime import materialize, materialize_counted, run_concurrently


def segment_channels(
    categories: DataFrame,
    num_segments: int = 8,
    num_runs: int = 3,
    num_partitions: int = 8,
) -> DataFrame:
    """Return each channel's video count, main_category and k-means `segment` by category share.

    `categories` holds the number of `videos` per channel and category. K-means is fitted `num_runs`
    times with different seeds, and the lowest-cost model is used. Results are deterministic for a
    given input and `num_partitions`.
    """
    categories = materialize(categories)
    totals = categories.groupBy("category").agg(*named_exprs(total="sum(videos)"))
    ranks = with_row_number(totals, [F.desc("total"), "category"], "rank")
    category_count = ranks.count()
    channels, count = materialize_counted(
        lookup_join(categories, ranks, ["category"], lookup_rows=category_count)
        .groupBy("channel")
        .agg(
            *named_exprs(
                videos="sum(videos)",
                main_category="min(struct(-videos, category)).category",
                mix="sort_array(collect_list(struct(int(rank - 1) AS dimension, videos)))",
            )
        )
    )
    columns = ("channel", "videos", "main_category", "segment")
    if not count:
        return channels.withColumn("segment", F.lit(0)).select(*columns)

    # Initial centroids depend on partitioning and row order, so make both deterministic.
    ordered = channels.repartition(num_partitions, "channel").sortWithinPartitions(
        "channel"
    )
    profiles = materialize(_with_feature_vector(ordered, category_count))
    # The block solver fails when there are fewer distinct profiles than segments.
    params = {
        "k": num_segments,
        "solver": "row",
        "tol": 1e-2,
        "predictionCol": "segment",
    }
    estimators = (KMeans(seed=seed, **params) for seed in range(num_runs))
    models = run_concurrently(
        profiles.sparkSession, (partial(kmeans.fit, profiles) for kmeans in estimators)
    )
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / count, 9)
    )
    return best_model.transform(profiles).select(*columns)


def _with_feature_vector(channels: DataFrame, num_features: int) -> DataFrame:
    """Add category shares as a sparse `features` vector, which SQL can only build via JSON."""
    vector_json = F.expr(f"""to_json(named_struct('features', named_struct(
                'type', 0, 'size', {num_features}, 'indices', mix.dimension,
                'values', transform(mix.videos, part -> part / videos))))""")
    schema = StructType().add("features", VectorUDT())
    return channels.withColumn(
        "features", F.from_json(vector_json, schema)["features"]
    ).drop("mix")
