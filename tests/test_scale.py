"""Scalability tests: balanced partitions, column pruning and bounded broadcasts."""

import re
import statistics
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from brandreel.cli import get_named_queries
from brandreel.operators import key_filter, ranking, skew
from brandreel.operators.graphs import connected_components
from brandreel.operators.partitioning import repartition_narrow_scan
from brandreel.runtime import IterationTableStore, get_shared_dir
from tests.builders import make_df
from tests.comparison import collect_sorted_rows

QUERIES = get_named_queries()


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain_query(name: str) -> str:
        result_df = QUERIES[name](spark, sample_dir)
        result_df.collect()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE and automatic broadcast joins, which would hide skew in the tiny test inputs."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def largest_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def max_shuffled_rows(df, column: str) -> int:
    """Execute `df` and return the most rows written by any shuffle that includes `column`."""
    df.collect()
    max_rows = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            max_rows = max(
                max_rows, node.metrics().apply("shuffleRecordsWritten").value()
            )
    return max_rows


def make_skewed_df(spark):
    return spark.range(4000, numPartitions=4).selectExpr(
        "id", "if(id % 10 > 0, -1, id) AS key"
    )


def test_lookup_join_distributes_hot_key(spark, fixed_partitions, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    df = make_skewed_df(spark)
    lookup_df = spark.range(-1, 2000).selectExpr("id AS key", "-id AS value")
    for how in ("inner", "left", "left_anti", "left_semi"):
        assert collect_sorted_rows(
            skew.lookup_join(df, lookup_df, ["key"], how)
        ) == collect_sorted_rows(df.join(lookup_df, "key", how))
    assert largest_partition_share(skew.lookup_join(df, lookup_df, ["key"])) < 0.4


@pytest.mark.parametrize("how", ["inner", "left", "left_anti", "left_semi"])
def test_lookup_join_distributes_hot_key_when_matches_exceed_broadcast_limit(
    spark, fixed_partitions, monkeypatch, how
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 50)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1000)
    key_expr = "int(CASE id % 10 WHEN 0 THEN id WHEN 1 THEN NULL ELSE -1 END) AS key"
    df = spark.range(4000, numPartitions=4).selectExpr(
        "id", "string(id % 3) AS part", key_expr
    )
    lookup_df = spark.range(-1, 2000).selectExpr(
        "explode(array('0', '1', '1')) AS part", "id AS key", "repeat('x', 400) AS wide"
    )
    join_keys = ["part", "key"]
    joined_df = skew.lookup_join(df, lookup_df, join_keys, how)
    hot_key_count = 3200
    null_key_count = 400 * (how in ("left", "left_anti"))
    assert max_shuffled_rows(joined_df, "id") == hot_key_count + null_key_count
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, join_keys, how)
    )
    assert largest_partition_share(joined_df) < 0.4


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_semi_and_anti_joins_with_large_lookup_shuffle_few_unmatched_rows(
    spark, fixed_partitions, monkeypatch, how
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 10)
    df = spark.range(10_000, numPartitions=4).selectExpr(
        "string(id) AS document", "id AS key"
    )
    lookup_df = spark.range(0, 10_000, 20).toDF("key")
    filtered_df = skew.lookup_join(df, lookup_df, ["key"], how, lookup_rows=500)
    assert 500 <= max_shuffled_rows(filtered_df, "document") < 550
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_saturated_key_filter_does_not_change_join_result(
    spark, as_if_huge, monkeypatch, how, key_type
):
    monkeypatch.setattr(key_filter, "FILTER_WORDS", 3)
    key_expr = (
        f"{key_type}(CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN 7 ELSE id END) AS key"
    )
    df = spark.range(600, numPartitions=3).selectExpr(
        "id", "string(id % 2) AS part", key_expr
    )
    lookup_df = spark.range(0, 600, 7).selectExpr("'1' AS part", "nullif(id, 0) AS key")
    join_keys = ["part", "key"]
    filtered_df = skew.lookup_join(
        df, lookup_df, join_keys, how, lookup_rows=lookup_df.count()
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        df.join(lookup_df, join_keys, how)
    )


@pytest.mark.parametrize("hot_side", [0, 1, 2])
def test_left_join_all_distributes_hot_key_in_any_input(
    spark, fixed_partitions, monkeypatch, hot_side
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    input_dfs = [
        spark.range(-1, 30 * side).selectExpr("id AS key", f"id AS v{side}")
        for side in (2, 1)
    ]
    input_dfs.insert(hot_side, make_skewed_df(spark))
    joined_df = skew.left_join_all(input_dfs, "key")
    baseline_df = (
        input_dfs[0].join(input_dfs[1], "key", "left").join(input_dfs[2], "key", "left")
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(baseline_df)
    assert (
        largest_partition_share(joined_df) < 0.5 < largest_partition_share(baseline_df)
    )


def test_row_numbering_distributes_duplicates_across_partitions(
    spark, fixed_partitions, monkeypatch
):
    monkeypatch.setattr(ranking, "FEW_ROWS", 500)
    monkeypatch.setattr(ranking, "ROWS_PER_RANGE", 500)
    numbered_df = ranking.with_row_number(
        make_skewed_df(spark).select("key"), ["key"], "place"
    )
    expected_keys = [-1] * 3600 + list(range(0, 4000, 10))
    assert collect_sorted_rows(numbered_df, "place", "key") == list(
        enumerate(expected_keys, 1)
    )
    assert largest_partition_share(numbered_df) < 0.3


def test_median_of_groups_spanning_range_partitions(spark, as_if_huge):
    groups = {"odd": [5, 1, 1, 9, 7, 7, 8], "even": [4, 2, 10, 3, 3, 8], "single": [6]}
    rows = [(key, value) for key, group in groups.items() for value in [*group, None]]
    medians_df = ranking.median_per_group(
        make_df(spark, "key string, value double", rows), "key", "value"
    )
    assert dict(collect_sorted_rows(medians_df)) == {
        key: statistics.median(group) for key, group in groups.items()
    }


def test_connected_components_of_permuted_chain_and_star(spark):
    chain_edges = [(node * 37 % 101, (node + 1) * 37 % 101) for node in range(100)]
    star_edges = [(999, leaf) for leaf in range(200, 260)]
    components_df = connected_components(
        make_df(spark, "a bigint, b bigint", chain_edges + star_edges + [(500, 500)])
    )
    expected = dict.fromkeys(range(101), 0) | dict.fromkeys(
        [*range(200, 260), 999], 200
    )
    assert dict(collect_sorted_rows(components_df)) == expected


def test_iteration_store_keeps_only_latest_table(spark):
    table_store = IterationTableStore()
    first_df = table_store.store(spark.range(3))
    first_files = [Path(urlparse(uri).path) for uri in first_df.inputFiles()]
    assert collect_sorted_rows(table_store.store(first_df.where("id > 1"))) == [(2,)]
    assert first_files and not any(path.exists() for path in first_files)


def test_scan_is_repartitioned_only_when_it_has_too_few_files(spark, tmp_path):
    documents_df = spark.range(60_000).selectExpr("sha2(string(id), 256) AS document")
    for num_files in (1, 4):
        documents_df.repartition(num_files).write.parquet(
            str(tmp_path / str(num_files))
        )
    single_file_df, multi_file_df = (
        spark.read.parquet(str(tmp_path / name)) for name in "14"
    )
    assert (
        largest_partition_share(repartition_narrow_scan(single_file_df))
        < 0.3
        < largest_partition_share(single_file_df)
    )
    assert repartition_narrow_scan(multi_file_df) is multi_file_df


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize(
    "name", ["pending_files", "stale_results", "approx_latency_quantiles"]
)
def test_monitoring_queries_prune_document_columns(plan_of, name):
    read_schemas = re.findall(r"ReadSchema: (.*)", plan_of(name))
    assert read_schemas and not any(
        "_json" in schema or "transcription_result" in schema for schema in read_schemas
    )


def test_latest_row_selection_does_not_shuffle_document_columns(plan_of):
    aggregates = re.findall(r"partial_max\(struct\(.*", plan_of("brand_risk_exposure"))
    assert aggregates and not any("_json" in aggregate for aggregate in aggregates)


@pytest.mark.parametrize(
    "name", ["rising_trends", "top_products_by_category", "campaign_shortlist"]
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "top_brands",
        "brand_share_of_voice",
        "harm_category_levels",
        "approx_frequent_drivers",
    ],
)
def test_reports_parse_each_document_once_in_jvm(plan_of, name):
    plan = plan_of(name)
    executed_ids = re.findall(r"\((\d+)\)", plan.split("== Initial Plan ==")[0])
    nodes = [
        node
        for node in plan.split("\n\n")
        if node.strip()[1:].split(")")[0] in executed_ids
    ]
    assert sum(node.count("parseJson") for node in nodes) == len(
        ["document", "value text"]
    )
    assert "Python" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize("how", ["left", "left_anti", "left_semi", "inner"])
def test_null_join_keys_do_not_cause_partition_skew(spark, fixed_partitions, how):
    df = spark.range(0, 90_000, 1, 4).selectExpr(
        "id", "if(id % 3 = 0, id, NULL) AS key"
    )
    lookup_df = spark.range(0, 90_000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = skew.lookup_join(df, lookup_df, ["key"], how)
    baseline_df = df.join(lookup_df, "key", how)
    checksum_exprs = ("count(*)", "sum(hash(*))")
    assert collect_sorted_rows(joined_df, *checksum_exprs) == collect_sorted_rows(
        baseline_df, *checksum_exprs
    )
    partition_counts_df = (
        joined_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert partition_counts_df.where("count > 30000").isEmpty()
