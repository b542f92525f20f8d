"""Typed access to stored model answers, used by every report."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandreel.analyses import VIDEO, Analysis
from brandreel.functions.documents import (
    allow_duplicate_json_keys,
    build_payload_generator,
    build_parsing_exprs,
)
from brandreel.functions.text import name_key
from brandreel.operators.key_filter import mark_possible_matches
from brandreel.operators.partitioning import repartition_narrow_scan

# The payload as JSON text, including undeclared keys. Cannot be selected along with payload fields.
PAYLOAD_JSON_EXPR = "to_json(payload)"


def parse_answers(df: DataFrame, document_col: str, payload_type: str) -> DataFrame:
    """Parse the JSON text in `document_col` and add the payload, error and layout columns.

    Missing or uncastable fields become null. Malformed documents never fail the query.
    """
    allow_duplicate_json_keys(df.sparkSession)
    parsed_df = df.selectExpr("*", *build_parsing_exprs(document_col))
    input_cols = (f"`{name}`" for name in df.columns)
    return parsed_df.selectExpr(
        *input_cols, build_payload_generator(document_col, payload_type)
    )


def select_answers(
    results: DataFrame, analysis: Analysis, *columns: str, each: str | None = None
) -> DataFrame:
    """Select SQL expressions over the stored columns, `payload` and `error` of every result row.

    If `each` names an array in the payload, it is exploded to one row per element, and the
    expressions can also reference `item` and `position`. Only referenced fields are cast. Rows
    produced by `parse_typed_answers` are not parsed again.
    """
    if "payload" not in results.columns:
        results = repartition_narrow_scan(results)
    return _select(results, analysis, columns, each)


def select_latest_answers(
    results: DataFrame, analysis: Analysis, *columns: str, each: str | None = None
) -> DataFrame:
    """Like `select_answers`, but only for each file's latest row, as defined by `get_latest_rows`.

    Referenced fields are extracted during the scan, and only those are shuffled. The full document
    is shuffled only for rows that may need it as a tie-breaker.
    """
    if len(analysis.shape.fields) == 1:
        # The single field is nearly the whole document, so parsing first would save nothing.
        return _select(get_latest_rows(results, analysis), analysis, columns, each)
    if "payload" in results.columns:
        df = _with_tie_breaker(results, results, analysis)
    else:
        df = _with_tie_breaker(repartition_narrow_scan(results), results, analysis)
        df = parse_answers(
            df, analysis.document, _pruned_payload_type(analysis, columns, each)
        )
    required_cols = {*file_key_columns(df), analysis.stamp, "tie_breaker", "payload"}
    required_cols.update(re.findall(r"\w+", " ".join(columns)))
    pruned_df = df.select(*(name for name in df.columns if name in required_cols))
    latest_df = deduplicate_by_file(pruned_df, "max", analysis.stamp, "tie_breaker")
    return _select(latest_df, analysis, columns, each)


def select_answers_sql(
    source_query: str, analysis: Analysis, *columns: str, each: str | None = None
) -> str:
    """Build the SQL equivalent of `select_answers` over `source_query`."""
    parsing_exprs = ", ".join(build_parsing_exprs(analysis.document))
    generator = build_payload_generator(
        analysis.document, _pruned_payload_type(analysis, columns, each)
    )
    explode_clause = (
        f"LATERAL VIEW posexplode(payload.{each}) AS position, item" if each else ""
    )
    return f"""SELECT {", ".join(columns)}
               FROM (SELECT *, {parsing_exprs} FROM ({source_query}))
               LATERAL VIEW {generator} AS payload, error, layout {explode_clause}"""


def get_latest_rows(results: DataFrame, analysis: Analysis) -> DataFrame:
    """Return each file's latest row by timestamp, breaking ties by document, then other columns.

    Uses an aggregate rather than a window so that duplicates are combined before the shuffle and
    the output stays partitioned by file for downstream joins and aggregations.
    """
    return deduplicate_by_file(results, "max", analysis.stamp, analysis.document)


def get_best_rows(results: DataFrame, analysis: Analysis) -> DataFrame:
    """Return each file's latest row with a payload and no error, falling back to its latest row."""
    usable_expr = "payload IS NOT NULL AND error IS NULL AS usable"
    df = select_answers(results, analysis, *analysis.columns, usable_expr)
    return deduplicate_by_file(
        df, "max", "usable", analysis.stamp, analysis.document
    ).drop("usable")


def deduplicate_by_file(df: DataFrame, agg_func: str, *order_by: str) -> DataFrame:
    """Keep each file's 'min' or 'max' row, ordered by `order_by` and then all other columns."""
    keys = file_key_columns(df)
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    agg_expr = F.expr(f"{agg_func}(struct({', '.join(sort_cols)})) AS chosen")
    return df.groupBy(*keys).agg(agg_expr).select(*keys, "chosen.*")


def parse_typed_answers(results: DataFrame, analysis: Analysis) -> DataFrame:
    """Return the stored columns plus the full typed payload, error, payload key count and layout."""
    parsed_df = parse_answers(
        repartition_narrow_scan(results), analysis.document, "variant"
    )
    keys_expr = "map_keys(try_variant_get(payload, '$', 'map<string,struct<>>'))"
    return parsed_df.selectExpr(
        *results.columns,
        f"try_variant_get(payload, '$', '{analysis.shape.sql_type}') AS payload",
        "error",
        f"array_size({keys_expr}) AS field_count",
        "if(field_count IS NULL, 'none', layout) AS layout",
    )


def file_key_columns(df: DataFrame) -> list[str]:
    """Return the key columns that identify a file: file_path, plus stage if present."""
    return [name for name in ("stage", "file_path") if name in df.columns]


def join_by_file(first: DataFrame, *others: DataFrame, how: str = "inner") -> DataFrame:
    """Join DataFrames that have one row per file_path, such as `select_latest_answers` output.

    The inputs are co-partitioned, so a sort-merge join needs no shuffle. Without the hint, Spark
    might broadcast one side, underestimating its size because JSON compresses so well.
    """
    return reduce(
        lambda left, right: left.join(right.hint("merge"), "file_path", how),
        others,
        first,
    )


def filter_by_stage(df: DataFrame, stage: str) -> DataFrame:
    """Filter to one stage and drop the stage column, leaving file_path as the file key."""
    return df.where(f"stage = '{stage}'").drop("stage")


def with_common_columns(results: DataFrame, analysis: Analysis) -> DataFrame:
    """Add the analysis, stage and stamped_at columns so that all result tables share them."""
    stage_exprs = [] if "stage" in results.columns else [f"'{VIDEO}' AS stage"]
    return results.selectExpr(
        "*",
        f"'{analysis.name}' AS analysis",
        *stage_exprs,
        f"{analysis.stamp} AS stamped_at",
    )


def union_results(
    results: Mapping[Analysis, DataFrame],
    transform: Callable[[DataFrame, Analysis], DataFrame],
) -> DataFrame:
    """Apply `with_common_columns` and then `transform` to each result table, and union them."""
    dfs = (
        transform(with_common_columns(df, analysis), analysis)
        for analysis, df in results.items()
    )
    return reduce(DataFrame.unionByName, dfs)


def normalize_name_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Lowercase and trim the given free-text columns, dropping rows where any is null or blank."""
    non_blank_df = df.where(" AND ".join(f"trim({name}) != ''" for name in columns))
    return non_blank_df.withColumns({name: name_key(name) for name in columns})


def _select(
    df: DataFrame, analysis: Analysis, columns: tuple[str, ...], each: str | None
) -> DataFrame:
    array_expr = f"payload.{each}"
    if "payload" not in df.columns:
        df = parse_answers(
            df, analysis.document, _pruned_payload_type(analysis, columns, each)
        )
    elif fields := _find_referenced_fields(columns, "item"):
        # Zip only the referenced fields; exploding the whole stored array would read all of them.
        array_expr = (
            f"arrays_zip({', '.join(f'{array_expr}.{field}' for field in fields)})"
        )
    if each:
        df = df.selectExpr("*", f"posexplode({array_expr}) AS (position, item)")
    return df.selectExpr(*columns)


def _with_tie_breaker(
    df: DataFrame, results: DataFrame, analysis: Analysis
) -> DataFrame:
    """Add the document as `tie_breaker` for rows whose file and timestamp repeat in `results`.

    Ties are detected from the keys alone and recorded in a fixed-size bitmap filter. A false
    positive only makes a row include its document unnecessarily and does not affect the result.
    """
    tie_key = F.xxhash64(*file_key_columns(df), analysis.stamp).alias("tie_key")
    duplicate_keys = results.groupBy(tie_key).count().where("count > 1")
    marked_df = mark_possible_matches(
        df.select("*", tie_key), duplicate_keys, ["tie_key"], "may_tie"
    )
    document_expr = f"if(may_tie, {analysis.document}, NULL)"
    return marked_df.selectExpr(*df.columns, f"{document_expr} AS tie_breaker")


def _pruned_payload_type(
    analysis: Analysis, columns: Sequence[str], each: str | None
) -> str:
    if any(PAYLOAD_JSON_EXPR in column for column in columns):
        return "variant"
    paths = _find_referenced_fields(columns, "payload")
    if each:
        paths += [
            f"{each}.{field}" for field in _find_referenced_fields(columns, "item")
        ] or [each]
    return analysis.shape.only(paths).sql_type


def _find_referenced_fields(columns: Sequence[str], parent: str) -> list[str]:
    return list(dict.fromkeys(re.findall(rf"\b{parent}\.([\w.]+)", " ".join(columns))))
