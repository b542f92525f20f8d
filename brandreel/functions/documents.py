"""SQL expressions that parse a stored model response into its payload and error.

Model services wrap the same payload in several layouts:

    bare        {...}
    details     {"structured_output": [{"raw_message": {...}}]}
    value       {"value": {...}, "error": null}
    value_text  {"value": "<the payload as JSON text>", "error": null}
    nested      the details layout inside `value`, as an object or as text

Text that is not exactly one complete JSON object gets the error 'unreadable'. The expressions are
SQL strings so that DataFrames and the published SQL views share one definition.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

UNREADABLE_ERROR = "unreadable"

_DETAILS_PATH = ".structured_output[0].raw_message"

# Possible payload locations, as (variant column, JSON path, layout name).
_PAYLOAD_LOCATIONS = {
    "bare": ("_outer", "$[0]", "bare"),
    "bare_details": ("_outer", f"$[0]{_DETAILS_PATH}", "details"),
    "value": ("_outer", "$[0].value", "value"),
    "value_details": ("_outer", f"$[0].value{_DETAILS_PATH}", "nested"),
    "text": ("_inner", "$[0]", "value_text"),
    "text_details": ("_inner", f"$[0]{_DETAILS_PATH}", "nested"),
}


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Accept model responses with duplicate JSON keys, keeping the last value.

    Spark only exposes this as a session config, so callers of `build_parsing_exprs` must enable it.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def build_parsing_exprs(json_col: str) -> list[str]:
    """Build select expressions that parse `json_col` once and locate its payload."""
    return [
        f"{_parse_json_sql(json_col)} AS _outer",
        rf"{_is_fully_parsed_sql('_outer', json_col)} AND {json_col} RLIKE r'^\s*\{{' AS _readable",
        f"{_is_object_sql('_outer', '$[0].value')} AS _value_is_object",
        """CASE WHEN _readable AND NOT _value_is_object
                 AND schema_of_variant(try_variant_get(_outer, '$[0].value')) = 'STRING'
                THEN try_variant_get(_outer, '$[0].value', 'string') END AS _value_text""",
        f"{_parse_json_sql('_value_text')} AS _inner",
        f"{_is_fully_parsed_sql('_inner', '_value_text')} AS _inner_is_whole",
        f"""CASE WHEN NOT _readable THEN NULL
                 WHEN _value_is_object THEN {_locate_payload_sql("value")}
                 WHEN _inner_is_whole THEN {_locate_payload_sql("text")}
                 WHEN {_has_path_sql("_outer", "$[0].value")} OR {_has_path_sql("_outer", "$[0].error")} THEN NULL
                 ELSE {_locate_payload_sql("bare")} END AS _place""",
    ]


def build_payload_generator(json_col: str, payload_type: str) -> str:
    """Build a generator that derives payload, error and layout from `build_parsing_exprs` columns.

    `payload_type` is a struct type or 'variant'. The layout is only meaningful if the payload is
    not null. The generator yields exactly one row and blocks predicate pushdown: with a plain
    projection, a pushed-down filter would re-parse the JSON for each field.
    """
    payload_cases = " ".join(
        f"WHEN '{location}' THEN {_get_object_sql(variant_col, path, payload_type)}"
        for location, (variant_col, path, _) in _PAYLOAD_LOCATIONS.items()
    )
    layout_cases = " ".join(
        f"WHEN '{location}' THEN '{layout}'"
        for location, (_, _, layout) in _PAYLOAD_LOCATIONS.items()
    )
    return f"""inline(array(named_struct(
        'payload', CASE _place {payload_cases} END,
        'error', CASE WHEN {json_col} IS NULL THEN NULL
                      WHEN NOT _readable THEN '{UNREADABLE_ERROR}'
                      ELSE coalesce(
                          try_variant_get(_outer, '$[0].error', 'string'),
                          if(_value_text IS NULL OR _inner_is_whole, NULL, '{UNREADABLE_ERROR}'))
                 END,
        'layout', CASE _place {layout_cases} END)))"""


def _parse_json_sql(json_col: str) -> str:
    # Spark stops parsing after the first JSON value. Wrap the text in an array with its own hash as
    # a sentinel, so trailing content either causes a syntax error or displaces the hash.
    return f"try_parse_json(concat('[', {json_col}, ',', xxhash64({json_col}), ']'))"


def _is_fully_parsed_sql(variant_col: str, json_col: str) -> str:
    return (
        f"(try_variant_get({variant_col}, '$[1]', 'bigint') <=> xxhash64({json_col}))"
    )


def _is_object_sql(variant_col: str, path: str) -> str:
    return f"(try_variant_get({variant_col}, '{path}', 'struct<>') IS NOT NULL)"


def _get_object_sql(variant_col: str, path: str, sql_type: str) -> str:
    value = f"try_variant_get({variant_col}, '{path}', '{sql_type}')"
    return (
        f"if({_is_object_sql(variant_col, path)}, {value}, NULL)"
        if sql_type == "variant"
        else value
    )


def _has_path_sql(variant_col: str, path: str) -> str:
    return f"(try_variant_get({variant_col}, '{path}') IS NOT NULL)"


def _locate_payload_sql(base_location: str) -> str:
    variant_col, path, _ = _PAYLOAD_LOCATIONS[base_location]
    details_path = f"{path}.structured_output"
    # Fast path: the cast handles the common case without copying the value as `_has_path_sql` does.
    is_array = f"try_variant_get({variant_col}, '{details_path}', 'array<array<int>>') IS NOT NULL"
    return f"if({is_array} OR {_has_path_sql(variant_col, details_path)}, '{base_location}_details', '{base_location}')"
