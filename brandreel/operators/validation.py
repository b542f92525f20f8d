"""Validate stored payloads against their declared schemas, using one column expression per table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from brandreel.analyses import Analysis
from brandreel.functions.measures import named_exprs
from brandreel.operators.answers import union_results, parse_answers
from brandreel.operators.partitioning import repartition_narrow_scan
from brandreel.shapes import ListType, RecordType, ScalarType, PayloadType


def validate_responses(results: Mapping[Analysis, DataFrame]) -> DataFrame:
    """Count schema violations per analysis, file, dotted field path and rule.

    'missing': a required field is absent or null. 'type': a value cannot be cast to the declared
    type, or an array of objects contains a non-object. 'enum': a string is not one of the allowed
    values. Unknown keys are ignored.
    """

    def find_violations(df: DataFrame, analysis: Analysis) -> DataFrame:
        documents = df.selectExpr("analysis", "stage", "file_path", analysis.document)
        parsed = parse_answers(
            repartition_narrow_scan(documents),
            analysis.document,
            _permissive_type(analysis.shape),
        )
        violations = f"split(nullif({_record_violations_sql('payload', analysis.shape, '')}, ''), ',')"
        return parsed.where("payload IS NOT NULL").selectExpr(
            "analysis", "stage", "file_path", f"explode({violations}) AS finding"
        )

    return (
        union_results(results, find_violations)
        .selectExpr(
            "*", "split(finding, ':')[0] AS field", "split(finding, ':')[1] AS rule"
        )
        .groupBy("analysis", "stage", "file_path", "field", "rule")
        .agg(*named_exprs(violations="count(*)"))
    )


def _is_text(schema: PayloadType) -> bool:
    return isinstance(schema, ScalarType) and schema.sql_type == "string"


def _permissive_type(schema: RecordType) -> str:
    """Return a struct type whose declared fields accept any value, so casting loses no data."""
    fields = (
        f"{name}:{'string' if _is_text(field) else 'variant'}"
        for name, field in schema.fields.items()
    )
    return f"struct<{','.join(fields)}>"


def _record_violations_sql(record: str, schema: RecordType, prefix: str) -> str:
    """Build SQL for the comma-separated 'field:rule' violations of the struct `record`."""
    checks = []
    for name, field in schema.fields.items():
        value, path = f"{record}.{name}", prefix + name
        is_null = f"{value} IS NULL" + (
            "" if _is_text(field) else f" OR is_variant_null({value})"
        )
        missing_violation = f"'{path}:missing'" if field.required else "NULL"
        checks.append(
            f"if({is_null}, {missing_violation}, {_value_violations_sql(value, field, path)})"
        )
    return f"concat_ws(',', {', '.join(checks)})"


def _value_violations_sql(value: str, schema: PayloadType, path: str) -> str:
    """Build SQL for the violations of a non-null value. Evaluates to null if there are none."""
    if _is_text(schema):
        allowed = ", ".join(map(repr, schema.allowed))
        return (
            f"if({value} IN ({allowed}), NULL, '{path}:enum')"
            if allowed
            else "string(NULL)"
        )
    if isinstance(schema, ScalarType):
        cast_type, nested_check = schema.sql_type, "NULL"
    elif isinstance(schema, RecordType):
        records = f"array(try_variant_get({value}, '$', '{_permissive_type(schema)}'))"
        cast_type = "struct<>"
        nested_check = _array_violations_sql(records, schema, path)
    elif isinstance(schema, ListType) and isinstance(schema.element, RecordType):
        records = f"try_variant_get({value}, '$', 'array<{_permissive_type(schema.element)}>')"
        cast_type = "array<struct<>>"
        nested_check = _array_violations_sql(records, schema.element, path)
    else:
        cast_type = "array<struct<>>"
        nested_check = "NULL"
    return f"if(try_variant_get({value}, '$', '{cast_type}') IS NULL, '{path}:type', {nested_check})"


def _array_violations_sql(records: str, schema: RecordType, path: str) -> str:
    element = path.replace(".", "_") + "_element"
    check = f"if({element} IS NULL, '{path}:type', {_record_violations_sql(element, schema, path + '.')})"
    violations = f"transform({records}, {element} -> {check})"
    return f"nullif(array_join(array_remove({violations}, ''), ','), '')"
