"""Plain Python readers for stored answers, for expected results that SQL cannot express."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq

from brandreel.analyses import Analysis

_INVALID = object()


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def unwrap_document(document: str | None) -> tuple[dict | None, str | None]:
    """Parse a JSON document and return its (payload, error)."""
    if document is None:
        return None, None
    body = _parse_json(document)
    if not isinstance(body, dict):
        return None, "unreadable"
    error = as_text(body.get("error"))
    if "value" in body or "error" in body:
        body = body.get("value")
        body = _parse_json(body) if isinstance(body, str) else body
        if body is _INVALID and error is None:
            error = "unreadable"
    match body:
        case {"structured_output": [{"raw_message": dict(payload)}, *_]}:
            return payload, error
        case dict() if "structured_output" not in body:
            return body, error
    return None, error


def read_answers(folder: str, analysis: Analysis) -> list[dict]:
    """Return every stored row with its stage, timestamp (`stamp`), payload and error."""
    rows = table(folder, analysis.table)
    for row in rows:
        row["payload"], row["error"] = unwrap_document(row[analysis.document])
        row.update(stage=row.get("stage", "video"), stamp=row[analysis.stamp])
    return rows


def read_latest_answers(folder: str, analysis: Analysis) -> list[dict]:
    def recency_key(row: dict) -> tuple:
        return (
            row["stamp"],
            row[analysis.document] is not None,
            row[analysis.document] or "",
        )

    sorted_rows = sorted(read_answers(folder, analysis), key=recency_key)
    return list({(row["stage"], row["file_path"]): row for row in sorted_rows}.values())


def elements(row: dict, field: str) -> list[dict]:
    items = (row["payload"] or {}).get(field)
    return (
        [item if isinstance(item, dict) else {} for item in items]
        if isinstance(items, list)
        else []
    )


def as_text(value) -> str | None:
    if isinstance(value, str | None):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def as_number(value) -> float | None:
    try:
        return float(value)
    except (TypeError, ValueError):
        return None


def as_flag(value) -> bool | None:
    return {"true": True, "false": False}.get(as_text(value))


def normalize_name(value) -> str:
    return (as_text(value) or "").strip(" ").lower()


def _parse_json(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return _INVALID
