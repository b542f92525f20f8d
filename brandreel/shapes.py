"""Schema definitions for model responses.

A single definition provides the JSON Schema sent to the model, the Spark type used to parse its
response, and the validation rules for stored responses.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class ScalarType:
    """A string, numeric or boolean type. A non-empty `allowed` restricts it to those values."""

    sql_type: str
    json_type: str
    allowed: tuple[str, ...] = ()
    required: bool = True

    def json_schema(self) -> dict:
        return {"type": self.json_type} | (
            {"enum": list(self.allowed)} if self.allowed else {}
        )


@dataclass(frozen=True)
class ListType:
    """An array type with a single element type."""

    element: ScalarType | RecordType
    required: bool = True

    @property
    def sql_type(self) -> str:
        return f"array<{self.element.sql_type}>"

    def json_schema(self) -> dict:
        return {"type": "array", "items": self.element.json_schema()}

    def only(self, paths: Iterable[str]) -> ListType:
        return replace(self, element=self.element.only(paths))


@dataclass(frozen=True)
class RecordType:
    """A struct type with named fields."""

    fields: Mapping[str, PayloadType]
    required: bool = True

    @property
    def sql_type(self) -> str:
        fields = ",".join(
            f"`{name}`:{dtype.sql_type}" for name, dtype in self.fields.items()
        )
        return f"struct<{fields}>"

    def json_schema(self) -> dict:
        return {
            "type": "object",
            "properties": {
                name: dtype.json_schema() for name, dtype in self.fields.items()
            },
            "required": [name for name, dtype in self.fields.items() if dtype.required],
        }

    def only(self, paths: Iterable[str]) -> RecordType:
        """Return this schema pruned to the dotted `paths`, such as `brands_detected.role`."""
        subpaths_by_field: dict[str, list[str]] = {}
        for path in paths:
            name, _, subpath = path.partition(".")
            subpaths_by_field.setdefault(name, []).append(subpath)
        selected_fields = {
            name: (
                self.fields[name]
                if "" in subpaths
                else self.fields[name].only(subpaths)
            )
            for name, subpaths in subpaths_by_field.items()
        }
        return replace(self, fields=selected_fields)


PayloadType = ScalarType | ListType | RecordType

STRING = ScalarType("string", "string")
NUMBER = ScalarType("double", "number")
INTEGER = ScalarType("bigint", "integer")
BOOLEAN = ScalarType("boolean", "boolean")
STRING_LIST = ListType(STRING)


def string_enum(*allowed: str) -> ScalarType:
    """Return a string type restricted to the `allowed` values."""
    return replace(STRING, allowed=allowed)


def optional(dtype: PayloadType) -> PayloadType:
    """Return a copy of `dtype` marked as optional, so a response may omit the field."""
    return replace(dtype, required=False)


def record(**fields: PayloadType) -> RecordType:
    """Return a record type whose fields are required unless marked `optional`."""
    return RecordType(fields)


def partial_record(**fields: PayloadType) -> RecordType:
    """Return a record type whose fields are all optional."""
    return RecordType({name: optional(dtype) for name, dtype in fields.items()})
