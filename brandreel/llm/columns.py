"""Column helpers and an Arrow UDF wrapper that processes texts in size-bounded slices."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Intermediate arrays take tens of bytes per byte of text; at this size they fit in the CPU cache.
SLICE_BYTES = 1 << 20


def sanitize_text(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8 with null replaced by an empty string, as operators expect."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` as a top-level column, evaluating the struct only once."""
    temp_name = temp_column_name()
    struct_df = df.withColumn(temp_name, struct_col)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most `max_bytes`. An oversized text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + max_bytes, "right")),
        )
        yield slice(start, stop)
        start = stop


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    text: Column | str = "text",
) -> Column:
    """Apply vectorized `func` to slices of whole texts, giving one `return_type` value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = [
                func(texts[text_slice]).cast(return_type)
                for text_slice in iter_text_slices(texts)
            ]
            yield pa.chunked_array(chunks, return_type).combine_chunks()

    # Mark the UDF nondeterministic, or Spark would evaluate it again for a filter on its result.
    udf = F.arrow_udf(
        process_batches, from_arrow_type(return_type)
    ).asNondeterministic()
    return udf(sanitize_text(text))
