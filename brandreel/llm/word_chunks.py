"""Storage of a corpus as dictionary-encoded chunks of words, for multi-pass jobs.

Texts are tokenized only once. Each chunk has its own vocabulary, so a word is looked up once per
chunk that contains it, and even the most frequent word does not become a hot join key.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from brandreel.llm.columns import iter_text_slices, sanitize_text
from brandreel.llm.words import TokenizedTexts, to_list_array, lengths_to_offsets
from brandreel.sources.filesystem import escape_glob

# A chunk is flushed after the slice of texts that brings it to at least this many tokens.
CHUNK_TOKENS = 2_000_000

# Arrays are packed because Spark decodes lists element by element on every pass, whereas a large
# string or binary value is simply copied.
_CHUNK_SCHEMA = "words string, counts binary, tokens bigint, ids binary, lengths binary"
# Keep row groups small: each row is several megabytes, and a reader buffers a whole row group.
_SINGLE_ROW_GROUP_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(1 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


class Chunk(NamedTuple):
    """Dictionary-encoded texts: token i is words[ids[i]], and text t has lengths[t] tokens."""

    words: pa.Array
    ids: np.ndarray
    lengths: np.ndarray

    def neighbours(
        self, vocab_values: np.ndarray, boundary_value: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return `vocab_values` of the previous and next tokens; `boundary_value` at text edges."""
        values = vocab_values[self.ids]
        before = np.roll(values, 1)
        after = np.roll(values, -1)
        offsets = lengths_to_offsets(self.lengths)
        before[offsets[:-1][self.lengths > 0]] = boundary_value
        after[offsets[1:][self.lengths > 0] - 1] = boundary_value
        return before, after


def write_chunks(docs: DataFrame, label: Column, path: str) -> DataFrame:
    """Write the lowercased tokens of `docs` to a new Parquet table at `path` and read it back.

    Each row has a `chunk` id, its space-separated distinct `words`, their `counts`, the number of
    `tokens` (including one end marker per text), and the word `ids`, `lengths` and `labels` of its
    texts. Use `unpack_words` and `unpack_numbers` to decode the packed columns.
    """
    rows = docs.select(label.alias("label"), sanitize_text().alias("text"))
    chunk_tokens = CHUNK_TOKENS

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, token_count = [], 0
        for batch in batches:
            for sub_batch in (
                batch[text_slice] for text_slice in iter_text_slices(batch["text"])
            ):
                tokenized = TokenizedTexts(pc.ascii_lower(sub_batch["text"]))
                # Copy the labels, since a zero-copy slice would keep the whole batch in memory.
                labels = sub_batch["label"].take(np.arange(len(sub_batch)))
                parts.append(
                    (
                        Chunk(tokenized.vocabulary, tokenized.ids, tokenized.counts),
                        labels,
                    )
                )
                token_count += len(tokenized.ids) + len(sub_batch)
                if token_count >= chunk_tokens:
                    yield _merge_into_chunk(*zip(*parts))
                    parts, token_count = [], 0
        if parts:
            yield _merge_into_chunk(*zip(*parts))

    schema = StructType.fromDDL(_CHUNK_SCHEMA).add(
        "labels", ArrayType(rows.schema["label"].dataType)
    )
    chunks = rows.mapInArrow(build_chunks, schema).withColumn(
        "chunk", F.monotonically_increasing_id()
    )
    chunks.write.options(**_SINGLE_ROW_GROUP_OPTIONS).parquet(path)
    return docs.sparkSession.read.schema(chunks.schema).parquet(escape_glob(path))


def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    """Yield a `Chunk` per row of `batches`, which must have words, ids and lengths columns."""
    for batch in batches:
        for words, ids, lengths in zip(*(batch[name] for name in Chunk._fields)):
            yield Chunk(
                unpack_words(words), unpack_numbers(ids), unpack_numbers(lengths)
            )


def unpack_words(packed: pa.StringScalar) -> pa.Array:
    words = pc.split_pattern(packed, " ").values
    return words if packed.as_buffer().size else words[:0]


def unpack_numbers(packed: pa.BinaryScalar) -> np.ndarray:
    with pa.CompressedInputStream(
        pa.BufferReader(packed.as_buffer()), "zstd"
    ) as stream:
        byte_planes = np.frombuffer(stream.read(), np.uint8).reshape(4, -1)
    return np.stack(byte_planes, axis=1).view("<i4").ravel()


def _pack_numbers(numbers: np.ndarray) -> list[bytes]:
    """Byte-shuffle and compress `numbers`. The mostly zero high bytes compress well together."""
    byte_planes = numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T
    return [pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)]


def _merge_into_chunk(
    parts: tuple[Chunk, ...], labels: tuple[pa.Array, ...]
) -> pa.RecordBatch:
    merged = pa.concat_arrays([part.words for part in parts]).dictionary_encode()
    id_map = merged.indices.to_numpy()
    offsets = lengths_to_offsets([len(part.words) for part in parts])
    ids = np.concatenate(
        [id_map[offset:][part.ids] for offset, part in zip(offsets, parts)]
    )
    lengths = np.concatenate([part.lengths for part in parts])
    words = merged.dictionary
    return pa.record_batch(
        {
            "words": pc.binary_join(
                to_list_array(words.cast(pa.string()), [len(words)]), " "
            ),
            "counts": _pack_numbers(np.bincount(ids)),
            "tokens": [len(ids) + len(lengths)],
            "ids": _pack_numbers(ids),
            "lengths": _pack_numbers(lengths),
            "labels": to_list_array(pa.concat_arrays(labels), [len(lengths)]),
        }
    )
