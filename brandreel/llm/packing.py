"""Pack tokenized documents into training sequences of multiple context lengths.

Each document is assigned to the shortest context-length tier that fits it. Tiers are bin-packed
with best fit, longest first, and gaps are filled with documents from shorter tiers. Each tier's
sequences are then grouped into training steps of equal size and nearly equal attention cost (based
on Yao et al., "Hierarchical balance packing", 2025).

A few thousand documents are enough to fill nearly every gap, so each task packs and balances its
own partition, one bounded pool at a time. Texts are tokenized once, and no shuffle is needed.
"""

from __future__ import annotations

import itertools
from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from brandreel.llm.columns import iter_text_slices, sanitize_text
from brandreel.llm.tokenization import CorpusTokenizer

_INTEGER_COLUMNS = (
    "doc_id start length doc_tokens sequence_id offset tier step_id".split()
)
_SEGMENTS_SCHEMA = pa.schema(
    dict.fromkeys(_INTEGER_COLUMNS, pa.int64()) | {"ids": pa.binary()}
)
_ID_RANGE_PER_TASK = 1 << 33
_TOKENIZE_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    `tiers` lists the context lengths in ascending order. Each training step holds `step_tokens`
    tokens in sequences of a single tier. Gaps up to a `max_padding` fraction of the sequence are
    padded; larger gaps are filled by splitting another document. About `pool_tokens` tokens are
    packed at a time, which bounds task memory.
    """

    tiers: tuple[int, ...] = (64, 256, 1024)
    step_tokens: int = 32 * 1024
    max_padding: float = 0.003
    pool_tokens: int = 4_000_000

    def __post_init__(self) -> None:
        if (
            not self.tiers
            or self.tiers[0] < 1
            or list(self.tiers) != sorted(set(self.tiers))
        ):
            raise ValueError("Tiers must be positive and ascending.")
        if self.step_tokens < self.tiers[-1] or not 0 <= self.max_padding < 1:
            raise ValueError(
                "A step must hold the longest tier, and padding be a share below 1."
            )


class _Segment(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[_Segment, _Segment]:
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


_Sequence = list[_Segment]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document segment.

    Each text is encoded with the given `tokenizers` file and terminated with `end_id`. Every token
    belongs to exactly one segment. A segment holds `length` of the `doc_tokens` tokens of `doc_id`,
    beginning at `start`, as little-endian 32-bit `ids`. It is placed at `offset` in `sequence_id`,
    which is padded to `tier` tokens and belongs to `step_id`. Sequence and step IDs are unique but
    not consecutive. Each task may end with one partial step per tier and one partial sequence.

    Null and empty texts produce only `end_id`, and documents longer than the longest tier are
    split. Duplicate rows and rows with a null ID are all packed. Other columns are dropped. Packing
    depends on row order, so use a stored table if reruns and task retries must be deterministic.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() * _ID_RANGE_PER_TASK
        sequence_ids = itertools.count(first_id)
        documents = _tokenize_documents(
            batches, CorpusTokenizer(tokenizer_json.value), end_id
        )
        for step_id, (tier, step) in enumerate(
            _pack_steps(documents, config), first_id
        ):
            yield _step_to_record_batch(zip(step, sequence_ids), tier, step_id)

    texts_df = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts_df.mapInArrow(pack_partition, from_arrow_schema(_SEGMENTS_SCHEMA))


def assemble_sequences(segments_df: DataFrame, pad_id: int) -> DataFrame:
    """Group `pack_documents` output into sequences with tier-padded `ids` and `piece_lengths`."""
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    ids = F.reduce("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_ids = F.rpad(
        ids, 4 * F.col("tier").cast("int"), F.lit(pad_id.to_bytes(4, "little"))
    )
    sequences_df = segments_df.groupBy("sequence_id", "step_id", "tier").agg(
        sorted_segments
    )
    padded_df = sequences_df.withColumns(
        {"ids": padded_ids, "piece_lengths": F.col("pieces.length")}
    )
    return padded_df.drop("pieces")


def _tokenize_documents(
    batches: Iterator[pa.RecordBatch], tokenizer: CorpusTokenizer, end_id: int
) -> Iterator[_Segment]:
    end_token = np.array([end_id], np.uint32)
    for doc_ids, texts in (batch.columns for batch in batches):
        for chunk in iter_text_slices(texts, _TOKENIZE_BATCH_BYTES):
            for doc_id, ids in zip(
                doc_ids[chunk].to_pylist(), tokenizer.encode(texts[chunk])
            ):
                yield _Segment(
                    doc_id,
                    len(ids) + 1,
                    0,
                    np.concatenate([ids, end_token], dtype="<u4"),
                )


def _iter_document_pools(
    documents: Iterator[_Segment], pool_tokens: int
) -> Iterator[tuple[list[_Segment], bool]]:
    """Yield `(pool, is_last)` pairs, where each pool holds about `pool_tokens` tokens."""
    pool, token_count = [], 0
    for document in documents:
        if token_count >= pool_tokens:
            yield pool, False
            pool, token_count = [], 0
        pool.append(document)
        token_count += len(document.ids)
    yield pool, True


def _pack_steps(
    documents: Iterator[_Segment], config: PackingConfig
) -> Iterator[tuple[int, list[_Sequence]]]:
    """Yield `(tier, sequences)` for each training step. Leftovers carry over to the next pool."""
    unpacked: list[_Segment] = []
    pending_by_tier: dict[int, list[_Sequence]] = {tier: [] for tier in config.tiers}
    tier_bounds_desc = list(zip(config.tiers, (0, *config.tiers)))[::-1]
    for pool, is_last in _iter_document_pools(documents, config.pool_tokens):
        unpacked += pool
        for tier, shorter_tier in tier_bounds_desc:
            sequences, unpacked = _pack_tier(
                unpacked, tier, shorter_tier, config.max_padding
            )
            pending_by_tier[tier] += sequences
        if is_last and unpacked:
            pending_by_tier[config.tiers[0]].append(unpacked)
        for tier, sequences in pending_by_tier.items():
            batch_size = config.step_tokens // tier
            num_ready = len(sequences) - len(sequences) % batch_size
            yield from (
                (tier, step)
                for step in _balance_steps(sequences[:num_ready], batch_size)
            )
            del sequences[:num_ready]
            if is_last and sequences:
                yield tier, sequences


def _pack_tier(
    segments: list[_Segment], tier: int, shorter_tier: int, max_padding: float
) -> tuple[list[_Sequence], list[_Segment]]:
    """Pack one tier, returning its full sequences and the segments left for shorter tiers.

    Uses best-fit decreasing. Only segments too long for the shorter tier start a new sequence; the
    others are placed in gaps where they fit without splitting.
    """
    sequences: list[_Sequence] = []
    gaps: list[tuple[int, int]] = []
    remaining = []
    for segment in sorted(
        _split_to_length(segments, tier), key=lambda seg: -len(seg.ids)
    ):
        length = len(segment.ids)
        best_fit = bisect_left(gaps, (length, 0))
        if best_fit < len(gaps):
            gap, index = gaps.pop(best_fit)
        elif length > shorter_tier:
            gap, index = tier, len(sequences)
            sequences.append([])
        else:
            remaining.append(segment)
            continue
        sequences[index].append(segment)
        if gap > length:
            insort(gaps, (gap - length, index))
    oversized_gaps = [
        (gap, sequences[index]) for gap, index in gaps if gap > tier * max_padding
    ]
    remaining = _fill_gaps(deque(oversized_gaps), remaining)
    return [sequence for sequence in sequences if sequence], remaining


def _split_to_length(segments: list[_Segment], max_length: int) -> Iterator[_Segment]:
    for segment in segments:
        while len(segment.ids) > max_length:
            head, segment = segment.cut(max_length)
            yield head
        yield segment


def _fill_gaps(
    gaps: deque[tuple[int, _Sequence]], fillers: list[_Segment]
) -> list[_Segment]:
    """Fill `gaps` (sorted ascending) exactly by splitting `fillers`, and return unused fillers.

    If the fillers run out, the emptiest sequence is cleared and its segments become fillers.
    """
    while gaps:
        if not fillers:
            _, emptiest = gaps.pop()
            fillers += emptiest
            emptiest.clear()
            continue
        (gap, sequence), filler = gaps.popleft(), fillers.pop()
        if len(filler.ids) > gap:
            filler, remainder = filler.cut(gap)
            fillers.append(remainder)
        sequence.append(filler)
        if gap > len(filler.ids):
            gaps.appendleft((gap - len(filler.ids), sequence))
    return fillers


def _balance_steps(
    sequences: list[_Sequence], batch_size: int
) -> list[list[_Sequence]]:
    """Group sequences into steps of `batch_size`, greedily balancing attention cost.

    Each round gives every step one sequence, pairing the least-loaded step with the most expensive
    remaining sequence. Attention does not cross segment boundaries, so a sequence's cost is the sum
    of its squared segment lengths.
    """
    costs = np.array(
        [sum(len(segment.ids) ** 2 for segment in seq) for seq in sequences], np.int64
    )
    steps: list[list[_Sequence]] = [[] for _ in range(len(sequences) // batch_size)]
    loads = np.zeros(len(steps), np.int64)
    for sequence_indices in np.argsort(-costs, kind="stable").reshape(
        batch_size, len(steps)
    ):
        step_indices = np.argsort(loads, kind="stable")
        loads[step_indices] += costs[sequence_indices]
        for step_index, sequence_index in zip(step_indices, sequence_indices):
            steps[step_index].append(sequences[sequence_index])
    return steps


def _step_to_record_batch(
    sequences_with_ids: Iterable[tuple[_Sequence, int]], tier: int, step_id: int
) -> pa.RecordBatch:
    rows = []
    for sequence, sequence_id in sequences_with_ids:
        offset = 0
        for doc_id, doc_tokens, start, ids in sequence:
            placement = (sequence_id, offset, tier, step_id)
            rows.append(
                (doc_id, start, len(ids), doc_tokens, *placement, ids.tobytes())
            )
            offset += len(ids)
    return pa.record_batch(list(zip(*rows)), schema=_SEGMENTS_SCHEMA)
