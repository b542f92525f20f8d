"""Repair conversations with blank, duplicate or truncated turns, or an invalid role order.

Spark sorts the turns, flags their faults and applies the edits. The alignment receives only one
character per turn. A conversation too long for one row is split into blocks that are distributed
across tasks. Their boundary states are resolved through a tree of cost tables, so the edits match
those for the unsplit conversation.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from brandreel.functions.measures import named_exprs
from brandreel.llm import turn_alignment as alignment
from brandreel.llm.columns import sanitize_text
from brandreel.llm.turn_alignment import (
    DISCARDED,
    END,
    KEEP,
    VALID_TRANSITIONS,
    START,
    EditScript,
    TransitionEdits,
)
from brandreel.operators.ranking import with_row_number
from brandreel.operators.skew import lookup_join
from brandreel.runtime import materialize, materialize_counted, materialize_with_metrics

BLOCK_TURNS = 1000
FAULTS = ("blank", "duplicate", "truncated")

_WHITESPACE = " \t\n\x0b\x0c\r"
_OUTPUT_TURN_TYPE = pa.struct(
    {"source": pa.int32(), "edit": pa.string(), "initial": pa.string()}
)
_REPAIR_PLAN_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "written": pa.list_(_OUTPUT_TURN_TYPE)}
)
_TRANSITIONS_TYPE = pa.list_(
    pa.struct({"ends": pa.string(), "cost": pa.int64(), "audit": pa.string()})
)
_COUNT_FIELDS = ("gaps", *FAULTS, "illegal", "cost")
_REPORTS_PER_BATCH = 1000


def repair_conversations(
    turns_df: DataFrame, block_turns: int = BLOCK_TURNS
) -> DataFrame:
    """Repair conversations given as rows of conv_id, turn, role and text.

    Returns conv_id, block, turns, cost, audit, repaired and is_whole. `turns` holds the input turns
    in order, each with its first matching `fault`: 'blank', 'duplicate' of an earlier role and
    text, or 'truncated' if it does not end in '.', '!' or '?'. `repaired` is the minimum-cost
    well-formed conversation, as structs of turn, role, text and edit. Blank and duplicate turns are
    always deleted, and inserted turns have a null turn number and empty text. `turn_alignment`
    defines the costs, and `audit` holds the first letter of each edit. Roles are matched on their
    first character.

    Each conversation yields one row, or one row per ascending `block` if it has more than
    `block_turns` turns. `is_whole` marks a row that holds its conversation's entire repaired output.

    Null turn numbers sort first and ties are broken by role and text, so repeated rows are flagged
    as duplicates. A null role or text is treated as empty, and rows with a null conv_id form one
    conversation. Texts may have any length. Empty input gives empty output, and extra columns are
    dropped.
    """
    if block_turns < 2:
        raise ValueError("A block must hold at least two turns.")
    normalized_df = turns_df.select(
        "conv_id",
        F.expr("coalesce('=' || string(conv_id), '') AS key"),
        F.col("turn").cast("long"),
        *(sanitize_text(name).alias(name) for name in ("role", "text")),
    )
    counts_df = normalized_df.groupBy("key").count()
    long_keys_df, num_long = materialize_counted(
        counts_df.where(f"count > {block_turns}").drop("count")
    )
    if not num_long:
        return _repair_blocks(_build_single_blocks(normalized_df))
    short_df, long_df = (
        lookup_join(normalized_df, long_keys_df, ["key"], how, lookup_rows=num_long)
        for how in ("left_anti", "left_semi")
    )
    repaired_long_df = _repair_blocks(_split_into_blocks(long_df, block_turns))
    return _repair_blocks(_build_single_blocks(short_df)).unionByName(repaired_long_df)


def explode_repaired_turns(repaired_df: DataFrame) -> DataFrame:
    """Explode `repair_conversations` output to one row per turn, indexed by block and `place`."""
    turns_df = repaired_df.selectExpr(
        "conv_id", "block", "posexplode(repaired) AS (place, written)"
    )
    return turns_df.select("conv_id", "block", "place", "written.*")


def build_repair_reports(repaired_df: DataFrame) -> DataFrame:
    """Summarize the faults and edits of each conversation in the `repair_conversations` output.

    `gaps` counts missing turn numbers, `illegal` counts adjacent turns whose roles do not alternate,
    and each of the `FAULTS` columns counts the turns with that fault. repaired_sha256 is computed
    over one `role:text` line per turn. Single-block conversations are hashed before the shuffle.
    SHA-256 is sequential, so longer ones are streamed through a single task, one block at a time.
    """
    numbers_expr = "array_distinct(array_compact(turns.turn))"
    lines_expr = r"binary(array_join(transform(repaired, it -> it.role || ':' || it.text), '\n'))"
    blocks_df = repaired_df.selectExpr(
        *("conv_id", "block", "cost", "audit", f"{numbers_expr} AS numbers"),
        *(
            f"size(filter(turns.fault, it -> it = '{fault}')) AS {fault}"
            for fault in FAULTS
        ),
        "array_join(transform(turns.role, it -> rpad(it, 1)), '') AS initials",
        f"if(is_whole, sha2({lines_expr}, 256), NULL) AS whole_sha256",
        f"if(is_whole, NULL, {lines_expr}) AS lines",
    )
    columns = [
        *(f"{name} bigint" for name in _COUNT_FIELDS),
        "audit string",
        "repaired_sha256 string",
    ]
    schema = StructType(
        [repaired_df.schema["conv_id"], *StructType.fromDDL(", ".join(columns))]
    )
    arrow_schema = to_arrow_schema(schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        reports = []
        for conv_id, conv_blocks in groupby(rows, itemgetter("conv_id")):
            reports.append({"conv_id": conv_id, **_summarize_blocks(conv_blocks)})
            if len(reports) == _REPORTS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(reports, arrow_schema)
                reports = []
        yield pa.RecordBatch.from_pylist(reports, arrow_schema)

    sorted_df = blocks_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "block"
    )
    return sorted_df.mapInArrow(summarize_partition, schema)


def _summarize_blocks(blocks: Iterable[dict]) -> dict:
    counts = Counter(dict.fromkeys(_COUNT_FIELDS, 0))
    audits = []
    digest = hashlib.sha256()
    numbers, initials, separator, precomputed_hash = [], "", b"", None
    for block in blocks:
        numbers, initials = (
            numbers[-1:] + block["numbers"],
            initials[-1:] + block["initials"],
        )
        counts["gaps"] += sum(
            max(current - previous - 1, 0) for previous, current in pairwise(numbers)
        )
        role_pairs = map("".join, pairwise(initials))
        counts["illegal"] += sum(
            not (pair.isalpha() and pair in VALID_TRANSITIONS) for pair in role_pairs
        )
        for name in (*FAULTS, "cost"):
            counts[name] += block[name]
        audits.append(block["audit"])
        precomputed_hash = precomputed_hash or block["whole_sha256"]
        if block["lines"]:
            digest.update(separator + block["lines"])
            separator = b"\n"
    counts["gaps"] = min(counts["gaps"], 2**63 - 1)
    return {
        **counts,
        "audit": "".join(audits),
        "repaired_sha256": precomputed_hash or digest.hexdigest(),
    }


def _build_single_blocks(df: DataFrame) -> DataFrame:
    """Return conv_id, block, turns and ends for conversations that each fit in one block."""
    grouped = df.repartition("conv_id").groupBy("conv_id")
    grouped = grouped.agg(
        *named_exprs(turns="sort_array(collect_list(struct(turn, role, text)))")
    )
    is_duplicate_expr = "exists(slice(turns, 1, at), seen -> seen.role = it.role AND seen.text = it.text)"
    turn_expr = f"struct(it.turn, it.role, it.text, {is_duplicate_expr} AS is_repeat)"
    return grouped.selectExpr(
        *(
            "conv_id",
            "0L AS block",
            f"transform(turns, (it, at) -> {turn_expr}) AS turns",
        ),
        f"'{START}{END}' AS ends",
    )


def _split_into_blocks(df: DataFrame, block_turns: int) -> DataFrame:
    """Like `_build_single_blocks`, for any length, without collecting a whole conversation."""
    numbered_df = materialize(
        with_row_number(df, ["key", "turn", "role", "text"], "place")
    )
    by_content = numbered_df.groupBy("key", "role", F.sha2("text", 256))
    originals_df = by_content.agg(*named_exprs(place="min(place)")).selectExpr(
        "place", "true AS is_original"
    )
    turn_expr = "struct(place, turn, role, text, is_original IS NULL AS is_repeat)"
    blocks_df = materialize(
        numbered_df.join(originals_df, "place", "left")
        .groupBy("conv_id", "key", F.expr(f"place div {block_turns} AS block"))
        .agg(*named_exprs(turns=f"sort_array(collect_list({turn_expr}))"))
    )
    transitions_udf = _make_row_udf(
        lambda pattern: _encode_transitions(alignment.passages(pattern)),
        _TRANSITIONS_TYPE,
    )
    # The rows are small but CPU-heavy, so fix the partition count to stop AQE coalescing by size.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    patterns_df = (
        _with_faults(blocks_df)
        .select("key", "block", "pattern")
        .repartition(num_partitions, "block")
    )
    transitions_df = patterns_df.select(
        "key", "block", transitions_udf("pattern").alias("passages")
    )
    return blocks_df.join(
        _select_boundary_states(transitions_df, block_turns), ["key", "block"]
    )


def _select_boundary_states(transitions_df: DataFrame, fan_in: int) -> DataFrame:
    """Return each block's start and end states (`ends`) on its conversation's minimum-cost path.

    Adjacent blocks are merged recursively until a single root remains. The boundary states are then
    propagated back down from each parent to its children.
    """
    members_expr = "sort_array(collect_list(struct(block, passages)))"
    grouped = transitions_df.groupBy("key", F.expr(f"block div {fan_in} AS parent"))
    parents_df, metrics = materialize_with_metrics(
        grouped.agg(*named_exprs(members=members_expr)).withColumnRenamed(
            "parent", "block"
        ),
        last="max(block)",
    )
    if metrics["last"]:
        merge_udf = _make_row_udf(
            lambda tables: _encode_transitions(_chain_transitions(tables)),
            _TRANSITIONS_TYPE,
        )
        merged_df = parents_df.select(
            "key", "block", merge_udf("members.passages").alias("passages")
        )
        parents_df = parents_df.join(
            _select_boundary_states(merged_df, fan_in), ["key", "block"]
        )
    else:
        parents_df = parents_df.withColumn("ends", F.lit(START + END))
    path_udf = _make_row_udf(
        lambda tables, ends: ends[0] + _chain_transitions(tables)[ends].audit[1::2],
        pa.string(),
    )
    paths_df = parents_df.withColumn("states", path_udf("members.passages", "ends"))
    children_df = paths_df.selectExpr(
        "key", "states", "posexplode(members.block) AS (at, block)"
    )
    return children_df.selectExpr("key", "block", "substr(states, at + 1, 2) AS ends")


def _encode_transitions(transitions: TransitionEdits) -> list[tuple]:
    return [
        (ends, *edits)
        for ends, edits in alignment.compress_transitions(transitions).items()
    ]


def _chain_transitions(tables: list[list[dict]]) -> TransitionEdits:
    return alignment.compose_transitions(
        {entry["ends"]: EditScript(entry["cost"], entry["audit"]) for entry in table}
        for table in tables
    )


def _make_row_udf(func: Callable, return_type: pa.DataType) -> Callable[..., Column]:
    def apply_rowwise(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(func, *(column.to_pylist() for column in columns)), return_type
        )

    return F.arrow_udf(apply_rowwise, from_arrow_type(return_type)).asNondeterministic()


def _with_faults(blocks_df: DataFrame) -> DataFrame:
    """Add a `fault` field to each turn, and the `pattern` column used as the alignment input."""

    def add_fault(turn: Column) -> Column:
        trimmed = F.rtrim(turn.text, F.lit(_WHITESPACE))
        is_complete = (
            trimmed.endswith(".") | trimmed.endswith("!") | trimmed.endswith("?")
        )
        fault = F.when(trimmed == "", "blank").when(turn.is_repeat, "duplicate")
        fields = (turn[name].alias(name) for name in ("turn", "role", "text"))
        return F.struct(*fields, fault.when(~is_complete, "truncated").alias("fault"))

    def encode_turn(turn: Column) -> Column:
        cases = [F.when(turn.fault != "truncated", DISCARDED)]
        for initial in ("s", "u", "a", ""):
            role_code = initial or "o"
            symbol = F.when(turn.fault.isNull(), role_code).otherwise(role_code.upper())
            cases.append(F.when(turn.role.startswith(initial), symbol))
        return F.coalesce(*cases)

    flagged_df = blocks_df.withColumn("turns", F.transform("turns", add_fault))
    return flagged_df.withColumn(
        "pattern", F.array_join(F.transform("turns", encode_turn), "")
    )


def _repair_blocks(blocks_df: DataFrame) -> DataFrame:
    def plan_repair(plan_key: str) -> tuple:
        ends, pattern = plan_key[:2], plan_key[2:]
        cost, audit = alignment.find_best_edits(pattern, ends)
        return cost, audit, list(alignment.iter_output_turns(pattern, audit, ends[0]))

    def plan_distinct_patterns(plan_keys: pa.Array) -> pa.Array:
        encoded = plan_keys.dictionary_encode()
        return pa.array(
            map(plan_repair, encoded.dictionary.to_pylist()), _REPAIR_PLAN_TYPE
        ).take(encoded.indices)

    def build_output_turn(step: Column) -> Column:
        source_turn = F.get("turns", step.source)
        new_role = F.when(step.initial == "u", "user").otherwise("assistant")
        return F.struct(
            source_turn.turn.alias("turn"),
            F.when(step.edit == KEEP, source_turn.role)
            .otherwise(new_role)
            .alias("role"),
            F.coalesce(source_turn.text, F.lit("")).alias("text"),
            step.edit.alias("edit"),
        )

    plan_udf = F.arrow_udf(
        plan_distinct_patterns, from_arrow_type(_REPAIR_PLAN_TYPE)
    ).asNondeterministic()
    planned_df = _with_faults(blocks_df).withColumn(
        "plan", plan_udf(F.concat("ends", "pattern"))
    )
    return planned_df.select(
        *("conv_id", "block", "turns", "plan.cost", "plan.audit"),
        F.transform("plan.written", build_output_turn).alias("repaired"),
        (F.col("ends") == START + END).alias("is_whole"),
    )
