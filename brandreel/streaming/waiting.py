"""Track transcribed files that are pending mention extraction, using keyed streaming state."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from brandreel.operators.transcripts import get_successful_transcripts
from brandreel.streaming.running import with_isolated_session, create_heartbeat_stream

FIRST_REMINDER_S = 600.0
MAX_REMINDERS = 10
NUM_BUCKETS = 4096

_FILE_KEY_COLUMNS = ["stage", "file_path"]


def stream_pending_files(
    transcripts: DataFrame,
    mentions: DataFrame,
    first_reminder_s: float = FIRST_REMINDER_S,
    reminders: int = MAX_REMINDERS,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Return a stream of (stage, file_path, reminder) for files due for mention extraction.

    A successful row in `transcripts` adds the file to the state and emits it with reminder 0. Any
    row for it in `mentions`, from any writer, removes it. Until then it is re-emitted with
    exponential backoff, at most `reminders` times. The state therefore holds only pending files,
    and a batch shuffles only the keys of new rows.

    Spark spends about a millisecond on each key whose state it passes to Python, so the files of a
    stage are hashed by path into `buckets` buckets, each file keeping its own timer. A batch
    rewrites every bucket it touches. The bucket count must never change for a given checkpoint.

    Answers from earlier batches are not tracked. Before making paid model calls, the caller must
    check the emitted files against the mentions, which batch replay requires anyway. The result
    must come first in any union, as its session keeps Spark from running no-data batches forever.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Deduplicate before the shuffle, as state updates have no map-side combine for hot keys."""
        for batch in batches:
            distinct_rows = (
                pa.Table.from_batches([batch])
                .group_by(batch.schema.names)
                .aggregate([])
            )
            yield from distinct_rows.to_batches()

    def update_state(
        key: tuple, events: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        now_ms = state.getCurrentProcessingTimeMs()
        transcribed = set()
        answered = set()
        for pdf in events:
            paths = pdf["file_path"].to_numpy()
            is_answer = pdf["is_answer"].to_numpy(bool)
            transcribed.update(paths[~is_answer])
            answered.update(paths[is_answer])

        emitted = dict.fromkeys(transcribed - answered, 0)
        pending = []
        for path, reminder, due_ms in zip(*state.get) if state.exists else ():
            if path in transcribed or path in answered:
                continue
            if due_ms < now_ms:
                emitted[path] = reminder + 1
            else:
                pending.append((path, reminder, due_ms))
        for path, reminder in emitted.items():
            if reminder < reminders:
                pending.append(
                    (
                        path,
                        reminder,
                        now_ms + round(1000 * first_reminder_s * 2**reminder),
                    )
                )

        if pending:
            state.update(tuple(map(list, zip(*pending))))
            state.setTimeoutDuration(
                max(min(due_ms for _, _, due_ms in pending) - now_ms, 1)
            )
        else:
            state.remove()
        if emitted:
            yield pd.DataFrame(
                {
                    "stage": key[0],
                    "file_path": list(emitted),
                    "reminder": list(emitted.values()),
                }
            )

    input_streams = [
        get_successful_transcripts(transcripts).selectExpr(
            *_FILE_KEY_COLUMNS, "false AS is_answer"
        ),
        mentions.selectExpr(*_FILE_KEY_COLUMNS, "true AS is_answer"),
        create_heartbeat_stream(mentions.sparkSession).selectExpr("''", "''", "true"),
    ]
    events = reduce(DataFrame.union, input_streams)
    deduplicated = events.mapInArrow(deduplicate_batches, events.schema.toNullable())
    bucketed = deduplicated.withColumn(
        "bucket", F.pmod(F.xxhash64("file_path"), buckets)
    )
    stream = bucketed.groupBy("stage", "bucket").applyInPandasWithState(
        update_state,
        "stage string, file_path string, reminder int",
        "paths array<string>, reminders array<int>, due_ms array<bigint>",
        "append",
        GroupStateTimeout.ProcessingTimeTimeout,
    )
    return with_isolated_session(
        stream, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    )
