"""Model inference UDFs. A failed call is recorded as a row-level error and never fails the job."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from brandreel.analyses import TRANSCRIPTION
from brandreel.media.files import MediaFile
from brandreel.models import Model, ModelRequest
from brandreel.operators.answers import parse_answers
from brandreel.operators.partitioning import task_count
from brandreel.pacing import CallOutcome, RateLimitedCaller
from brandreel.shapes import RecordType

_OUTCOME_TYPE = pa.struct(
    {
        "document": pa.string(),
        "calls": pa.int32(),
        "deferred": pa.bool_(),
        "given_up": pa.bool_(),
    }
)
_SKIPPED_OUTCOME = CallOutcome(None, None, calls=0, deferred=False)


def make_model_udf(
    model: Model, response_schema: RecordType, num_tasks: int = 1
) -> Callable[[Column, Column], Column]:
    """Create a UDF that maps a prompt and a file handle to the model's answer as a JSON document.

    The handle is a struct of `MediaFile` fields, or null for a text-only request. A null prompt
    skips the call and returns null. If the request was retried, the document includes the number
    of `calls`. The model's rate limit is respected as long as at most `num_tasks` tasks use the UDF.
    """
    return _build_udf(
        model,
        response_schema,
        num_tasks,
        lambda outcome: outcome["document"],
        pa.string(),
    )


def make_model_outcome_udf(
    model: Model, response_schema: RecordType, num_tasks: int
) -> Callable[[Column, Column], Column]:
    """Like `make_model_udf`, but the UDF returns a struct with the `document` and its `calls` count.

    The struct also has `deferred`, true if the request was postponed and the document holds only a
    transient error, and `given_up`, true if the task had stopped calling the service by then.
    """
    return _build_udf(
        model, response_schema, num_tasks, lambda outcome: outcome, _OUTCOME_TYPE
    )


def _build_udf(
    model: Model,
    response_schema: RecordType,
    num_tasks: int,
    extract_result: Callable[[dict], object],
    return_type: pa.DataType,
) -> Callable[[Column, Column], Column]:
    json_schema = response_schema.json_schema()
    encode_json = json.JSONEncoder(allow_nan=False).encode

    def process_row(
        caller: RateLimitedCaller, prompt: str | None, handle: dict | None
    ) -> object:
        def build_document(
            attempt: int, value: object, error: str | None = None
        ) -> str:
            retry_fields = {"calls": attempt} if attempt > 1 else {}
            return encode_json({"value": value, "error": error, **retry_fields})

        def send_request(attempt: int) -> str:
            media_file = handle and MediaFile(**handle)
            request = ModelRequest(
                prompt, json_schema, media_file, model.options, attempt
            )
            return build_document(attempt, model.answer(request))

        document, error, calls, deferred = (
            _SKIPPED_OUTCOME if prompt is None else caller.call(send_request)
        )
        if error is not None:
            document = build_document(calls, None, f"{type(error).__name__}: {error}")
        return extract_result(
            dict(
                zip(
                    _OUTCOME_TYPE.names,
                    (document, calls, deferred, caller.has_given_up),
                )
            )
        )

    def call_model(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        row_fn = partial(
            process_row,
            RateLimitedCaller(model.pacing, TaskContext.get().partitionId(), num_tasks),
        )
        with ThreadPoolExecutor(model.threads) as pool:
            map_fn = pool.map if model.threads > 1 else map
            for prompts, handles in batches:
                yield pa.array(
                    map_fn(row_fn, prompts.to_pylist(), handles.to_pylist()),
                    return_type,
                )

    # Spark may re-evaluate a deterministic UDF for every reference to its result.
    return F.arrow_udf(call_model, from_arrow_type(return_type)).asNondeterministic()


def null_file_handle() -> Column:
    """Return the null file handle to pass with a text-only request."""
    return F.expr("CAST(NULL AS struct<root:string,path:string>)")


def repartition_for_calls(files: DataFrame, row_count: int, model: Model) -> DataFrame:
    """Repartition `files` based on the number of model calls needed for its `row_count` rows.

    Spark sizes partitions by bytes alone, so a million file handles would otherwise fit in one task.
    """
    return files.repartition(
        call_task_count(files.sparkSession, row_count, model), "file_path"
    )


def call_task_count(spark: SparkSession, call_count: int, model: Model) -> int:
    return task_count(spark, call_count, model.calls_per_task)


def complete_media(
    df: DataFrame,
    handle_col: str,
    prompt: str,
    response_schema: RecordType,
    model: Model,
) -> DataFrame:
    """Call the model on each row's file in `handle_col`, adding document, typed payload and error.

    Calls run in the existing partitions of `df` (see `repartition_for_calls`), or in one partition
    per core if the model is rate limited. Every action on the result repeats the calls, so
    materialize it before reusing it.
    """
    return _with_answer(df, F.lit(prompt), F.col(handle_col), response_schema, model)


def complete_text(
    df: DataFrame, prompt_col: str, response_schema: RecordType, model: Model
) -> DataFrame:
    """Like `complete_media`, but with a per-row prompt from `prompt_col` and no file."""
    return _with_answer(
        df, F.col(prompt_col), null_file_handle(), response_schema, model
    )


def transcribe(df: DataFrame, handle_col: str, model: Model) -> DataFrame:
    """Like `complete_media`, for a speech model. The words are in `payload.text`."""
    return complete_media(
        df, handle_col, TRANSCRIPTION.prompt, TRANSCRIPTION.shape, model
    )


def _with_answer(
    df: DataFrame,
    prompt: Column,
    handle: Column,
    response_schema: RecordType,
    model: Model,
) -> DataFrame:
    num_tasks = df.sparkSession.sparkContext.defaultParallelism
    if model.pacing.is_limited:
        df = df.repartition(num_tasks)
    answers = df.withColumn(
        "document", make_model_udf(model, response_schema, num_tasks)(prompt, handle)
    )
    return parse_answers(answers, "document", response_schema.sql_type).drop("layout")
