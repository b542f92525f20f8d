"""Apply a media tool to a DataFrame of files, recording per-file failures in an error column."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from brandreel.media.files import MediaFile
from brandreel.media.tool import MediaTool
from brandreel.pacing import Clock


def probe_media(files: DataFrame, tool: MediaTool, root: str = "") -> DataFrame:
    """Return file_path, file_size_bytes, audio_codec, duration_s, failed and error for each file.

    `files` either holds the `content` of each relative_path or lists the directory `root`.
    """

    def probe(relative_path: str, content: bytes | None = None) -> dict:
        metadata = tool.probe(MediaFile(root, relative_path, content=content))
        return {"audio_codec": metadata.audio_codec, "duration_s": metadata.duration_s}

    has_content = "content" in files.columns
    input_cols = ["relative_path", "content"] if has_content else ["relative_path"]
    result_col = _apply_per_file(
        probe, "audio_codec string, duration_s double", input_cols
    )
    return files.withColumn("found", result_col).selectExpr(
        "relative_path AS file_path",
        f"bigint({'length(content)' if has_content else 'size'}) AS file_size_bytes",
        "found.audio_codec",
        "found.duration_s",
        "found.error IS NOT NULL AS failed",
        "found.error",
    )


def measure_media(files: DataFrame, tool: MediaTool, root: str) -> DataFrame:
    """Add frames, frames_per_second and error columns for each file_path under `root`."""

    def measure(file_path: str) -> dict:
        metadata = tool.probe(MediaFile(root, file_path))
        return {
            "frames": metadata.frames,
            "frames_per_second": metadata.frames_per_second,
        }

    result_col = _apply_per_file(
        measure, "frames bigint, frames_per_second bigint", ["file_path"]
    )
    return files.withColumn("found", result_col).select(*files.columns, "found.*")


def stored_file_digest(root: str, path: Column | str) -> Column:
    """Return the SHA-256 of the file at `path` under `root`: null if missing, '' if unreadable."""

    def compute_digest(path: str) -> str | None:
        try:
            return MediaFile(root, path).digest()
        except FileNotFoundError:
            return None
        except OSError:
            return ""

    def compute_digests(paths: pa.Array) -> pa.Array:
        return pa.array(
            (path and compute_digest(path) for path in paths.to_pylist()), pa.string()
        )

    return F.arrow_udf(compute_digests, "string").asNondeterministic()(path)


def reencode_media(
    files: DataFrame, tool: MediaTool, root: str, encoded_root: str
) -> DataFrame:
    """Re-encode each file_path under `root` to the tool's codec, unless it already uses it.

    Returns file_path, the original audio_codec, the `source_root` that holds the version in the
    target codec, its file_size_bytes, duration_s and frames, and any error.
    """

    def reencode(file_path: str) -> dict:
        encoded = original = MediaFile(root, file_path)
        metadata = tool.probe(original)
        if metadata.audio_codec != tool.codec:
            encoded = MediaFile(encoded_root, file_path)
            with encoded.replacing() as temp_file:
                tool.write(original, temp_file, None)
        return {
            "audio_codec": metadata.audio_codec,
            "source_root": encoded.root,
            "file_size_bytes": encoded.stored_size(),
            "duration_s": metadata.duration_s,
            "frames": metadata.frames,
        }

    fields_ddl = (
        "audio_codec string, source_root string, file_size_bytes bigint, duration_s double, "
        "frames bigint"
    )
    result_col = _apply_per_file(reencode, fields_ddl, ["file_path"])
    return files.withColumn("found", result_col).select("file_path", "found.*")


def apply_media_plan(plan: DataFrame, tool: MediaTool, output_root: str) -> DataFrame:
    """Write the planned outputs and add frames, size, digest, modified and error columns.

    Each row of `plan` selects the frames from first_frame to end_frame of the file_path under
    source_root, or the whole file if they are null. Rows with an error or no output_path are
    passed through.
    """

    def write(
        source_root: str,
        file_path: str,
        output_path: str | None,
        first_frame: int | None,
        end_frame: int | None,
        error: str | None,
    ) -> dict:
        if output_path is None or error is not None:
            return {"error": error}
        frames = None if first_frame is None else range(first_frame, end_frame)
        output = MediaFile(output_root, output_path)
        with output.replacing() as temp_file:
            tool.write(MediaFile(source_root, file_path), temp_file, frames)
            metadata = {
                "frames": tool.probe(temp_file).frames,
                "size": tool.measure(temp_file),
            }
        return metadata | {"digest": output.digest(), "modified": output.modified()}

    input_cols = [
        "source_root",
        "file_path",
        "output_path",
        "first_frame",
        "end_frame",
        "error",
    ]
    fields_ddl = "frames bigint, size bigint, digest string, modified timestamp"
    return _with_outcome_columns(plan, _apply_per_file(write, fields_ddl, input_cols))


def publish_drafts(drafts: DataFrame, folder: str, output_root: str) -> DataFrame:
    """Move each `draft` in `folder` to its output_path and add modified and error columns.

    Outputs that already match the draft's digest are skipped, so reruns preserve modification
    times and a task can be retried even after its drafts have been moved.
    """

    def publish(
        draft: str | None, output_path: str | None, digest: str, error: str | None
    ) -> dict:
        if output_path is None:
            return {"error": error}
        output = MediaFile(output_root, output_path)
        if output.stored_size() is None or output.digest() != digest:
            MediaFile(folder, draft).move_to(output)
        return {"modified": output.modified()}

    input_cols = ["draft", "output_path", "digest", "error"]
    return _with_outcome_columns(
        drafts, _apply_per_file(publish, "modified timestamp", input_cols)
    )


def upload_files(
    files: DataFrame, root: str, target_root: str, clock: Clock
) -> DataFrame:
    """Copy each relative_path from `root`, no earlier than its released_at, and report any error.

    Files that already exist in the target are skipped, so task retries are idempotent.
    """

    def upload(relative_path: str, released_at: datetime) -> dict:
        target = MediaFile(target_root, relative_path)
        clock.wait_until(released_at.timestamp())
        if target.stored_size() is None:
            MediaFile(root, relative_path).copy_to(target)
        return {"relative_path": relative_path}

    result_col = _apply_per_file(
        upload, "relative_path string", ["relative_path", "released_at"]
    )
    return files.select("relative_path", result_col["error"].alias("error"))


def _with_outcome_columns(df: DataFrame, outcome: Column) -> DataFrame:
    passthrough_cols = (name for name in df.columns if name != "error")
    return df.withColumn("outcome", outcome).select(*passthrough_cols, "outcome.*")


def _apply_per_file(
    func: Callable[..., dict], fields_ddl: str, input_cols: list[str]
) -> Column:
    """Call `func` on each row's `input_cols` and return a struct of `fields_ddl` plus any error."""
    result_schema = StructType.fromDDL(f"{fields_ddl}, error string")
    arrow_type = to_arrow_type(result_schema)

    def try_apply(row: dict) -> dict:
        try:
            return func(**row)
        except Exception as error:
            return {"error": f"{type(error).__name__}: {error}"}

    def use_media_tool(batch: pa.Array) -> pa.Array:
        return pa.array((try_apply(row.as_py()) for row in batch), arrow_type)

    return F.arrow_udf(use_media_tool, result_schema).asNondeterministic()(
        F.struct(*input_cols)
    )
