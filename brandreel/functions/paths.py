"""Parse stage-relative paths into channel, folder, name, stem, suffix and chunk number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_FOLDER = "chunks"

_SUFFIX_PATTERN = r"(?s)(?<=.)\.[^.]+\z"
_CHUNK_PATH_PATTERN = (
    rf"(?s)^((?:.*/)?){CHUNK_FOLDER}/([^/]+)_chunk_([0-9]{{3,9}})\.mp4\z"
)


def get_file_name(path: Column | str) -> Column:
    """Return the text after the last '/', or the whole path if there is none."""
    return F.substring_index(path, "/", -1)


def get_parent_folder(path: Column | str) -> Column:
    """Return the text up to and including the last '/', or '' if there is none."""
    return F.regexp_extract(path, r"(?s)^.*/", 0)


def get_channel(path: Column | str) -> Column:
    """Return the uploader's channel: the text before the first '/', or '' if there is none."""
    return F.regexp_extract(path, "^([^/]*)/", 1)


def get_file_suffix(path: Column | str) -> Column:
    """Return the extension with its dot, or '' if the name's last dot is absent, first or last."""
    return F.regexp_extract(get_file_name(path), _SUFFIX_PATTERN, 0)


def get_file_stem(path: Column | str) -> Column:
    """Return the file name without its extension."""
    return F.regexp_replace(get_file_name(path), _SUFFIX_PATTERN, "")


def is_hidden(path: Column | str) -> Column:
    """Return whether any path segment starts with '_' or '.'."""
    return F.rlike(path, F.lit("(^|/)[_.]"))


def get_source_path(path: Column | str) -> Column:
    """Return the path of a chunk's source video. Other paths are returned unchanged.

    For example, `trip/chunks/day_chunk_002.mp4` is chunk 2 of `trip/day.mp4`.
    """
    return F.regexp_replace(path, _CHUNK_PATH_PATTERN, "$1$2.mp4")


def get_chunk_number(path: Column | str) -> Column:
    """Return the chunk's number within its source video, or null if the path is not a chunk."""
    return F.regexp_extract(path, _CHUNK_PATH_PATTERN, 3).try_cast("int")


def build_chunk_name(
    path: Column | str, index: Column | str, suffix: str = ".mp4"
) -> Column:
    """Build the file name for chunk `index` of the file at `path`."""
    return F.format_string("%s_chunk_%03d%s", get_file_stem(path), index, F.lit(suffix))


def build_file_handle(root: str, path: Column | str) -> Column:
    """Build a media file reference. Tables store references, so media bytes are never shuffled."""
    return F.named_struct(F.lit("root"), F.lit(root), F.lit("path"), path)
