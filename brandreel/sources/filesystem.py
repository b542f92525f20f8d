"""File system metadata helpers for planning, using the cluster's Hadoop configuration."""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def escape_glob(path: str) -> str:
    """Escape brackets, braces and wildcards in `path` so Spark readers treat them literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_to_regex(spark: SparkSession, pattern: str) -> str:
    """Convert a glob `pattern` to an anchored regex matching the same names as Spark readers."""
    compiled = getattr(spark._jvm, "org.apache.hadoop.fs.GlobPattern").compile(pattern)
    return rf"(?s)\A(?:{compiled.pattern()})\z"


def count_input_files(df: DataFrame) -> int:
    """Count the input files of `df`. The paths stay in the JVM, as there may be millions."""
    return len(df._jdf.inputFiles())


def count_unread_files(stored_df: DataFrame, reader_df: DataFrame) -> int:
    """Count the input files of `stored_df` that are not input files of `reader_df`."""
    array_seq = getattr(
        stored_df.sparkSession._jvm, "scala.collection.immutable.ArraySeq"
    )
    stored_files, read_files = (
        array_seq.unsafeWrapArray(df._jdf.inputFiles()) for df in (stored_df, reader_df)
    )
    return stored_files.diff(read_files).size()


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of `df`. Makes one file system call per file."""
    return sum(
        Location(df.sparkSession, unquote(file)).size() for file in df.inputFiles()
    )


class Location:
    """A path or URI on any file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports file paths."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.getFileStatus(self._path).isFile()

    def size(self) -> int:
        return self._system.getFileStatus(self._path).getLen()

    def entries(self) -> dict[str, int]:
        """Map each direct child's name to its size. Empty if the directory does not exist."""
        if not self.exists():
            return {}
        statuses = self._system.listStatus(self._path)
        return {status.getPath().getName(): status.getLen() for status in statuses}

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def create(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, text: str) -> None:
        """Like `create`, but write a hidden temp file and rename it so it is never read empty."""
        temp_file = Location(
            self._spark, f"{self._path.getParent()}/.{uuid.uuid4().hex}"
        )
        temp_file.create(text)
        if not self._system.rename(temp_file._path, self._path) and not self.exists():
            raise OSError(f"{self.qualified()} could not be written.")

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class ManagedDirectory(Location):
    """A new hidden directory under `parent`. These are the only directories the library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/.work-{uuid.uuid4().hex}")
        self.make_folder()
        self.path = self.qualified()

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_) -> None:
        self.remove()
