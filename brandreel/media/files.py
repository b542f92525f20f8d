"""Access to one media file from inside a task."""

from __future__ import annotations

import hashlib
import os
import posixpath
import re
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyarrow import ArrowException, BufferReader, NativeFile, fs

_BLOCK_BYTES = 1 << 22
# How the names of hidden files begin, and how those end that Hadoop's tools are still copying.
_HIDDEN, _UNFINISHED = ("_", "."), "._COPYING_"


@dataclass(frozen=True)
class MediaFile:
    """A file below a root folder, with the name and size that the catalog recorded for it.

    The root is a mounted path or a URI that Arrow can open, such as `hdfs://` or `s3://`. A
    recording that lives in a table instead brings its `content` along.
    """

    root: str
    path: str
    name: str | None = None
    size: int | None = None
    content: bytes | None = field(default=None, repr=False)

    @property
    def location(self) -> str:
        """The file's URI, or its absolute path if the root is mounted. Nothing is URL-encoded."""
        return posixpath.join(self._mounted_root() or self.root, self.path)

    @property
    def is_mounted(self) -> bool:
        return self._mounted_root() is not None

    def open(self) -> NativeFile:
        """The contents as a seekable binary file."""
        if self.content is not None:
            return BufferReader(self.content)
        system, path = self._resolve()
        return system.open_input_file(path)

    def create(self) -> NativeFile:
        """A binary file to write the contents to. Missing folders are made."""
        system, path = self._resolve()
        system.create_dir(posixpath.dirname(path))
        return system.open_output_stream(path, compression=None)

    def stored_size(self) -> int | None:
        """The size of the file as it is now; None if there is no such file."""
        system, path = self._resolve()
        return system.get_file_info(path).size

    def digest(self) -> str:
        """The SHA-256 of the contents, in lower-case hex."""
        digest = hashlib.sha256()
        with self.open() as stream:
            while block := stream.read(min(_BLOCK_BYTES, stream.size())):
                digest.update(block)
        return digest.hexdigest()

    def copy_to(self, target: MediaFile) -> None:
        """Write the contents to `target`, which appears only once it is whole."""
        with target.replacing() as draft, self.open() as stream, draft.create() as sink:
            shutil.copyfileobj(stream, sink, min(_BLOCK_BYTES, stream.size()))

    def move_to(self, target: MediaFile) -> None:
        """Give the file the name of `target`, which is on the same file system."""
        (system, path), (_, new_path) = self._resolve(), target._resolve()
        system.create_dir(posixpath.dirname(new_path))
        system.move(path, new_path)

    def is_reachable(self) -> bool:
        """Whether Arrow finds this file or folder, with the connectors and credentials it has."""
        try:
            system, path = self._resolve()
            return system.get_file_info(path).type != fs.FileType.NotFound
        except (ArrowException, OSError):
            return False

    def children(self) -> Iterator[tuple[str, int | None, int]]:
        """Name, size and modified second of all that is visible directly inside this folder.

        Folders have the size None. Whatever is deleted while it is being listed is left out.
        """
        if self.is_mounted:
            entries = _scan_mounted_folder(self.location)
        else:
            system, path = self._resolve()
            found = system.get_file_info(
                fs.FileSelector(path.rstrip("/"), allow_not_found=True)
            )
            entries = (
                (it.base_name, it.size, (it.mtime_ns or 0) // 10**9) for it in found
            )
        for entry in entries:
            if not (entry[0].startswith(_HIDDEN) or entry[0].endswith(_UNFINISHED)):
                yield entry

    def modified(self) -> datetime:
        """When the file was last written, in whole seconds as a listing gives it."""
        system, path = self._resolve()
        return datetime.fromtimestamp(system.get_file_info(path).mtime_ns // 10**9, UTC)

    @contextmanager
    def replacing(self) -> Iterator[MediaFile]:
        """A hidden draft beside this file that takes its place once the block has succeeded.

        So no listing sees half a file, and two attempts of one task do not mix their bytes.
        """
        folder, name = posixpath.split(self.path)
        draft_name = f".{uuid.uuid4().hex}{posixpath.splitext(name)[1]}"
        draft = MediaFile(self.root, posixpath.join(folder, draft_name))
        system, path = self._resolve()
        draft_path = posixpath.join(posixpath.dirname(path), draft_name)
        system.create_dir(posixpath.dirname(path))
        try:
            yield draft
            system.move(draft_path, path)
        except Exception:
            if system.get_file_info(draft_path).is_file:
                system.delete_file(draft_path)
            raise

    def _mounted_root(self) -> str | None:
        root = re.sub("^file:(//)?", "", self.root)
        return None if "://" in root else os.path.abspath(root)

    def _resolve(self) -> tuple[fs.FileSystem, str]:
        if self.is_mounted:
            return fs.LocalFileSystem(), self.location
        system, root = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", self.root))
        return system, posixpath.join(root, self.path)


def _scan_mounted_folder(folder: str) -> Iterator[tuple[str, int | None, int]]:
    """Unlike Arrow, this reads a folder bit by bit, so it may hold any number of files."""
    with suppress(FileNotFoundError, NotADirectoryError), os.scandir(
        folder.encode()
    ) as entries:
        for entry in entries:
            with suppress(FileNotFoundError):
                status = entry.stat()
                size = None if entry.is_dir() else status.st_size
                yield entry.name.decode(
                    errors="replace"
                ), size, status.st_mtime_ns // 10**9
