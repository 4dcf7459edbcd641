"""Paths on any file system the Spark session can write to: local, HDFS or an object store."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property
from typing import Any, Self

from pyspark.sql import SparkSession

_MAX_PARALLEL_MOVES = 16


@dataclass(frozen=True)
class Location:
    """A Hadoop path together with its file system.

    There is no general delete method: only a newly created directory can be removed.
    """

    _path_class: Any
    _file_system: Any
    _path: Any

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> Self:
        """Resolve ``path`` to a fully qualified location using the session's Hadoop config."""
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = path_class(path)
        file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        return cls(path_class, file_system, file_system.makeQualified(hadoop_path))

    def __truediv__(self, name: str) -> Self:
        return self._at(self._path_class(self._path, name)) if name else self

    def __str__(self) -> str:
        return self._path.toString()

    @cached_property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._file_system.isDirectory(self._path)

    def children(self) -> Iterator[Self]:
        """Yield the directory's entries, skipping marker and checksum files as Spark does."""
        if self.exists():
            for status in self._file_system.listStatus(self._path):
                child = self._at(status.getPath())
                if not child.name.startswith(("_", ".")):
                    yield child

    def first_file(self) -> Self | None:
        """Return the first file found in a recursive search, or None if there are no files."""
        for child in self.children():
            if file := child.first_file() if child.is_folder() else child:
                return file
        return None

    def touch(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._file_system.create(self._path, False).close()

    def merge_into(self, target: Self) -> None:
        """Move this path's contents into ``target``, preserving the target's existing files.

        Directories missing from the target are moved whole, and large sets of moves run in
        parallel. Safe to retry after an interruption, even on stores that rename by copying.
        """
        moves = list(self._moves_into(target)) if target.exists() else [(self, target)]
        if len(moves) < _MAX_PARALLEL_MOVES:
            for source, dest in moves:
                source.move_to(dest)
        else:
            with ThreadPoolExecutor(_MAX_PARALLEL_MOVES) as pool:
                list(pool.map(Location.move_to, *zip(*moves, strict=True)))

    def move_to(self, target: Self) -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def make_folder(self) -> None:
        """Create the directory if it does not exist."""
        self._file_system.mkdirs(self._path)

    def make_temporary(self) -> None:
        """Create a directory that is deleted when the application exits."""
        self._make_new()
        self._file_system.deleteOnExit(self._path)

    def make_discardable(self) -> Callable[[], object]:
        """Create a directory and return a callback that deletes it."""
        self._make_new()
        return lambda: self._file_system.delete(self._path, True)

    def _moves_into(self, target: Self) -> Iterator[tuple[Self, Self]]:
        """Yield (source, destination) pairs for entries missing from an existing ``target``."""
        if self.is_folder():
            existing = {child.name for child in target.children()}
            for child in self.children():
                dest = target / child.name
                yield from (
                    child._moves_into(dest)
                    if child.name in existing
                    else [(child, dest)]
                )
        elif self._size() != target._size():
            raise FileExistsError(f"{target} is not a copy of {self}")

    def _make_new(self) -> None:
        if self.exists():
            raise FileExistsError(str(self))
        self.make_folder()

    def _size(self) -> int:
        return self._file_system.getFileStatus(self._path).getLen()

    def _at(self, path: Any) -> Self:
        return type(self)(self._path_class, self._file_system, path)
