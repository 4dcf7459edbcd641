"""A staged commit protocol that makes writes to plain Parquet tables crash-safe.

Spark's built-in overwrite deletes before it writes, cannot replace a table that the same query
reads, and is not atomic across directories. Jobs therefore write to a staging directory next to the
tables, mark it complete, and only then move its files into place. A crash before the marker is
written leaves the tables untouched; after that, the next writer finishes the moves.

Replaced files are kept under ``_superseded`` so that a write can be rolled back.
Only one application may write to a root directory at a time. Readers never move files.
"""

import logging
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from enum import StrEnum

from closebook.sources.locations import Location

PENDING = "_pending"
SUPERSEDED = "_superseded"
PATIENCE_SECONDS = 60

_WRITTEN = "_WRITTEN"
_CLEARED = "_CLEARED"
_PUBLISHED = "_PUBLISHED"

_log = logging.getLogger(__name__)
_locks: dict[str, threading.Lock] = {}


class PartialPublishError(RuntimeError):
    """Raised when a publish is still in progress or was interrupted."""


class WriteMode(StrEnum):
    """How a write affects the table's existing rows."""

    APPEND = "append"
    OVERWRITE = "overwrite"
    OVERWRITE_PARTITIONS = "overwrite_partitions"


@contextmanager
def pending_folder(root: Location) -> Iterator[Location]:
    """Yield a staging directory for ``<mode>/<table>`` output and publish it on success."""
    recover_interrupted_writes(root)
    staging_dir = (
        root / PENDING / f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    )
    cleanup = staging_dir.make_discardable()
    try:
        yield staging_dir
    except BaseException:
        cleanup()
        raise
    with _get_lock(root):
        (staging_dir / _WRITTEN).touch()
        _publish(staging_dir, root)
        cleanup()


def recover_interrupted_writes(root: Location) -> None:
    """Publish any fully staged writes left behind by an interrupted writer."""
    with _get_lock(root):
        for staging_dir in find_partial_publishes(root):
            _log.warning("finishing the interrupted write %s", staging_dir)
            _publish(staging_dir, root)


def require_fully_published(root: Location) -> None:
    """Wait for another application's publish to finish; raise on timeout to avoid partial reads."""
    deadline = time.monotonic() + PATIENCE_SECONDS
    while True:
        with _get_lock(root):
            staging_dir = next(find_partial_publishes(root), None)
        if staging_dir is None:
            return
        if time.monotonic() >= deadline:
            raise PartialPublishError(
                f"wait for the job that writes {staging_dir}, or run it again"
            )
        time.sleep(0.2)


def find_partial_publishes(root: Location) -> Iterator[Location]:
    """Yield staging directories that are fully written but not yet fully published."""
    for staging_dir in (root / PENDING).children():
        if (
            not (staging_dir / _PUBLISHED).exists()
            and (staging_dir / _WRITTEN).exists()
        ):
            yield staging_dir


def _get_lock(root: Location) -> threading.Lock:
    return _locks.setdefault(str(root), threading.Lock())


def _publish(staging_dir: Location, root: Location) -> None:
    """Archive replaced files, then move the staged files into place.

    Each step is safe to retry until its marker is written.
    """
    if not (staging_dir / _CLEARED).exists():
        for path in _iter_replaced_paths(staging_dir):
            if (root / path).exists():
                (root / path).merge_into(root / SUPERSEDED / staging_dir.name / path)
        (staging_dir / _CLEARED).touch()
    for mode_dir in staging_dir.children():
        mode_dir.merge_into(root)
    (staging_dir / _PUBLISHED).touch()


def _iter_replaced_paths(staging_dir: Location) -> Iterator[str]:
    for table_dir in (staging_dir / WriteMode.OVERWRITE.value).children():
        yield table_dir.name
    for table_dir in (staging_dir / WriteMode.OVERWRITE_PARTITIONS.value).children():
        yield from _iter_folders_with_files(table_dir, table_dir.name)


def _iter_folders_with_files(folder: Location, path: str) -> Iterator[str]:
    for child in folder.children():
        if not child.is_folder():
            yield path
            return
        yield from _iter_folders_with_files(child, f"{path}/{child.name}")
