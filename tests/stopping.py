"""Fault injection helpers that simulate a job crash at a chosen point."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from unittest.mock import patch

from closebook.sources.locations import Location
from closebook.sources.publishing import PENDING
from closebook.sources.tables import Table


class Stop(Exception):
    """Raised to simulate a crash."""


def fail_after_moves(max_moves: int) -> AbstractContextManager:
    """Allow ``max_moves`` file or directory moves, then fail all subsequent moves."""
    call_counter = count()
    return _inject_failure(
        Location, "move_to", lambda _: next(call_counter) >= max_moves
    )


def stop_at_table(name: str) -> AbstractContextManager:
    """Fail just before files are written for the named table."""
    return _inject_failure(Table, "write_files", lambda table: table.name == name)


def stop_while_publishing(name: str) -> AbstractContextManager:
    """Fail just before the named table's pending files are moved into place."""
    return _inject_failure(
        Location,
        "move_to",
        lambda location: {PENDING, name} <= set(str(location).split("/")),
    )


@contextmanager
def _inject_failure(owner: type, method: str, is_due) -> Iterator[None]:
    original = getattr(owner, method)

    def fail_or_delegate(self, *args):
        if is_due(self):
            raise Stop
        return original(self, *args)

    with patch.object(owner, method, fail_or_delegate):
        yield
