"""Fault injection for interrupting a job as it commits a table's new files."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest import mock

from holdfast.sources.files import Folder


class SimulatedInterruption(Exception):
    pass


@contextmanager
def stop_at_commit(
    table: str, version: int = 1, publish: bool = False
) -> Iterator[None]:
    """Raise `SimulatedInterruption` just before the table version is committed, or just after if `publish` is set."""
    original_create_text = Folder.create_text
    original_move = Folder.move

    def commit_with_interruption(
        commit: Callable[[], None], should_interrupt: bool
    ) -> None:
        if publish or not should_interrupt:
            commit()
        if should_interrupt:
            raise SimulatedInterruption(f"stopped at {table}")

    def patched_create_text(folder: Folder, name: str, text: str) -> None:
        should_interrupt = folder.path.endswith(f"/{table}") and name.endswith(
            f"{version:010d}.json"
        )
        commit_with_interruption(
            lambda: original_create_text(folder, name, text), should_interrupt
        )

    def patched_move(folder: Folder, name: str, target: str) -> None:
        commit_with_interruption(
            lambda: original_move(folder, name, target), target == table
        )

    with mock.patch.multiple(
        Folder, create_text=patched_create_text, move=patched_move
    ):
        yield
