"""Fault injection helpers for duplicate or out-of-order input and failures before commit."""

from collections.abc import Callable
from contextlib import suppress

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tarnhouse.functions.rows import row_hash
from tarnhouse.storage.state import StateFile


def split_into_overlapping_loads(df: DataFrame) -> list[DataFrame]:
    """Split `df` by row hash, regardless of event time, into two loads that share about a third of the rows."""
    hash_col = row_hash(df.columns)
    return [df.filter(hash_col < 2**63 // 3), df.filter(hash_col > -(2**63) // 3)]


def fail_before_second_commit(monkeypatch: pytest.MonkeyPatch) -> None:
    """Make each table's second write fail once, after its files are written but before they are committed."""
    original_save = StateFile.save
    failed_paths = set()

    def save_or_fail(state_file, loaded_state, **changes):
        state_path = state_file._paths[0]
        if loaded_state["revision"] == 1 and state_path not in failed_paths:
            failed_paths.add(state_path)
            raise InterruptedError("made-up stop")
        original_save(state_file, loaded_state, **changes)

    monkeypatch.setattr(StateFile, "save", save_or_fail)


def count_restarts(action: Callable[[], object], most: int = 9) -> int:
    """Run `action`, restarting it after each interruption up to `most` times, and return the number of restarts."""
    for restarts in range(most):
        with suppress(InterruptedError, StreamingQueryException):
            action()
            return restarts
    action()
    return most
