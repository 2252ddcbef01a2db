"""Tests that feed archival recovers from interruptions without losing or duplicating rows."""

from datetime import datetime

import pytest

from tarnhouse.operations.retention import LIVE_BATCH, archive_feed
from tarnhouse.operators.conform import latest_per_key
from tarnhouse.sources.feed import MESSAGE_ORDER, parse_price_changes, read_feed
from tarnhouse.storage.ledger import BATCH_COLUMN, Ledger
from tests.support import to_multiset, read_stored_rows

CUTOFF = datetime(2023, 3, 1)


def get_current_prices(ledger):
    return to_multiset(
        latest_per_key(
            parse_price_changes(ledger.read()), ["product_key"], MESSAGE_ORDER
        )
    )


@pytest.mark.parametrize("stopped_at", ["rewrite", "superseded_folders"])
def test_restart_completes_interrupted_archival(
    spark, awkward_folder, tmp_path, monkeypatch, stopped_at
):
    def interrupt(*args):
        raise InterruptedError("made-up stop")

    live, archive = (
        Ledger(spark, str(tmp_path / name), partition_by="topic")
        for name in ("live", "archive")
    )
    expected_rows = to_multiset(live.append(read_feed(spark, awkward_folder)))
    expected_prices = get_current_prices(live)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(live, stopped_at, interrupt)
        archive_feed(live, archive, CUTOFF)
    archive_feed(live, archive, CUTOFF)

    assert (
        to_multiset(live.read().drop(BATCH_COLUMN))
        + to_multiset(archive.read().drop(BATCH_COLUMN, LIVE_BATCH))
        == expected_rows
    )
    assert archive.read(first=2).isEmpty() and not archive.read().isEmpty()
    assert len(read_stored_rows(tmp_path / "live")) == live.read().count()
    assert get_current_prices(live) == expected_prices
