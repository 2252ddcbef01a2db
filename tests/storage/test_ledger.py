from datetime import date

import pytest

from tarnhouse.session import create_local_dataframe
from tarnhouse.storage.ledger import Ledger
from tarnhouse.storage.state import StateFile
from tests.support import to_multiset, with_injected_failure, list_data_files


@pytest.fixture(params=["parquet", "orc"])
def ledger(request, spark, tmp_path):
    return Ledger(spark, str(tmp_path), request.param)


@pytest.fixture
def scattered(spark, tmp_path):
    """Return a fragmented ledger: topic 'busy' has six files across two batches, topic 'calm' has one file."""
    ledger = Ledger(spark, str(tmp_path), partition_by="topic")
    ledger.append(
        spark.range(0, 30, numPartitions=3).selectExpr(
            "if(id = 0, 'calm', 'busy') AS topic", "id"
        )
    )
    ledger.append(
        spark.range(30, 60, numPartitions=3).selectExpr("'busy' AS topic", "id")
    )
    return ledger


def test_batch_append_is_idempotent_and_earlier_versions_stay_readable(spark, ledger):
    ledger.append(spark.range(2), batch=1)
    ledger.append(spark.range(1), batch=2)
    assert to_multiset(ledger.append(spark.range(9), batch=1)) == to_multiset(
        [(0,), (1,)]
    )
    assert to_multiset(ledger.read()) == to_multiset([(0, 1), (1, 1), (0, 2)])
    assert to_multiset(ledger.read(last=1)) == to_multiset([(0, 1), (1, 1)])
    with pytest.raises(ValueError, match="expects batch 3"):
        ledger.append(spark.range(1), batch=4)


def test_failed_append_is_not_committed_and_can_be_retried(spark, ledger):
    ledger.append(spark.range(1))
    with pytest.raises(Exception, match="made-up fault"):
        ledger.append(spark.range(3).union(with_injected_failure(spark.range(3))))
    assert list(ledger.batches()) == [1]
    ledger.append(spark.range(5, 6))
    assert to_multiset(ledger.read()) == to_multiset([(0, 1), (5, 2)])


def test_schema_evolution_does_not_rewrite_existing_files(spark, ledger):
    ledger.append(spark.range(1))
    files_before = list_data_files(ledger.path)
    evolved_df = spark.range(1, 2).selectExpr("'web' AS channel", "id")
    with pytest.raises(ValueError, match="columns"):
        ledger.append(evolved_df)
    with pytest.raises(ValueError, match="id is bigint"):
        ledger.append(spark.sql("SELECT 'one' AS id"), evolve=True)

    ledger.append(evolved_df, evolve=True)
    assert to_multiset(ledger.read().select("id", "channel")) == to_multiset(
        [(0, None), (1, "web")]
    )
    assert files_before.items() <= list_data_files(ledger.path).items()


def test_append_unseen_deduplicates_across_batches_including_null_dates(spark, ledger):
    day, schema = date(2023, 1, 1), "id int, day date"
    ledger.append_unseen(
        create_local_dataframe(spark, [(1, day), (1, day), (2, None)], schema),
        None,
        ["id"],
        "day",
    )
    new_df = ledger.append_unseen(
        create_local_dataframe(spark, [(1, day), (2, None), (3, day)] * 2, schema),
        None,
        ["id"],
        "day",
    )
    assert to_multiset(new_df) == to_multiset([(3, day)])
    assert ledger.read().count() == 3


def test_compaction_merges_small_files_and_skips_compact_partitions(scattered):
    expected_rows = to_multiset(scattered.read())
    first_batch = to_multiset(scattered.read(last=1))
    compact_folder = next(
        folder for folder in scattered.file_sizes() if folder.partition == "topic=calm"
    )

    assert scattered.compact() == 1
    assert [len(sizes) for sizes in scattered.file_sizes().values()] == [1, 1]
    assert compact_folder in scattered.file_sizes()
    assert (to_multiset(scattered.read()), to_multiset(scattered.read(last=1))) == (
        expected_rows,
        first_batch,
    )
    assert len(scattered.superseded_folders()) == 2
    assert scattered.compact() == 0


def test_auto_numbered_batches_trigger_auto_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tarnhouse.storage.ledger.COMPACT_EVERY", 3)
    ledger = Ledger(spark, str(tmp_path))
    assert [ledger.append(spark.range(count)).count() for count in (1, 2, 3)] == [
        1,
        2,
        3,
    ]
    assert list(map(len, ledger.file_sizes().values())) == [1]


def test_compaction_uses_target_file_size(scattered):
    expected_rows = to_multiset(scattered.read())
    max_file_bytes = max(map(max, scattered.file_sizes().values()))
    scattered.compact(target_bytes=3 * max_file_bytes)
    assert sorted(map(len, scattered.file_sizes().values())) == [1, 2]
    assert to_multiset(scattered.read()) == expected_rows


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(scattered, monkeypatch):
    def failing_save(*args, **kwargs):
        raise InterruptedError

    expected_rows = to_multiset(scattered.read())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StateFile, "save", failing_save)
        scattered.compact()
    assert to_multiset(scattered.read()) == expected_rows
    assert scattered.compact() == 1
    assert to_multiset(scattered.read()) == expected_rows
