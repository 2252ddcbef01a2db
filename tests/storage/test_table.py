import pytest
from pyspark.sql import functions as F

from tarnhouse.operators.conform import sum_by_key
from tarnhouse.session import create_local_dataframe
from tarnhouse.storage.table import NULL_PARTITION_ID, BucketedTable, PartitionedTable
from tests.support import (
    to_multiset,
    with_injected_failure,
    count_shuffled_rows,
    list_data_files,
)

ROWS = [(1, 10), (2, 20), (None, 30)]


def make_df(spark, rows):
    return create_local_dataframe(spark, rows, "part int, amount bigint")


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), F.col("part"))
    table.replace(make_df(spark, ROWS))
    return table


def test_replace_writes_only_target_partitions(table):
    files_before = list_data_files(table.path)
    table.replace(table.read([1]).withColumn("amount", F.col("amount") + 1), [1])
    assert to_multiset(table.read()) == to_multiset([(1, 11), *ROWS[1:]])
    assert files_before.items() <= list_data_files(table.path).items()
    assert len(list_data_files(table.path)) == len(files_before) + 1


def test_emptied_partition_does_not_return_stale_rows(spark, table):
    table.replace(make_df(spark, [(1, 11), (2, 21)]), [1, 2])
    table.replace(make_df(spark, [(2, 22)]), [1, 2])
    assert to_multiset(table.read()) == to_multiset([(2, 22), (None, 30)])
    assert table.partitions() == {2, NULL_PARTITION_ID}
    table.replace(make_df(spark, [(1, 13)]))
    assert to_multiset(table.read()) == to_multiset([(1, 13)])


def test_failed_replace_leaves_table_unchanged(spark, table):
    with pytest.raises(Exception, match="made-up fault"):
        table.replace(with_injected_failure(table.read()))
    with pytest.raises(Exception, match="outside the replaced partitions"):
        table.replace(make_df(spark, [(2, 0)]), [1])
    assert to_multiset(table.read()) == to_multiset(ROWS)


def test_accumulate_is_idempotent_per_batch(spark, table):
    for batch_id in (0, 1, 1, 0):
        table.accumulate(
            make_df(spark, [(None, 1), (3, 1)]),
            lambda df: sum_by_key(df, ["part"]),
            batch_id,
        )
    assert to_multiset(table.read()) == to_multiset(
        [(1, 10), (2, 20), (None, 32), (3, 2)]
    )


def test_bucket_count_scales_with_table_size_and_is_persisted(small_buckets, tmp_path):
    def open_table():
        return BucketedTable(small_buckets, str(tmp_path), ["id"], shelf="id % 2")

    large_df = small_buckets.range(30_000).selectExpr("id", "xxhash64(id) AS amount")
    open_table().accumulate(
        small_buckets.range(9).selectExpr("id", "0L AS amount"), lambda df: df, 0
    )
    assert open_table().buckets() == 1
    for _ in range(2):
        open_table().accumulate(large_df, lambda df: sum_by_key(df, ["id"]), 1)
    assert open_table().buckets() >= 8 and to_multiset(
        open_table().read_shelves(1)
    ) == to_multiset(large_df.filter("id % 2 = 1"))

    lookup_df = large_df.filter("id = 7")
    assert (
        lookup_df.first()
        in open_table()
        .read(open_table().partitions_of(lookup_df))
        .limit(30_000 // 4)
        .collect()
    )


def test_write_with_mismatched_file_format_raises(spark, table):
    with pytest.raises(ValueError, match="stored as parquet"):
        PartitionedTable(spark, table.path, F.col("part"), "orc").replace(
            table.read([1]), [1]
        )


@pytest.mark.parametrize("keys_per_pass", [0, 12])
def test_revise_shuffles_only_changed_rows(
    as_if_large, tmp_path, monkeypatch, keys_per_pass
):
    monkeypatch.setattr("tarnhouse.storage.table.KEYS_PER_PASS", keys_per_pass)
    amounts_table = BucketedTable(as_if_large, str(tmp_path), ["id"])
    amounts_table.replace(
        as_if_large.range(3000).selectExpr("nullif(id, 0) AS id", "1L AS amount"),
        batch=0,
    )
    changed_keys = [None, *range(1, 17), 5000]
    changes_df = create_local_dataframe(
        as_if_large, [(key, 10) for key in changed_keys], "id bigint, amount bigint"
    )

    def merge_changes():
        amounts_table.revise(
            changes_df,
            ["id"],
            lambda existing_df, updates_df: sum_by_key(
                existing_df.unionByName(updates_df), ["id"]
            ),
            1,
        )

    # A bucket with more changed keys than KEYS_PER_PASS falls back to a shuffle join.
    assert (count_shuffled_rows(as_if_large, merge_changes) < 300) == (
        keys_per_pass > 0
    )
    merge_changes()
    expected = dict.fromkeys([None, *range(1, 3000)], 1)
    assert to_multiset(amounts_table.read()) == to_multiset(
        (expected | {key: expected.get(key, 0) + 10 for key in changed_keys}).items()
    )
