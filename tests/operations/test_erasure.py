"""Tests for customer erasure. All customer data is synthetic."""

from datetime import datetime

import pytest

from tarnhouse.operations.erasure import erase_customers
from tarnhouse.plans.bronze import ingest_folder, create_scratch_lake
from tarnhouse.plans.silver import refresh_silver
from tarnhouse.plans.updates import live_job, merge_corrections, merge_sales_export
from tarnhouse.session import create_local_dataframe
from tarnhouse.sources.feed import FEED_SCHEMA
from tarnhouse.storage.lake import TableBuild
from tests import shop
from tests.support import to_multiset, list_data_files, read_stored_rows

ERASED_KEY = 987654321


@pytest.fixture
def filled(spark, lake):
    customer_rows = [
        (1, "Keeper", None),
        (ERASED_KEY, "Leaver", True),
        (ERASED_KEY, "Leaver too", False),
    ]
    customer_df = create_local_dataframe(
        spark, customer_rows, "CustomerKey int, LastName string, EraseRequested boolean"
    )
    sales_rows = [
        (1, "A", None),
        (ERASED_KEY, "B", f"{ERASED_KEY},B"),
        (None, "C", None),
    ]
    sales_df = create_local_dataframe(
        spark, sales_rows, "customer_key bigint, order_number string, raw_record string"
    )
    lake.bronze.publish({"customer": TableBuild(customer_df)})
    lake.silver.publish(
        {"sales": TableBuild(sales_df), "calendar": TableBuild(spark.range(1))}
    )
    lake.reports.publish(
        {
            "identities": TableBuild(
                spark.sql(f"SELECT 1 AS customer_key, {ERASED_KEY} AS master_key")
            )
        }
    )
    return lake


def dump_stored_values(folder):
    return str(read_stored_rows(folder))


def test_erasure_purges_all_files_and_is_idempotent(filled, tmp_path):
    log_df = erase_customers(filled).drop("execution_ts")
    expected = [
        ("Bronze", "customer", 3, 2, 1, 1),
        ("Silver", "sales", 3, 1, 3, 1),
        ("Reports", "identities", 1, 0, 0, 0),
    ]
    assert to_multiset(log_df) == to_multiset(expected)
    assert to_multiset(filled.silver.read("sales")) == to_multiset(
        [(1, "A", None), (None, "B", None), (None, "C", None)]
    )

    stored_values = dump_stored_values(tmp_path)
    assert (
        "Keeper" in stored_values
        and "Leaver" not in stored_values
        and str(ERASED_KEY) not in stored_values
    )
    assert erase_customers(filled).filter("rows_affected > 0").isEmpty()


def test_erasure_casts_keys_like_silver_and_skips_unaffected_tables(
    spark, filled, tmp_path
):
    key_literals = {
        "whole": f"{ERASED_KEY}L",
        "inexact": f"{ERASED_KEY}D",
        "text": f"' 0{ERASED_KEY}.0'",
    }
    key_literals |= {"other": "'C-1'"}
    filled.bronze.publish(
        {
            table: TableBuild(spark.sql(f"SELECT {key} AS CustomerKey"))
            for table, key in key_literals.items()
        }
    )
    unaffected_files = list_data_files(tmp_path / "lake/bronze/path/other")
    erase_customers(filled)
    assert [filled.bronze.read(table).first()[0] for table in key_literals] == [
        None,
        None,
        None,
        "C-1",
    ]
    assert unaffected_files.items() <= list_data_files(tmp_path).items()


def test_erasure_covers_merged_and_streaming_tables_and_survives_refresh(
    spark, lake, tmp_path
):
    def make_feed_df(*payloads):
        timestamp = datetime(2023, 1, len(payloads))
        rows = [
            (hash(payload), "sales", 0, 0, timestamp, timestamp, 1, payload)
            for payload in payloads
        ]
        return create_local_dataframe(spark, rows, FEED_SCHEMA)

    extra_lines = {
        "Customer": [f"{ERASED_KEY},Leaver,,,true"],
        "Sales Data 2021": [
            f"2021-05-01,X,1,{ERASED_KEY},1,1,1",
            "2021-05-01,Y,1,1.0,1,1,1",
        ],
    }
    ingest_folder(
        lake, shop.write_exports(tmp_path / "exports", extra_lines), shop.PREFIX
    )
    refresh_silver(lake, ["sales", "product"])
    feed_df = make_feed_df(
        f"2023-01-01,Z,1,{ERASED_KEY},1,5",
        f"cut,off,,{ERASED_KEY}",
        "2023-01-01,K,1,1,1,5",
    )
    for batch_df in (feed_df, make_feed_df("2023-01-02,L,1,1,1,5")):
        merge_corrections(lake, batch_df)
    merge_sales_export(lake, lake.bronze.read("sales_data_2021"))
    for table in ("bronze_feed", "sales"):
        live_job(lake, table).replay(feed_df, batches=1)

    erase_customers(lake)
    refresh_silver(lake, ["sales"])
    assert str(ERASED_KEY) not in dump_stored_values(tmp_path / "lake")
    assert to_multiset(
        live_job(lake, "sales").read().select("order_number", "customer_key")
    ) == to_multiset([("Z", None), ("K", 1)])
    assert ("2023-01-01,Z,1,,1,5",) in to_multiset(
        live_job(lake, "bronze_feed").read().select("payload")
    )
    merged_df = (
        merge_corrections(lake, feed_df)
        .filter("order_number > 'D'")
        .select("order_number", "customer_key")
    )
    assert to_multiset(merged_df) == to_multiset(
        [("X", None), ("Y", 1), ("Z", None), ("K", 1), ("L", 1)]
    )


def test_restart_completes_erasure_after_requests_are_deleted(
    filled, tmp_path, monkeypatch
):
    def publish_then_fail(builds):
        monkeypatch.undo()
        filled.bronze.publish(builds)
        raise InterruptedError

    monkeypatch.setattr(filled.bronze, "publish", publish_then_fail)
    with pytest.raises(InterruptedError):
        erase_customers(filled)
    assert "Leaver" in dump_stored_values(tmp_path)

    erase_customers(filled)
    assert "Leaver" not in dump_stored_values(tmp_path)


def test_erasure_raises_for_files_outside_lake(spark, awkward_folder):
    with pytest.raises(ValueError, match="outside the lake"):
        erase_customers(create_scratch_lake(spark, awkward_folder))
