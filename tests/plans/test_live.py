"""Tests for the streaming pipeline on the sample shop. All messages, including malformed ones, are synthetic."""

from datetime import date, datetime

import pytest

from tarnhouse import Lake
from tarnhouse.lineage.tables import run_lineage
from tarnhouse.operations.audit import run_audit
from tarnhouse.operations.erasure import erase_customers
from tarnhouse.plans.bronze import ingest_folder
from tarnhouse.plans.daily import DAILY_CSV
from tarnhouse.plans.gold import refresh_gold
from tarnhouse.plans.live import StreamingPipeline, run_streaming_pipeline
from tarnhouse.plans.silver import SilverView, refresh_silver
from tarnhouse.plans.updates import archive_bronze_feed, merge_corrections
from tarnhouse.session import create_local_dataframe
from tarnhouse.sources.feed import FEED_SCHEMA, FEED_TYPES
from tarnhouse.storage.formats import PATH_ONLY, Formats
from tarnhouse.streaming.followers import StreamingSalesTable
from tarnhouse.streaming.job import read_file_stream
from tests import shop
from tests.faults import count_restarts, fail_before_second_commit
from tests.support import (
    to_multiset,
    get_data_folder,
    list_data_files,
    read_stored_rows,
)


def make_message(message_id, topic, product_key, payload):
    sent_at = datetime(2023, 1, message_id)
    return message_id, topic, 0, message_id, sent_at, sent_at, product_key, payload


RETURN_MESSAGE = make_message(
    5, "returns", 2, '{"return_date": "2023-01-05", "return_quantity": 4}'
)
MALFORMED_MESSAGE = make_message(6, "sales", 1, "cut off")
FIRST_BATCH = [
    make_message(3, "sales", 1, "2020-01-31,A,1,1,1,3"),
    make_message(4, "sales", 2, "2023-01-04,E,1,2,1,1"),
    make_message(9, "prices", 1, "5,10"),
    RETURN_MESSAGE,
    MALFORMED_MESSAGE,
]
SECOND_BATCH = [
    make_message(1, "sales", 1, "2020-01-31,A,1,1,1,99"),
    make_message(2, "prices", 1, "1,1"),
    make_message(10, "sales", 3, "2020-04-01,B,1,2,1,0"),
    make_message(11, "prices", 2, None),
    make_message(12, "prices", 2, "free"),
    make_message(13, "returns", 2, '{"return_quantity": 4'),
    make_message(14, "returns", 1, "{}"),
    RETURN_MESSAGE,
    MALFORMED_MESSAGE,
]
EXPECTED_GOLD = {
    "product_performance": [
        (1, "Dome", "Camping", 30, 3, 2),
        (2, "Dome", "Camping", 60.75, 3, 3),
        (4, "Rope", None, 21, 7, 0),
    ],
    "territory_performance": [("North", "Arland", "East", 90.75, 6, 5)],
    "monthly_finance_performance": [
        (None, None, 21, 0),
        (2020, "January", 30, 1),
        (2021, "January", 40.5, 2),
        (2022, "February", None, 1),
        (2023, "January", 20.25, 1),
    ],
    "returns_performance": [("Camping", "Dome", 9, 4)],
}


def build_lake(lake, folder):
    ingest_folder(
        lake, shop.write_exports(folder / "exports"), shop.PREFIX, csv=DAILY_CSV
    )
    refresh_silver(lake)
    refresh_gold(lake)


def send_messages(lake, folder, messages):
    create_local_dataframe(lake.spark, messages, FEED_SCHEMA).write.parquet(
        f"{folder}/inbox", "append"
    )


def run_live_stream(lake, folder, *batches):
    for messages in batches:
        send_messages(lake, folder, messages)
    run_streaming_pipeline(
        lake,
        read_file_stream(lake.spark, f"{folder}/inbox", FEED_SCHEMA, files_per_batch=1),
        f"{folder}/progress",
    )


def assert_up_to_date(lake):
    for table, expected_rows in EXPECTED_GOLD.items():
        assert (
            to_multiset(lake.gold.read(table))
            == to_multiset(lake.spark.table(lake.gold.catalog_name(table)))
            == to_multiset(expected_rows)
        )
    silver = lake.silver.current()
    for table in ("sales", "returns", "product"):
        path_df = silver.read(table)
        catalog_df = lake.spark.table(lake.silver.catalog_name(table))
        assert (
            to_multiset(path_df)
            == to_multiset(catalog_df)
            == to_multiset(silver.read_catalog(table))
        )
        assert path_df.inputFiles()[0].endswith(".parquet") and catalog_df.inputFiles()[
            0
        ].endswith(".orc")


def test_stream_updates_all_layers_and_survives_refreshes(lake, tmp_path):
    build_lake(lake, tmp_path)
    columns_by_table = {
        table: lake.silver.read(table).columns for table in lake.silver.names()
    }
    run_live_stream(lake, tmp_path, FIRST_BATCH)
    # A new namespace has no databases, which simulates a new process without a metastore.
    lake = Lake(lake.spark, lake.root, namespace=f"{lake.namespace}_later")
    run_live_stream(lake, tmp_path, SECOND_BATCH)
    assert_up_to_date(lake)
    assert {
        table: lake.silver.current().read_as_stored(table).columns
        for table in columns_by_table
    } == columns_by_table
    assert (date(2023, 1, 5), None, 2, 4) in to_multiset(lake.silver.read("returns"))

    pipeline = StreamingPipeline(lake)
    assert [
        to_multiset(copy.read().select(*FEED_TYPES)) for copy in pipeline.copies
    ] == [to_multiset(FIRST_BATCH + SECOND_BATCH)] * 2
    expected_quarantine = [
        (6, "field_count"),
        (12, "cost_and_price"),
        (13, "json_object"),
    ]
    assert to_multiset(
        pipeline.quarantine.read().select("message_id", "reason")
    ) == to_multiset(expected_quarantine)

    streamed_gold = lake.gold.current()
    refreshed_gold = refresh_gold(lake)
    assert_up_to_date(lake)
    for table in EXPECTED_GOLD:
        assert streamed_gold.sources(table) == refreshed_gold.sources(table)
        assert (
            streamed_gold.schema(table).simpleString()
            == refreshed_gold.schema(table).simpleString()
        )

    refresh_silver(lake)
    assert to_multiset(refresh_gold(lake).read("returns_performance")) == to_multiset(
        shop.GOLD["returns_performance"]
    )
    assert lake.spark.table(lake.silver.catalog_name("returns")).count() == 3
    run_live_stream(lake, tmp_path)
    assert_up_to_date(lake)


def test_maintenance_jobs_support_streaming_tables(lake, tmp_path):
    build_lake(lake, tmp_path)
    run_live_stream(lake, tmp_path, FIRST_BATCH + SECOND_BATCH)
    erase_customers(lake)
    assert not [
        row
        for row in read_stored_rows(tmp_path / "lake")
        if str(row.get("customer_key")) == "2"
    ]
    archive_bronze_feed(lake, datetime(2023, 1, 5))
    assert StreamingPipeline(lake).read().filter("topic = 'sales'").count() == 3

    assert_up_to_date(lake)
    assert {row.processing_status for row in run_audit(lake).collect()} == {"SUCCESS"}
    feed_edges = run_lineage(lake).filter("source_table = 'feed_messages'").collect()
    assert sorted(edge.target_table for edge in feed_edges) == [
        "product",
        "returns",
        "sales",
    ]
    with pytest.raises(ValueError, match="through its feed"):
        merge_corrections(
            lake, create_local_dataframe(lake.spark, FIRST_BATCH, FEED_SCHEMA)
        )
    with pytest.raises(ValueError, match="keeps the formats"):
        run_live_stream(Lake(lake.spark, lake.root, PATH_ONLY), tmp_path)


def test_small_batch_rewrites_few_silver_files(small_buckets, tmp_path):
    sales_table = StreamingSalesTable(small_buckets, str(tmp_path), ["parquet"])
    sales_table.start_from(
        SilverView(small_buckets, get_data_folder("sf0.01")).read("sales")
    )
    files_before = list_data_files(tmp_path / "parquet")
    sales_table.apply(
        create_local_dataframe(small_buckets, FIRST_BATCH, FEED_SCHEMA), batch=0
    )
    assert (
        len(files_before) > 10
        and 1
        <= len(list_data_files(tmp_path / "parquet").items() - files_before.items())
        <= 2
    )


def test_unsupported_formats_are_rejected_before_writing(lake, tmp_path):
    send_messages(lake, tmp_path, FIRST_BATCH)
    with pytest.raises(ValueError, match="delta"):
        run_live_stream(Lake(lake.spark, lake.root, Formats("delta")), tmp_path)
    assert not (tmp_path / "lake").exists() and not (tmp_path / "progress").exists()


def test_restarts_after_partial_batch_writes_create_no_duplicates(
    lake, tmp_path, monkeypatch
):
    build_lake(lake, tmp_path)
    for messages in (SECOND_BATCH, FIRST_BATCH):
        send_messages(lake, tmp_path, messages)
    fail_before_second_commit(monkeypatch)
    assert count_restarts(lambda: run_live_stream(lake, tmp_path), most=20) >= 5
    assert_up_to_date(lake)
