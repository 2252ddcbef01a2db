"""Verify that small incremental loads read and write only the affected files."""

from datetime import date, datetime

import pytest

from tarnhouse.incremental.corrections import CorrectedSales
from tarnhouse.incremental.prices import PriceHistory, PriceList
from tarnhouse.incremental.sales import SalesHistory
from tarnhouse.plans.silver import EXPORT_SCHEMA, parse_order_lines
from tarnhouse.quality.quarantine import quarantine_messages
from tarnhouse.session import create_local_dataframe
from tarnhouse.sources.feed import FEED_SCHEMA, parse_price_changes, well_formed_sales
from tarnhouse.storage.ledger import Ledger
from tarnhouse.storage.table import PartitionedTable
from tarnhouse.streaming.gold import LiveProductPerformance
from tarnhouse.streaming.silver import LatestPrices, SilverSales
from tests.support import to_multiset, list_data_files


def make_export_df(spark, **order_dates):
    return create_local_dataframe(
        spark,
        [(order, 1, day, 1, 1, 1, "1") for order, day in order_dates.items()],
        EXPORT_SCHEMA,
    )


def make_sales_message_df(spark, payload):
    timestamp = datetime(2023, 1, 1)
    return create_local_dataframe(
        spark, [(1, "sales", 0, 0, timestamp, timestamp, 1, payload)], FEED_SCHEMA
    )


def test_late_data_appends_files_only_to_partitions_with_new_rows(spark, tmp_path):
    history = SalesHistory(spark, str(tmp_path))
    history.add(make_export_df(spark, A="2021-01-05", B="2021-02-05"))
    files_before = list_data_files(tmp_path)

    for _ in range(2):
        history.add(make_export_df(spark, A="2021-01-05", C="2/9/2021"))
        files_after = list_data_files(tmp_path)
        assert files_before.items() <= files_after.items()
        assert [path.parent.name for path in files_after.keys() - files_before] == [
            "order_month=2021-02-01"
        ]


def test_correction_moves_order_line_to_new_month_partition(spark, tmp_path):
    sales = CorrectedSales(spark, str(tmp_path))
    sales.create(
        parse_order_lines(make_export_df(spark, A="2021-01-05", B="2021-02-05"))
    )
    sales.merge(make_sales_message_df(spark, "2021-03-05,A,1,1,1,9"))

    expected = [("A", date(2021, 3, 5), "updated"), ("B", date(2021, 2, 5), "kept")]
    assert to_multiset(
        sales.read().select("order_number", "order_date", "merge_action")
    ) == to_multiset(expected)


def feed(spark, num_products, version=0):
    """Generate a sale and a price change per product, 4,000 products per day. A higher `version` updates them."""
    sent_ts_expr = (
        f"timestamp_ntz'2023-01-01 0{version}:00' + make_dt_interval(int(id DIV 4000))"
    )
    payloads = f"'sales', format_string('2023-01-01,%s,1,1,1,{version + 1}', md5(string(id))), 'prices', '1,{version}'"
    return (
        spark.range(num_products)
        .selectExpr(
            "id AS product_key",
            f"{sent_ts_expr} AS sent_ts",
            f"stack(2, {payloads}) AS (topic, payload)",
        )
        .selectExpr("*", "xxhash64(*) AS message_id", "sent_ts AS arrived_ts")
        .selectExpr("*", "0L AS partition_id", "0L AS message_offset")
    )


def make_products_df(spark):
    return spark.range(40_000).selectExpr(
        "id AS product_key",
        "'' AS product_sku",
        "1BD AS product_price",
        "'' AS model_name",
        "'' AS product_category",
    )


def in_price_list(spark, path, messages, batch):
    prices = PriceList(spark, path)
    if batch:
        return prices.upsert(messages)
    return prices.create(
        parse_price_changes(messages).selectExpr(
            "*", "md5(string(product_key)) AS product_sku"
        )
    )


def in_corrected_sales(spark, path, messages, batch):
    sales = CorrectedSales(spark, path)
    return sales.merge(messages) if batch else sales.create(well_formed_sales(messages))


def make_stream_loader(job_factory):
    return lambda spark, path, messages, batch: (job := job_factory(spark, path)).apply(
        job.prepare(messages), batch
    )


LOADERS = {
    "price list": in_price_list,
    "price history": lambda spark, path, messages, batch: PriceHistory(
        spark, path
    ).load(messages),
    "corrected sales": in_corrected_sales,
    "silver sales": make_stream_loader(SilverSales),
    "latest prices": make_stream_loader(LatestPrices),
    "product performance": make_stream_loader(
        lambda spark, path: LiveProductPerformance(spark, path, make_products_df(spark))
    ),
}


@pytest.fixture(scope="module")
def files_read():
    """Track the input files of every `PartitionedTable` and `Ledger` scan."""
    scanned_files = set()

    def track_input_files(scan):
        def wrapper(*args):
            df = scan(*args)
            scanned_files.update(df.inputFiles())
            return df

        return wrapper

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(
            PartitionedTable, "read", track_input_files(PartitionedTable.read)
        )
        monkeypatch.setattr(Ledger, "_scan", track_input_files(Ledger._scan))
        yield scanned_files


@pytest.mark.parametrize("table", LOADERS)
def test_incremental_load_io_scales_sublinearly_with_history(
    small_buckets, tmp_path, files_read, ahead, table
):
    def measure_io_bytes(table, history_size):
        folder = tmp_path / f"{table.replace(' ', '_')}_{history_size}"
        LOADERS[table](small_buckets, str(folder), feed(small_buckets, history_size), 0)
        files_before = list_data_files(folder)
        files_read.difference_update(path.as_uri() for path in files_before)
        LOADERS[table](small_buckets, str(folder), feed(small_buckets, 1, version=1), 1)
        touched_files = [
            path
            for path in list_data_files(folder)
            if path not in files_before or path.as_uri() in files_read
        ]
        return sum(path.stat().st_size for path in touched_files)

    small_table_io, large_table_io = ahead(
        lambda table: [measure_io_bytes(table, size) for size in (4000, 40_000)]
    )
    assert 0 < large_table_io < 3 * small_table_io


def test_quarantine_is_idempotent(spark, tmp_path):
    quarantine = Ledger(spark, str(tmp_path))
    added_counts = [
        quarantine_messages(quarantine, make_sales_message_df(spark, "cut,off")).count()
        for _ in range(2)
    ]
    assert added_counts == [1, 0]
    assert to_multiset(quarantine.read().select("reason", "payload")) == to_multiset(
        [("field_count", "cut,off")]
    )
