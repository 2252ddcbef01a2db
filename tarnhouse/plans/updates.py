"""Storage locations and entry points for the incremental and streaming tables updated between daily runs."""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from tarnhouse.incremental.corrections import CORRECTED_SALES, CorrectedSales
from tarnhouse.incremental.prices import PriceHistory, PriceList
from tarnhouse.incremental.sales import (
    SalesHistory,
    build_incremental_monthly_aggregate,
)
from tarnhouse.lineage.registry import EdgeRegistry
from tarnhouse.operations.retention import archive_feed
from tarnhouse.operators.conform import standardize_column_names
from tarnhouse.plans.live import LIVE_RUN
from tarnhouse.plans.silver import EXPORT_SCHEMA
from tarnhouse.sources.feed import FEED_SCHEMA
from tarnhouse.storage import files
from tarnhouse.storage.lake import Lake
from tarnhouse.storage.ledger import Ledger
from tarnhouse.storage.scratch import materialize
from tarnhouse.storage.table import PartitionedTable
from tarnhouse.streaming.bronze import (
    FILE_NOTIFICATION_SCHEMA,
    RECORD_SCHEMA,
    AnnouncedFiles,
    BrokerRecords,
    BronzeFeed,
)
from tarnhouse.streaming.gold import LiveProductPerformance, LiveTerritoryPerformance
from tarnhouse.streaming.job import PROGRESS_FOLDER, StreamJob
from tarnhouse.streaming.monitors import FeedQuality, SalesWindows
from tarnhouse.streaming.silver import LatestPrices, MatchedReturns, SilverSales


def merge_corrections(lake: Lake, messages: DataFrame) -> DataFrame:
    """Merge feed messages into the corrected sales table, initializing it from Silver if needed, and return it.

    Subsequent Gold and report runs read Silver with these corrections applied.
    """
    if lake.silver.current().is_streamed("sales"):
        raise ValueError(
            "the live run keeps Silver's sales, so corrections must come through its feed"
        )
    sales = CorrectedSales(
        lake.spark, f"{lake.root}/{CORRECTED_SALES}", _file_format(lake)
    )
    if not sales.exists():
        sales.create(lake.silver.read("sales"))
    sales.merge(messages)
    return sales.read()


def merge_prices(lake: Lake, messages: DataFrame) -> DataFrame:
    """Upsert feed messages into the price list, initializing it from Silver if needed, and return it."""
    prices = PriceList(
        lake.spark, f"{lake.root}/incremental/price_list", _file_format(lake)
    )
    if not prices.exists():
        prices.create(lake.silver.read("product"))
    prices.upsert(messages)
    return prices.read()


def merge_price_history(lake: Lake, messages: DataFrame) -> DataFrame:
    """Merge feed messages into the price history and return it."""
    history = PriceHistory(
        lake.spark, f"{lake.root}/incremental/price_history", _file_format(lake)
    )
    history.load(messages)
    return history.read()


def merge_sales_export(lake: Lake, export: DataFrame) -> DataFrame:
    """Add a sales export to the sales history and return the updated monthly aggregates."""
    history = SalesHistory(
        lake.spark, f"{lake.root}/incremental/sales_history", _file_format(lake)
    )
    history.add(standardize_column_names(export))
    monthly = build_incremental_monthly_aggregate(
        history, f"{lake.root}/incremental/monthly", lake.silver.read("product")
    )
    monthly.catch_up()
    return monthly.read()


def merge_lineage(lake: Lake, log: DataFrame) -> DataFrame:
    """Merge execution log entries into the lake-wide lineage table and return it."""
    registry = EdgeRegistry(
        lake.spark, f"{lake.root}/incremental/lineage", _file_format(lake)
    )
    registry.load(log)
    return registry.read()


def _file_format(lake: Lake) -> str:
    return lake.formats.file_formats()[0]


MERGES: dict[str, Callable[[Lake, DataFrame], DataFrame]] = {
    "corrections": merge_corrections,
    "prices": merge_prices,
    "price_history": merge_price_history,
    "sales_export": merge_sales_export,
    "lineage": merge_lineage,
}


class LiveTable(NamedTuple):
    """A streaming job, its input schema, and the Silver dimension tables it uses for lookups."""

    job: Callable[..., StreamJob]
    schema: str = FEED_SCHEMA
    dimensions: tuple[str, ...] = ()


LIVE_TABLES = {
    "bronze_feed": LiveTable(BronzeFeed),
    "announced_sales": LiveTable(AnnouncedFiles, FILE_NOTIFICATION_SCHEMA),
    "broker_sales": LiveTable(BrokerRecords, RECORD_SCHEMA),
    "sales": LiveTable(SilverSales),
    "prices": LiveTable(LatestPrices),
    "matched_returns": LiveTable(MatchedReturns),
    "product_performance": LiveTable(LiveProductPerformance, dimensions=("product",)),
    "territory_performance": LiveTable(
        LiveTerritoryPerformance, EXPORT_SCHEMA, ("product", "territory")
    ),
    "sales_windows": LiveTable(SalesWindows),
    "feed_quality": LiveTable(FeedQuality),
}


def live_job(lake: Lake, name: str) -> StreamJob:
    """Create a live table's streaming job with the lake's storage formats and bootstrap it from the batch runs.

    Dimensions are materialized because the job may outlive the release they were read from.
    """
    table = LIVE_TABLES[name]
    dimensions = [
        materialize(lake.silver.read(dimension)) for dimension in table.dimensions
    ]
    job = table.job(lake.spark, f"{lake.root}/live/{name}", *dimensions, lake.formats)
    job.take_over(lake.bronze)
    return job


def archive_bronze_feed(lake: Lake, cutoff: datetime) -> None:
    """Move streamed feed rows older than `cutoff` to the lake's archive, for each storage format."""
    for job in ("bronze_feed", LIVE_RUN):
        for copy in BronzeFeed(
            lake.spark, f"{lake.root}/live/{job}", lake.formats
        ).copies:
            if copy.batches():
                archive = Ledger(
                    lake.spark,
                    f"{lake.root}/archive/{job}/{copy.file_format}",
                    copy.file_format,
                    "topic",
                )
                archive_feed(copy, archive, cutoff)


def list_stored_tables(lake: Lake) -> dict[str, Ledger | PartitionedTable]:
    """Return all tables written by merge, streaming or retention jobs, keyed by path relative to the lake root."""
    tables = {}
    pending_folders = ["incremental", "live", "archive"]
    while pending_folders:
        folder = pending_folders.pop(0)
        path = f"{lake.root}/{folder}"
        if table := Ledger.stored_at(lake.spark, path) or PartitionedTable.stored_at(
            lake.spark, path
        ):
            tables[folder] = table
        elif not folder.endswith(f"/{PROGRESS_FOLDER}"):
            entries = files.list_if_present(lake.spark, path)
            pending_folders += [
                f"{folder}/{entry.name}" for entry in entries if entry.is_folder
            ]
    return tables
