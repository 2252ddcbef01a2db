"""Streaming updates from the feed to the daily run's Silver tables: sales, returns and the product dimension.

Each table is hash-bucketed in every format, so that a batch rewrites only the affected buckets. Changes from the feed
are also persisted in a separate change table. This prevents a late or duplicate message from overwriting a newer one,
and allows all changes to be replayed after a daily run rebuilds the table from its exports.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.periods import month_start
from tarnhouse.operators.conform import sum_by_key, latest_per_key, cast_columns
from tarnhouse.operators.skew import skew_join
from tarnhouse.plans.gold import returns_totals
from tarnhouse.plans.silver import LINE_KEY, SALES_COLUMNS
from tarnhouse.session import run_in_parallel
from tarnhouse.sources.feed import (
    MESSAGE_ORDER,
    parse_returns,
    parse_price_changes,
    well_formed_sales,
)
from tarnhouse.storage.scratch import materialize
from tarnhouse.storage.table import BucketedTable

_PER_TERRITORY, _PER_MONTH = range(2)
_AGGREGATION_KEYS = ("product_key", "shelf", "territory_key", "month")
_PRICE_COLUMNS = ("product_cost", "product_price")
_RETURN_COLUMNS = ("product_key", "return_date", "return_quantity")


class StreamingSilverTable(ABC):
    """A Silver table at `<folder>/<format>`, bucketed by `keys`. Every write records its batch ID."""

    keys: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str, file_formats: Sequence[str]):
        self.spark = spark
        self.folder = folder
        self._copies = [
            BucketedTable(spark, f"{folder}/{fmt}", self.keys, file_format=fmt)
            for fmt in file_formats
        ]
        self._memory = BucketedTable(
            spark, f"{folder}/changes", self.keys, file_format=file_formats[0]
        )

    def start_from(self, snapshot_df: DataFrame) -> None:
        """Overwrite the table with a daily run's snapshot, replaying all feed changes received so far."""
        df = snapshot_df
        batch = self._memory.next_batch() - 1
        if self._memory.exists():
            df = self._merged(
                snapshot_df, cast_columns(self._memory.read(), dict(snapshot_df.dtypes))
            )
        primary, *replicas = self._copies
        primary.replace(df, batch=batch)
        for replica in replicas:
            replica.copy_from(primary, batch)
        self._count_all(primary.read(), batch)

    def apply(self, messages: DataFrame, batch: int) -> None:
        """Apply a micro-batch of feed messages. A retry completes any writes left by an interrupted attempt."""
        primary = self._copies[0]
        changes = cast_columns(
            self._remember(messages, batch), dict(primary.read(partitions=()).dtypes)
        )
        # Deltas are computed against the existing rows, so update the totals before overwriting those rows.
        self._count_changes(primary, changes, batch)
        run_in_parallel(
            self.spark,
            lambda table: self._merge_into(table, changes, batch),
            self._copies,
        )

    def _merge_into(self, table: BucketedTable, changes: DataFrame, batch: int) -> None:
        if batch >= table.next_batch() and (partitions := table.partitions_of(changes)):
            table.replace(
                self._merged(table.read(partitions), changes), partitions, batch
            )

    @abstractmethod
    def _remember(self, messages: DataFrame, batch: int) -> DataFrame:
        """Persist the batch's updates for this table and return the changes to apply. Must be idempotent."""

    @abstractmethod
    def _merged(self, existing_df: DataFrame, changes: DataFrame) -> DataFrame:
        """Return `existing_df` with `changes` applied."""

    def _count_all(self, df: DataFrame, batch: int) -> None:
        """Recompute the table's running totals, if it has any."""

    def _count_changes(
        self, table: BucketedTable, changes: DataFrame, batch: int
    ) -> None:
        """Update the table's running totals, if it has any, with the deltas from the pending changes."""


class _UpsertTable(StreamingSilverTable):
    """A table that applies only the latest message for each key."""

    @abstractmethod
    def _offers(self, messages: DataFrame) -> DataFrame:
        """Extract the keys, new values and MESSAGE_ORDER columns from the messages for this table."""

    def _remember(self, messages: DataFrame, batch: int) -> DataFrame:
        incoming_df = materialize(
            latest_per_key(self._offers(messages), self.keys, MESSAGE_ORDER)
        )
        self._memory.accumulate(
            incoming_df,
            lambda versions: latest_per_key(versions, self.keys, MESSAGE_ORDER),
            batch,
        )
        latest_df = self._memory.read(self._memory.partitions_of(incoming_df))
        return materialize(
            latest_df.join(incoming_df, [*self.keys, "message_id"], "left_semi")
        )


class StreamingSalesTable(_UpsertTable):
    """Order lines. A message replaces all lines with the same key, or deletes them if its quantity is 0."""

    keys = LINE_KEY

    def __init__(self, spark: SparkSession, folder: str, file_formats: Sequence[str]):
        super().__init__(spark, folder, file_formats)
        self._totals = BucketedTable(
            spark, f"{folder}/totals", ["product_key"], "shelf", file_formats[0]
        )

    def totals_per_territory(self) -> DataFrame:
        """Return `units` and `orders` per `product_key` and `territory_key`."""
        return self._read_totals(_PER_TERRITORY, "territory_key")

    def totals_per_month(self) -> DataFrame:
        """Return `units` and `orders` per `product_key` and `month`."""
        return self._read_totals(_PER_MONTH, "month")

    def _offers(self, messages: DataFrame) -> DataFrame:
        return well_formed_sales(messages).select(*SALES_COLUMNS, *MESSAGE_ORDER)

    def _merged(self, existing_df: DataFrame, changes: DataFrame) -> DataFrame:
        unmatched_df = skew_join(
            existing_df, changes.select(*LINE_KEY), LINE_KEY, "left_anti", SALES_COLUMNS
        )
        return unmatched_df.select(*existing_df.columns).unionByName(
            _drop_cancelled_lines(changes), allowMissingColumns=True
        )

    def _merge_into(self, table: BucketedTable, changes: DataFrame, batch: int) -> None:
        table.revise(
            changes,
            LINE_KEY,
            lambda _, incoming_df: _drop_cancelled_lines(incoming_df),
            batch,
        )

    def _count_all(self, df: DataFrame, batch: int) -> None:
        self._totals.replace(_aggregate_deltas(_movements(df, 1)), batch=batch)

    def _count_changes(
        self, table: BucketedTable, changes: DataFrame, batch: int
    ) -> None:
        replaced_df = table.matching(changes, LINE_KEY)
        deltas = _movements(_drop_cancelled_lines(changes), 1).unionByName(
            _movements(replaced_df, -1)
        )
        net_deltas = materialize(sum_by_key(deltas, _AGGREGATION_KEYS))
        self._totals.revise(
            net_deltas,
            _AGGREGATION_KEYS,
            lambda existing_df, incoming_df: _aggregate_deltas(
                existing_df.unionByName(incoming_df)
            ),
            batch,
        )

    def _read_totals(self, subpartition: int, group_column: str) -> DataFrame:
        units = F.when(F.col("quantities") > 0, F.col("units"))
        return self._totals.read_shelves(subpartition).select(
            "product_key", group_column, units.alias("units"), "orders"
        )


class StreamingProductsTable(_UpsertTable):
    """The product dimension. A message updates cost and price on all rows of its product, and duplicates are dropped.

    Withdrawals and unknown products are ignored, since historical order lines still reference their products.
    """

    keys = ("product_key",)

    def _offers(self, messages: DataFrame) -> DataFrame:
        return parse_price_changes(messages).filter("product_price IS NOT NULL")

    def _merged(self, existing_df: DataFrame, changes: DataFrame) -> DataFrame:
        joined_df = skew_join(
            existing_df,
            changes.select(*self.keys, F.struct(*_PRICE_COLUMNS).alias("new")),
            self.keys,
            "left",
        )
        repriced_df = joined_df.withColumns(
            {name: F.coalesce(f"new.{name}", name) for name in _PRICE_COLUMNS}
        )
        return repriced_df.select(*existing_df.columns).distinct()


class StreamingReturnsTable(StreamingSilverTable):
    """Product returns. Each well-formed message adds one row, even if redelivered. Messages carry no territory."""

    keys = ("return_date",)

    def __init__(self, spark: SparkSession, folder: str, file_formats: Sequence[str]):
        super().__init__(spark, folder, file_formats)
        self._totals = BucketedTable(
            spark, f"{folder}/totals", ["product_key"], file_format=file_formats[0]
        )

    def totals(self) -> DataFrame:
        """Return `units_returned` and `return_count` per `product_key`."""
        return self._totals.read()

    def start_from(self, snapshot_df: DataFrame) -> None:
        # The type inferred from an export may be too narrow for the feed's keys.
        super().start_from(cast_columns(snapshot_df, {"product_key": "bigint"}))

    def _remember(self, messages: DataFrame, batch: int) -> DataFrame:
        columns = ["message_id", *_RETURN_COLUMNS]
        first_batch = F.min("batch").alias("batch")
        incoming_df = materialize(
            parse_returns(messages)
            .filter("well_formed")
            .select(*columns, F.lit(batch).alias("batch"))
        )
        self._memory.accumulate(
            incoming_df,
            lambda deliveries: deliveries.groupBy(*columns).agg(first_batch),
            batch,
        )
        return self._memory.read(self._memory.partitions_of(incoming_df)).filter(
            F.col("batch") == batch
        )

    def _merged(self, existing_df: DataFrame, changes: DataFrame) -> DataFrame:
        return existing_df.unionByName(
            changes.select(*_RETURN_COLUMNS), allowMissingColumns=True
        )

    def _count_all(self, df: DataFrame, batch: int) -> None:
        self._totals.replace(returns_totals(df), batch=batch)

    def _count_changes(
        self, table: BucketedTable, changes: DataFrame, batch: int
    ) -> None:
        self._totals.accumulate(
            returns_totals(changes),
            lambda totals: sum_by_key(totals, ["product_key"]),
            batch,
        )


def _drop_cancelled_lines(changes: DataFrame) -> DataFrame:
    return changes.filter("order_quantity != 0").select(*SALES_COLUMNS)


def _movements(order_lines: DataFrame, sign: int) -> DataFrame:
    """Compute each order line's signed deltas for its product's territory and monthly totals.

    Lines and non-null quantities are also counted: a total is dropped if it has no lines, and is null rather than 0
    if it has no quantities.
    """
    subpartition = F.col("shelf")
    signed_count = F.lit(sign).cast("bigint")
    return order_lines.withColumn(
        "shelf", F.explode(F.lit([_PER_TERRITORY, _PER_MONTH]))
    ).select(
        "product_key",
        "shelf",
        F.when(subpartition == _PER_TERRITORY, F.col("territory_key")).alias(
            "territory_key"
        ),
        F.when(subpartition == _PER_MONTH, month_start("order_date")).alias("month"),
        signed_count.alias("lines"),
        F.nvl2("order_quantity", signed_count, F.lit(0)).alias("quantities"),
        F.nvl2("order_number", signed_count, F.lit(0)).alias("orders"),
        (signed_count * F.col("order_quantity")).alias("units"),
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    return sum_by_key(deltas, _AGGREGATION_KEYS).filter("lines != 0")
