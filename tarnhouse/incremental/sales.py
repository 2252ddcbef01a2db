"""Incrementally updated Silver sales and Gold aggregates that always match a full rebuild."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.periods import month_start
from tarnhouse.operators.conform import (
    sum_by_key,
    decimals_to_doubles,
    with_labels,
    union_by_name,
)
from tarnhouse.operators.joins import distinct_anti_join
from tarnhouse.plans.gold import MONTH_NAMES, monthly_figures
from tarnhouse.plans.silver import (
    EXPORTS_CTE,
    PRODUCT_CTE,
    PARSE_ORDER_LINES_SQL,
    SALES_COLUMNS,
    SilverView,
    to_export_schema,
    parse_order_lines,
    read_sales_exports,
)
from tarnhouse.sources.raw import RawTables
from tarnhouse.storage.ledger import BATCH_COLUMN, Ledger
from tarnhouse.storage.scratch import (
    discard_materialized,
    materialize,
    new_scratch_path,
)
from tarnhouse.storage.table import PartitionedTable

# Maps each stored raw text column to the column parsed from it.
_TEXT_COLUMNS = {
    "order_date_text": "order_date",
    "order_quantity_text": "order_quantity",
}


class SalesHistory:
    """Append-only Silver sales table, partitioned by order month.

    Order lines retain their raw exported text because later rows are deduplicated against it.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.lines = Ledger(spark, path, file_format, partition_by="order_month")

    def add(self, export_df: DataFrame, batch: int | None = None) -> None:
        """Append the export's new rows, writing late-arriving ones to the partition for their order month.

        Only the months present in the export are scanned, and existing files are never modified.
        """
        new_rows_df = self._unseen(to_export_schema(export_df))
        parsed_df = parse_order_lines(
            new_rows_df.withColumns(
                {text_col: F.col(name) for text_col, name in _TEXT_COLUMNS.items()}
            )
        )
        # Rebalance to stop every task from writing a small file to every month partition.
        rebalanced_df = parsed_df.withColumn(
            "order_month", month_start("order_date")
        ).hint("rebalance", "order_month")
        self.lines.append(rebalanced_df, batch)

    def _unseen(self, export_df: DataFrame) -> DataFrame:
        if not self.lines.batches():
            return export_df.distinct()
        dates_df = parse_order_lines(export_df.select("order_date").distinct())
        months = [
            row[0]
            for row in dates_df.select(month_start("order_date")).distinct().collect()
        ]
        existing_df = self.lines.read_days("order_month", months)
        existing_raw_df = existing_df.drop(*_TEXT_COLUMNS.values()).withColumnsRenamed(
            _TEXT_COLUMNS
        )
        return distinct_anti_join(export_df, existing_raw_df, SALES_COLUMNS)


class IncrementalAggregate:
    """Gold table of sums and counts, maintained incrementally from a sales history.

    `aggregate_fn` must aggregate any set of order lines into rows of `keys` and exact, additive metrics.
    """

    def __init__(
        self,
        history: SalesHistory,
        path: str,
        aggregate_fn: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
        partition: Column,
    ):
        self._lines = history.lines
        self._table = PartitionedTable(
            history.lines.spark, path, partition, history.lines.file_format
        )
        self._figures = aggregate_fn
        self._keys = keys

    def catch_up(self) -> None:
        """Merge all unprocessed batches into the aggregate. Safe to retry after an interrupted call."""
        first_batch = self._table.next_batch()
        last_batch = self._lines.batches()[-1]
        if first_batch <= last_batch:
            increments_df = materialize(
                self._figures(self._lines.read(first_batch, last_batch))
            )
            self._table.accumulate(
                increments_df, lambda df: sum_by_key(df, self._keys), last_batch
            )
            discard_materialized(increments_df)

    def read(self) -> DataFrame:
        """Return the aggregate in the Gold schema, with decimals cast to doubles."""
        return decimals_to_doubles(self._table.read())


def build_incremental_monthly_aggregate(
    history: SalesHistory, path: str, product: DataFrame
) -> IncrementalAggregate:
    """Build the monthly finance table. Revenue depends on `product`, so list price changes require a new table."""
    aggregate_fn = partial(monthly_figures, product=product)
    return IncrementalAggregate(
        history, path, aggregate_fn, MONTH_NAMES, partition=F.col("calendar_year")
    )


def query_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sales exports in `folder` one at a time and return a snapshot of the monthly table after each load."""
    silver = SilverView(spark, folder)
    root = new_scratch_path(spark, "incremental")
    history = SalesHistory(spark, f"{root}/silver")
    monthly_agg = build_incremental_monthly_aggregate(
        history, f"{root}/gold", materialize(silver.read("product"))
    )
    snapshots = []
    for load_no, export_df in enumerate(
        read_sales_exports(silver.bronze).values(), start=1
    ):
        history.add(export_df, load_no)
        monthly_agg.catch_up()
        snapshots.append(with_labels(materialize(monthly_agg.read()), load_no=load_no))
    return union_by_name(snapshots)


def query_late_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Load the earlier exports in `folder`, then the latest, and report which month partitions gained rows."""
    *earlier_exports, latest_export = read_sales_exports(
        RawTables(spark, folder)
    ).values()
    history = SalesHistory(spark, new_scratch_path(spark, "sales"))
    history.add(union_by_name(earlier_exports), batch=1)
    history.add(latest_export, batch=2)
    return (
        history.lines.read()
        .groupBy("order_month")
        .agg(
            F.count_if(F.col(BATCH_COLUMN) == 1).alias("rows_before"),
            F.count("*").alias("rows_after"),
            (F.max(BATCH_COLUMN) == 2).alias("touched"),
        )
    )


_FIRST_LOADS_CTE = f"""{EXPORTS_CTE},
first_loads AS (
    SELECT {PARSE_ORDER_LINES_SQL}
    FROM (SELECT * EXCLUDE (export), min(export[-4:]::INTEGER) - 2019 AS first_load FROM exports GROUP BY ALL)
)"""

INCREMENTAL_REFRESH_SQL = f"""
WITH {_FIRST_LOADS_CTE}, {PRODUCT_CTE}
SELECT load_no, year(order_date)::INTEGER AS calendar_year, monthname(order_date) AS month_name,
    sum(order_quantity::DECIMAL(20, 0) * product_price)::DOUBLE AS monthly_revenue,
    count(order_number) AS monthly_orders
FROM (SELECT *, unnest(range(first_load, 4))::INTEGER AS load_no FROM first_loads) JOIN product USING (product_key)
GROUP BY ALL"""

LATE_BACKFILL_SQL = f"""
WITH {_FIRST_LOADS_CTE}
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) FILTER (first_load < 3) AS rows_before,
    count(*) AS rows_after, bool_or(first_load = 3) AS touched
FROM first_loads GROUP BY ALL"""
