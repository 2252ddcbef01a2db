"""Merge new, corrected and cancelled order lines from the feed into Silver sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.operators.conform import latest_per_key
from tarnhouse.operators.skew import skew_join
from tarnhouse.plans.silver import LINE_KEY, SALES_COLUMNS, SALES_CTE, SilverView
from tarnhouse.sources.feed import (
    MESSAGE_ORDER,
    NULL_MESSAGE_ORDER,
    SALES_MESSAGES_CTE,
    read_feed,
    well_formed_sales,
)
from tarnhouse.storage.lake import Lake, Release
from tarnhouse.storage.scratch import (
    discard_materialized,
    materialize,
    new_scratch_path,
)
from tarnhouse.storage.table import BucketedTable

# Table path relative to the lake root.
CORRECTED_SALES = "incremental/corrected_sales"

_EXPORTED, _CORRECTED, _CANCELLED = range(3)
_PARTITION_EXPR = f"CASE merge_action WHEN 'kept' THEN {_EXPORTED} WHEN 'cancelled' THEN {_CANCELLED} ELSE {_CORRECTED} END"


class CorrectedSales:
    """Order lines tagged with the `merge_action` that produced them: 'kept', 'updated' or 'inserted'.

    Each line records the message that last changed it, and cancellations are stored as tombstones in a partition
    hidden from readers. This prevents late or duplicate messages from overwriting newer changes.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self._table = BucketedTable(spark, path, LINE_KEY, _PARTITION_EXPR, file_format)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._table.exists()

    def create(self, sales_df: DataFrame) -> None:
        """Initialize the table from the exported order lines."""
        self._table.replace(
            sales_df.selectExpr(
                *SALES_COLUMNS,
                "'kept' AS merge_action",
                f"{NULL_MESSAGE_ORDER} AS stamp",
            )
        )

    def merge(self, messages_df: DataFrame) -> None:
        """Apply the latest message per order line as an upsert or delete of all rows with that key.

        Only the affected buckets are read and rewritten, and the merge is atomic for readers.
        """
        key_cols = list(LINE_KEY)
        versioned_df = well_formed_sales(messages_df).select(
            *SALES_COLUMNS, F.struct(*MESSAGE_ORDER).alias("stamp")
        )
        changes_df = materialize(latest_per_key(versioned_df, key_cols, ["stamp"]))
        partitions = self._table.partitions_of(changes_df)
        existing_df = self._table.read(partitions)
        matched_df = (
            skew_join(existing_df, changes_df, key_cols, "left_semi", SALES_COLUMNS)
            .groupBy(*key_cols)
            .agg(
                F.max("stamp").alias("applied"),
                F.bool_or(F.col("merge_action") != "cancelled").alias("is_present"),
            )
        )
        action_sql = "CASE WHEN order_quantity = 0 THEN 'cancelled' WHEN is_present THEN 'updated' ELSE 'inserted' END"
        updates_df = materialize(
            changes_df.join(matched_df, key_cols, "left")
            .filter("applied IS NULL OR stamp > applied")
            .selectExpr(*SALES_COLUMNS, f"{action_sql} AS merge_action", "stamp")
        )
        unchanged_df = skew_join(
            existing_df,
            updates_df.select(*key_cols),
            key_cols,
            "left_anti",
            SALES_COLUMNS,
        )
        self._table.replace(unchanged_df.unionByName(updates_df), partitions)
        discard_materialized(changes_df, updates_df)

    def read(self) -> DataFrame:
        """Return the current order lines."""
        return self._table.read_shelves(_EXPORTED, _CORRECTED).drop("stamp")

    def applied_to(self, sales_df: DataFrame) -> DataFrame:
        """Apply all corrections merged so far to the given order lines, such as those from newer exports."""
        changed_keys_df = self._table.read_shelves(_CORRECTED, _CANCELLED).select(
            *LINE_KEY
        )
        unchanged_df = skew_join(
            sales_df, changed_keys_df, LINE_KEY, "left_anti", SALES_COLUMNS
        ).select(*sales_df.columns)
        return unchanged_df.unionByName(
            self._table.read_shelves(_CORRECTED).select(*SALES_COLUMNS), True
        )


def read_corrected_silver(lake: Lake) -> Release:
    """Return Silver with sales corrections applied, for Gold and the reports. Corrections persist across refreshes.

    Sales maintained by the streaming pipeline already include these corrections.
    """
    corrections = CorrectedSales(lake.spark, f"{lake.root}/{CORRECTED_SALES}")
    silver = lake.silver.current()
    needs_corrections = corrections.exists() and not silver.is_streamed("sales")
    return silver.amended(sales=corrections.applied_to) if needs_corrections else silver


def query_merged_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order lines in `folder`, merge the feed into them, and return the full table."""
    corrected_sales = CorrectedSales(spark, new_scratch_path(spark, "sales"))
    corrected_sales.create(SilverView(spark, folder).read("sales"))
    corrected_sales.merge(read_feed(spark, folder))
    return corrected_sales.read()


LATEST_LINES_CTE = f"""{SALES_MESSAGES_CTE},
latest_lines AS (
    SELECT {", ".join(SALES_COLUMNS)} FROM sales_messages
    QUALIFY row_number() OVER (
        PARTITION BY order_number, order_line_item ORDER BY sent_ts DESC NULLS LAST, message_id DESC
    ) = 1
)"""

MERGED_SALES_SQL = f"""
WITH {SALES_CTE}, {LATEST_LINES_CTE}
SELECT *, 'kept' AS merge_action FROM sales ANTI JOIN latest_lines USING (order_number, order_line_item)
UNION ALL
SELECT *, 'updated' FROM latest_lines SEMI JOIN sales USING (order_number, order_line_item)
WHERE order_quantity <> 0
UNION ALL
SELECT *, 'inserted' FROM latest_lines ANTI JOIN sales USING (order_number, order_line_item)
WHERE order_quantity <> 0"""
