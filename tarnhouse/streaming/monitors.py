"""Streaming metrics for feed activity and data quality."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.periods import hour_start, month_index
from tarnhouse.functions.rows import count_null_columns
from tarnhouse.operators.conform import sum_by_key
from tarnhouse.quality.profiles import with_quality_status
from tarnhouse.sources.feed import (
    SALES_MESSAGES_CTE,
    SENT_DATE,
    read_feed,
    append_new_messages,
    well_formed_sales,
)
from tarnhouse.storage.formats import Formats
from tarnhouse.storage.scratch import new_scratch_path
from tarnhouse.storage.table import PartitionedTable
from tarnhouse.streaming.job import StreamJob


class SalesWindows(StreamJob):
    """Aggregate sales message counts and units per territory in hourly tumbling windows on `sent_ts`.

    A message that arrives more than `grace` after its window ends still counts toward that window, and is also
    included in its `late_messages`.
    """

    _WINDOW = ("window_start", "territory_key")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        formats: Formats = Formats(),
        grace: timedelta = timedelta(minutes=10),
    ):
        super().__init__(spark, root, formats)
        self._counted = self._ledger("counted", SENT_DATE)
        self._windows = PartitionedTable(
            spark, f"{root}/windows", month_index("window_start"), formats.path
        )
        self._grace = grace

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        sales_df = well_formed_sales(stream_df.filter("sent_ts IS NOT NULL"))
        return sales_df.select(
            "message_id", "sent_ts", "arrived_ts", "territory_key", "order_quantity"
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        is_late = F.col("arrived_ts") > hour_start("sent_ts") + F.lit(
            timedelta(hours=1) + self._grace
        )
        increments_df = append_new_messages(self._counted, batch_df, batch).select(
            hour_start("sent_ts").alias("window_start"),
            "territory_key",
            F.lit(1).cast("bigint").alias("message_count"),
            F.col("order_quantity").cast("bigint").alias("units"),
            is_late.cast("bigint").alias("late_messages"),
        )
        self._windows.accumulate(
            increments_df, lambda counts_df: sum_by_key(counts_df, self._WINDOW), batch
        )

    def read(self) -> DataFrame:
        return self._windows.read()


class FeedQuality(StreamJob):
    """Track exact delivery, duplicate, null and late counts, plus a quality status, per topic and arrival date.

    A message is late if it arrives more than `allowed_delay` after it was sent.
    """

    _DAY = ("topic", "arrival_date")
    _COUNTS = (
        "row_count",
        "distinct_count",
        "duplicate_count",
        "null_value_count",
        "late_count",
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        formats: Formats = Formats(),
        allowed_delay: timedelta = timedelta(hours=1),
    ):
        super().__init__(spark, root, formats)
        self._counted = self._ledger("counted", "arrival_date")
        self._metrics = PartitionedTable(
            spark, f"{root}/metrics", F.year("arrival_date"), formats.path
        )
        self._allowed_delay = allowed_delay

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "message_id",
            "topic",
            F.col("arrived_ts").cast("date").alias("arrival_date"),
            count_null_columns(["sent_ts", "product_key", "payload"]).alias("nulls"),
            (F.col("arrived_ts") - F.col("sent_ts") > F.lit(self._allowed_delay)).alias(
                "is_late"
            ),
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        new_messages_df = self._counted.append_unseen(
            batch_df, batch, ["message_id", "topic"], "arrival_date"
        )
        # Count every delivery as a duplicate, then subtract one for each message's first delivery.
        per_delivery_df = batch_df.selectExpr(
            *self._DAY, "1L", "0L", "1L", "nulls", "0L"
        )
        per_message_df = new_messages_df.selectExpr(
            *self._DAY, "0L", "1L", "-1L", "0L", "if(is_late, 1L, 0L)"
        )
        increments_df = per_delivery_df.toDF(*self._DAY, *self._COUNTS).union(
            per_message_df
        )
        self._metrics.accumulate(
            with_quality_status(increments_df), self._combine, batch
        )

    def read(self) -> DataFrame:
        return self._metrics.read()

    def _combine(self, counts_df: DataFrame) -> DataFrame:
        return with_quality_status(
            sum_by_key(counts_df.drop("quality_status"), self._DAY)
        )


def query_sales_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the feed in `folder` as a stream and return hourly sales aggregates."""
    return SalesWindows(spark, new_scratch_path(spark, "windows")).replay(
        read_feed(spark, folder)
    )


def query_feed_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the feed in `folder` as a stream and return daily quality metrics."""
    return FeedQuality(spark, new_scratch_path(spark, "quality")).replay(
        read_feed(spark, folder)
    )


SALES_WINDOWS_SQL = f"""
WITH {SALES_MESSAGES_CTE}
SELECT date_trunc('hour', sent_ts) AS window_start, territory_key, count(*) AS message_count,
    sum(order_quantity)::BIGINT AS units,
    count(*) FILTER (arrived_ts > date_trunc('hour', sent_ts) + INTERVAL 70 MINUTE) AS late_messages
FROM sales_messages WHERE sent_ts IS NOT NULL GROUP BY ALL"""

FEED_QUALITY_SQL = """
SELECT *, if(duplicate_count + null_value_count = 0, 'PASS', 'FAIL') AS quality_status
FROM (
    SELECT topic, arrived_ts::DATE AS arrival_date, count(*) AS row_count, count(DISTINCT message_id) AS distinct_count,
        count(*) - count(DISTINCT message_id) AS duplicate_count,
        3 * count(*) - count(sent_ts) - count(product_key) - count(payload) AS null_value_count,
        count(DISTINCT message_id) FILTER (arrived_ts > sent_ts + INTERVAL 1 HOUR) AS late_count
    FROM feed_messages GROUP BY ALL
)"""
