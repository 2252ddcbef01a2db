"""Streaming silver tables built from the feed: typed sales, current prices, and returns matched to sales."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.periods import week_index, whole_seconds_between
from tarnhouse.incremental.prices import LATEST_PRICES_CTE, PriceChangeLog
from tarnhouse.operators.conform import latest_per_key
from tarnhouse.operators.sequences import with_preceding_max
from tarnhouse.operators.skew import skew_join
from tarnhouse.plans.silver import SALES_COLUMNS
from tarnhouse.quality.quarantine import rejected_messages
from tarnhouse.session import run_in_parallel
from tarnhouse.sources.feed import (
    MESSAGE_ORDER,
    RETURN_MESSAGES_CTE,
    SALES_MESSAGES_CTE,
    SENT_DATE,
    parse_returns,
    parse_sales,
    parse_price_changes,
    read_feed,
    append_new_messages,
    well_formed_sales,
)
from tarnhouse.storage.formats import Formats
from tarnhouse.storage.ledger import BATCH_COLUMN
from tarnhouse.storage.scratch import materialize, new_scratch_path
from tarnhouse.storage.table import PartitionedTable
from tarnhouse.streaming.job import StreamJob

RETURN_PERIOD_HOURS = 720

_SALES_MESSAGE_COLUMNS = ("message_id", "sent_ts", *SALES_COLUMNS, "channel")


class SilverSales(StreamJob):
    """Write one typed row per well-formed sales message and route malformed ones to the `quarantine` table."""

    def __init__(self, spark: SparkSession, root: str, formats: Formats = Formats()):
        super().__init__(spark, root, formats)
        self._sales = self._ledger("sales", SENT_DATE)
        self.quarantine = self._ledger("quarantine", SENT_DATE)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_sales(stream_df)

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        outputs = {
            self._sales: batch_df.filter("reason IS NULL").select(
                *_SALES_MESSAGE_COLUMNS
            ),
            self.quarantine: rejected_messages(batch_df),
        }
        run_in_parallel(
            self.spark,
            lambda table: append_new_messages(table, outputs[table], batch),
            outputs,
        )

    def read(self) -> DataFrame:
        return self._sales.read().select(*_SALES_MESSAGE_COLUMNS)


class LatestPrices(StreamJob):
    """Maintain the latest cost, price, effective timestamp and change count for each listed product."""

    def __init__(self, spark: SparkSession, root: str, formats: Formats = Formats()):
        super().__init__(spark, root, formats)
        self._prices = PriceChangeLog(
            spark, f"{root}/prices", self._newest, formats.path
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_price_changes(stream_df)

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        # The log deduplicates changes, so retries are idempotent without a batch ID.
        self._prices.add(batch_df)

    def read(self) -> DataFrame:
        return self._prices.read()

    @staticmethod
    def _newest(changes_df: DataFrame) -> DataFrame:
        values = F.struct(
            "product_cost", "product_price", F.col("sent_ts").alias("valid_from")
        )
        latest_values = F.max_by(values, F.struct(*MESSAGE_ORDER)).alias("newest")
        per_product_df = changes_df.groupBy("product_key").agg(
            latest_values, F.count("*").alias("change_count")
        )
        return per_product_df.select("product_key", "newest.*", "change_count").filter(
            "product_price IS NOT NULL"
        )


class MatchedReturns(StreamJob):
    """Match each well-formed return to the latest prior sale of the same order and product within the return period.

    Returns are written immediately, with a null sale if unmatched, and updated when a better match arrives.
    """

    _ITEM = ("order_number", "product_key")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        formats: Formats = Formats(),
        period_hours: int = RETURN_PERIOD_HOURS,
    ):
        super().__init__(spark, root, formats)
        self._events = self._ledger("events", SENT_DATE)
        self._returns = PartitionedTable(
            spark, f"{root}/returns", week_index("sent_ts"), formats.path
        )
        self._period = timedelta(hours=period_hours)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        keys = [*MESSAGE_ORDER, *self._ITEM]
        sales_df = well_formed_sales(stream_df).selectExpr(
            *keys, "false AS is_return", "int(NULL) AS return_quantity"
        )
        returns_df = (
            parse_returns(stream_df)
            .filter("well_formed")
            .selectExpr(*keys, "true AS is_return", "return_quantity")
        )
        return sales_df.unionByName(returns_df)

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        new_df = append_new_messages(self._events, batch_df, batch)
        columns = [*MESSAGE_ORDER, *self._ITEM, "return_quantity"]
        matched_df = self._matches_around(new_df).select(*columns, "sale")
        updates_df = materialize(
            matched_df.unionByName(
                new_df.filter("is_return").select(*columns), allowMissingColumns=True
            )
        )
        self._returns.accumulate(
            updates_df, lambda df: latest_per_key(df, ["message_id"], ["sale"]), batch
        )

    def read(self) -> DataFrame:
        hours = whole_seconds_between(F.col("sale.sent_ts"), F.col("sent_ts")) / 3600
        return self._returns.read().select(
            F.col("message_id").alias("return_message_id"),
            *self._ITEM,
            "return_quantity",
            F.col("sale.message_id").alias("sale_message_id"),
            F.floor(hours).cast("int").alias("hours_to_return"),
        )

    def _matches_around(self, new_df: DataFrame) -> DataFrame:
        """Find returns with a matching `sale` among stored events for the items and return periods of new events.

        Sales and returns are sorted into one sequence instead of joined pairwise, so hot keys cause no row explosion.
        """
        window_days = self._period.days + 1
        batch_dates = [
            row[0] for row in new_df.select(SENT_DATE).dropna().distinct().collect()
        ]
        scan_dates = {
            day + timedelta(offset)
            for day in batch_dates
            for offset in range(-window_days, window_days + 1)
        }
        events_df = self._events.read_days(SENT_DATE, scan_dates).drop(BATCH_COLUMN)
        related_df = skew_join(
            events_df,
            new_df.select(*self._ITEM).distinct(),
            self._ITEM,
            "left_semi",
            ["message_id"],
        )
        sale = F.when(~F.col("is_return"), F.struct(*MESSAGE_ORDER))
        as_of_df = with_preceding_max(
            related_df, self._ITEM, ["sent_ts", "is_return", "message_id"], sale, "sale"
        )
        return as_of_df.filter(
            F.col("is_return")
            & (F.col("sent_ts") - F.col("sale.sent_ts") <= F.lit(self._period))
        )


def query_streamed_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the feed in `folder` as a stream and return typed sales rows."""
    return SilverSales(spark, new_scratch_path(spark, "sales")).replay(
        read_feed(spark, folder)
    )


def query_latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the feed in `folder` as a stream and return the current prices."""
    return LatestPrices(spark, new_scratch_path(spark, "prices")).replay(
        read_feed(spark, folder)
    )


def query_matched_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the feed in `folder` as a stream and return the matched returns table."""
    return MatchedReturns(spark, new_scratch_path(spark, "returns")).replay(
        read_feed(spark, folder)
    )


STREAMED_SALES_SQL = f"WITH {SALES_MESSAGES_CTE} SELECT {', '.join(_SALES_MESSAGE_COLUMNS)} FROM sales_messages"

LATEST_PRICES_SQL = f"""
WITH {LATEST_PRICES_CTE}
SELECT product_key, product_cost, product_price, sent_ts AS valid_from, change_count
FROM latest_prices WHERE product_price IS NOT NULL"""

MATCHED_RETURNS_SQL = f"""
WITH {SALES_MESSAGES_CTE}, {RETURN_MESSAGES_CTE}
SELECT r.message_id AS return_message_id, r.order_number, r.product_key, return_quantity,
    s.message_id AS sale_message_id,
    ((epoch_us(r.sent_ts) - epoch_us(s.sent_ts)) // 3600000000)::INTEGER AS hours_to_return
FROM return_messages r LEFT JOIN sales_messages s ON r.order_number = s.order_number AND r.product_key = s.product_key
    AND r.sent_ts BETWEEN s.sent_ts AND s.sent_ts + INTERVAL {RETURN_PERIOD_HOURS} HOUR
WHERE well_formed
QUALIFY row_number() OVER (PARTITION BY r.message_id ORDER BY s.sent_ts DESC, s.message_id DESC) = 1"""
