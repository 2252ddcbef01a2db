"""Incrementally maintain the price list and price history from the feed's price changes."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.operators.conform import latest_per_key, union_by_name
from tarnhouse.operators.sequences import with_lead, with_lag
from tarnhouse.operators.skew import skew_join
from tarnhouse.sources.feed import (
    MESSAGE_ORDER,
    NULL_MESSAGE_ORDER,
    PRICE_CHANGES_CTE,
    parse_price_changes,
    read_feed,
)
from tarnhouse.sources.raw import RawTables
from tarnhouse.storage.scratch import (
    discard_materialized,
    materialize,
    new_scratch_path,
)
from tarnhouse.storage.table import BucketedTable

PRICE_LIST_COLUMNS = ("product_key", "product_sku", "product_cost", "product_price")


class PriceList:
    """Current cost and price per product. Upserts are idempotent and independent of message order and batching.

    Withdrawn products are kept as tombstones in a partition hidden from readers, so older changes can't restore them.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self._table = BucketedTable(
            spark, path, ["product_key"], "withdrawn", file_format
        )

    def exists(self) -> bool:
        """Return whether the price list has been created."""
        return self._table.exists()

    def create(self, products_df: DataFrame) -> None:
        """Initialize the table from the distinct prices in the product export, including conflicting ones."""
        prices_df = products_df.select(
            F.col("product_key").cast("bigint"), *PRICE_LIST_COLUMNS[1:]
        ).distinct()
        self._table.replace(
            prices_df.selectExpr(
                "*", "false AS withdrawn", f"{NULL_MESSAGE_ORDER} AS stamp"
            )
        )

    def upsert(self, messages_df: DataFrame) -> None:
        """Apply each product's latest change to all of its rows. New products are inserted with a null SKU."""
        value_cols = ["product_cost", "product_price", "withdrawn", "stamp"]
        changes = materialize(
            latest_per_key(
                to_versioned_prices(parse_price_changes(messages_df)),
                ["product_key"],
                ["stamp"],
            )
        )
        partitions = self._table.partitions_of(changes)
        existing_df = self._table.read(partitions)

        incoming_df = changes.select(
            "product_key", F.struct(*value_cols).alias("change")
        )
        joined_df = skew_join(existing_df, incoming_df, ["product_key"], "left")
        is_newer = F.col("change").isNotNull() & (
            F.col("stamp").isNull() | (F.col("change.stamp") > F.col("stamp"))
        )
        updated_df = joined_df.withColumn(
            "kept", F.when(is_newer, F.col("change")).otherwise(F.struct(*value_cols))
        )
        inserted_df = changes.join(
            existing_df.select("product_key").distinct(), "product_key", "left_anti"
        )
        merged_df = updated_df.select("product_key", "product_sku", "kept.*").distinct()
        self._table.replace(
            merged_df.unionByName(inserted_df, allowMissingColumns=True), partitions
        )
        discard_materialized(changes)

    def read(self) -> DataFrame:
        """Return the current price list."""
        return self._table.read_shelves(0).select(*PRICE_LIST_COLUMNS)


class PriceChangeLog:
    """Deduplicated log of price changes, stored with the per-product summary rows that `summarize` derives from it.

    Both are co-located in the same buckets, so a batch reads only its products' buckets and commits atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        summarize: Callable[[DataFrame], DataFrame],
        file_format: str = "parquet",
    ):
        self._table = BucketedTable(
            spark, path, ["product_key"], "summary IS NULL", file_format
        )
        self._summarize = summarize

    def add(self, changes: DataFrame) -> None:
        """Merge `parse_price_changes` rows, possibly duplicated or out of order, and recompute affected summaries."""
        log_df = _pack_into_struct(changes, "change")
        unchanged_dfs = []
        partitions = None
        if self._table.exists():
            changed_keys_df = materialize(changes.select("product_key").distinct())
            partitions = self._table.partitions_of(changed_keys_df)
            existing_df = self._table.read(partitions)
            prior_df = skew_join(
                existing_df.filter("summary IS NULL").drop("summary"),
                changed_keys_df,
                ["product_key"],
                "left_semi",
            )
            log_df = log_df.unionByName(prior_df)
            unchanged_dfs = [
                skew_join(existing_df, changed_keys_df, ["product_key"], "left_anti")
            ]
        log_df = materialize(log_df.distinct())
        summaries_df = _pack_into_struct(
            self._summarize(log_df.select("product_key", "change.*")), "summary"
        )
        self._table.replace(
            union_by_name([log_df.unionByName(summaries_df, True), *unchanged_dfs]),
            partitions,
        )
        discard_materialized(log_df)

    def read(self) -> DataFrame:
        """Return the summary rows for all products."""
        return self._table.read_shelves(0).select("product_key", "summary.*")


class PriceHistory(PriceChangeLog):
    """SCD Type 2 history of product prices and their validity periods; see `price_versions`.

    All changes are retained, including no-ops, because a late-arriving change can make them significant.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        super().__init__(spark, path, price_versions, file_format)

    def load(self, messages_df: DataFrame) -> None:
        """Merge a batch of feed messages, closing or splitting versions as needed."""
        self.add(parse_price_changes(messages_df).drop("product_cost"))


def _pack_into_struct(df: DataFrame, struct_col: str) -> DataFrame:
    return df.select(
        "product_key", F.struct(*df.drop("product_key").columns).alias(struct_col)
    )


def to_versioned_prices(changes: DataFrame) -> DataFrame:
    """Convert price changes to price list rows versioned by `stamp`. The highest `stamp` takes precedence."""
    is_withdrawn = F.col("product_price").isNull().alias("withdrawn")
    version = F.struct(*MESSAGE_ORDER).alias("stamp")
    return changes.select(
        "product_key", "product_cost", "product_price", is_withdrawn, version
    )


def price_versions(changes: DataFrame) -> DataFrame:
    """Build one row per price period. `valid_from` is inclusive; `valid_to` is exclusive and null while current."""
    key_cols = ["product_key"]
    order_cols = ["sent_ts"]
    deduped_df = latest_per_key(changes, [*key_cols, *order_cols], ["message_id"])
    lagged_df = with_lag(
        deduped_df, key_cols, order_cols, F.col("product_price"), "earlier_price"
    )
    transitions_df = lagged_df.filter("product_price IS DISTINCT FROM earlier_price")
    return (
        with_lead(transitions_df, key_cols, order_cols, F.col("sent_ts"), "valid_to")
        .filter("product_price IS NOT NULL")
        .selectExpr("product_key", "sent_ts AS valid_from", "valid_to", "product_price")
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def query_upserted_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Load the price list in `folder`, upsert the feed's price changes, and return the result."""
    price_list = PriceList(spark, new_scratch_path(spark, "prices"))
    price_list.create(RawTables(spark, folder).read("product"))
    price_list.upsert(read_feed(spark, folder))
    return price_list.read()


def query_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load the price changes in `folder`, one batch per arrival year, and return the price history."""
    messages_df = read_feed(spark, folder).filter("topic = 'prices'")
    arrival_year = F.year("arrived_ts")
    years = sorted(
        row[0] for row in messages_df.select(arrival_year).distinct().collect()
    )
    history = PriceHistory(spark, new_scratch_path(spark, "prices"))
    for batch_df in [messages_df.filter(arrival_year == year) for year in years] or [
        messages_df
    ]:
        history.load(batch_df)
    return history.read()


LATEST_PRICES_CTE = f"""{PRICE_CHANGES_CTE},
latest_prices AS (
    SELECT *, count(*) OVER (PARTITION BY product_key) AS change_count FROM price_changes
    QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY sent_ts DESC, message_id DESC) = 1
)"""

UPSERTED_PRICES_SQL = f"""
WITH {LATEST_PRICES_CTE}
SELECT {", ".join(PRICE_LIST_COLUMNS)} FROM raw_product ANTI JOIN latest_prices USING (product_key)
UNION
SELECT product_key, product_sku, latest_prices.product_cost, latest_prices.product_price
FROM latest_prices LEFT JOIN raw_product USING (product_key) WHERE latest_prices.product_price IS NOT NULL"""

PRICE_HISTORY_SQL = f"""
WITH {PRICE_CHANGES_CTE},
decisive AS (SELECT * FROM price_changes QUALIFY message_id = max(message_id) OVER (PARTITION BY product_key, sent_ts)),
ended AS (
    SELECT a.product_key, a.sent_ts, a.product_price, min(b.sent_ts) AS valid_to
    FROM decisive a LEFT JOIN decisive b
        ON a.product_key = b.product_key AND b.sent_ts > a.sent_ts AND b.product_price IS DISTINCT FROM a.product_price
    WHERE a.product_price IS NOT NULL GROUP BY ALL
)
SELECT product_key, min(sent_ts) AS valid_from, valid_to, product_price, valid_to IS NULL AS is_current
FROM ended GROUP BY ALL"""
