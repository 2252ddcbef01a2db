"""Point-in-time price and revenue reports built from the feed's price changes."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnhouse.operators.conform import decimals_to_doubles
from tarnhouse.plans.silver import SALES_CTE, SilverView
from tarnhouse.sources.feed import (
    MESSAGE_ORDER,
    PRICE_CHANGES_CTE,
    parse_price_changes,
    read_feed,
)

SNAPSHOT_TIMESTAMPS = (datetime(2022, 1, 1), datetime(2023, 1, 1))


def snapshot_diff(changes: DataFrame, old_ts: datetime, new_ts: datetime) -> DataFrame:
    """Return the 'insert', 'update' and 'delete' rows between the price snapshots at `old_ts` and `new_ts`.

    A snapshot includes changes sent strictly before its timestamp. Both are computed in one aggregation to avoid a join.
    """

    def get_latest_change(snapshot_ts: datetime) -> Column:
        sent_before = F.col("sent_ts") < F.lit(snapshot_ts.isoformat()).cast(
            "timestamp_ntz"
        )
        return F.max(
            F.when(
                sent_before, F.struct(*MESSAGE_ORDER, "product_cost", "product_price")
            )
        )

    amounts = {
        f"{prefix}_{amount}": get_latest_change(snapshot_ts)[f"product_{amount}"]
        for prefix, snapshot_ts in (("old", old_ts), ("new", new_ts))
        for amount in ("cost", "price")
    }
    change_type = "CASE WHEN old_price IS NULL THEN 'insert' WHEN new_price IS NULL THEN 'delete' ELSE 'update' END"
    return (
        changes.groupBy("product_key")
        .agg(*(amount.alias(name) for name, amount in amounts.items()))
        .filter(
            "old_cost IS DISTINCT FROM new_cost OR old_price IS DISTINCT FROM new_price"
        )
        .selectExpr("product_key", f"{change_type} AS change_type", *amounts)
    )


def historic_revenue(
    sales: DataFrame, product: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compute revenue per product and year at the price effective at the start of each order day, and at list price.

    The list price is the product's highest price. It is also the fallback before the first change and after a price
    is withdrawn. Order lines and changes are each pre-aggregated to one row per product and day, so the as-of
    lookup's window partitions are bounded by the number of days, even for hot product keys.
    """
    daily_sales = sales.groupBy("product_key", F.col("order_date").alias("day")).agg(
        F.count("order_quantity").alias("lines"), F.sum("order_quantity").alias("units")
    )
    effective_date = F.expr(
        "date_add(date(sent_ts - INTERVAL 1 MICROSECOND), 1) AS day"
    )
    daily_changes = changes.groupBy("product_key", effective_date).agg(
        F.max(F.struct(*MESSAGE_ORDER, "product_price")).alias("change")
    )
    effective_price = F.max("change").over(
        Window.partitionBy("product_key").orderBy("day")
    )["product_price"]
    list_prices = product.groupBy("product_key").agg(
        F.max("product_price").alias("list_price")
    )
    return decimals_to_doubles(
        daily_sales.unionByName(daily_changes, allowMissingColumns=True)
        .withColumn("price", effective_price)
        .filter("lines > 0 AND day IS NOT NULL")
        .join(list_prices, "product_key")
        .groupBy("product_key", F.year("day").alias("order_year"))
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(
                F.when(F.col("price").isNotNull(), F.col("lines")).otherwise(0)
            ).alias("repriced_lines"),
            F.sum(F.col("units") * F.coalesce("price", "list_price")).alias(
                "historic_revenue"
            ),
            F.sum(F.col("units") * F.col("list_price")).alias("list_revenue"),
        )
    )


def query_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the net changes to a data folder's price list during 2022."""
    return snapshot_diff(
        parse_price_changes(read_feed(spark, folder)), *SNAPSHOT_TIMESTAMPS
    )


def query_historic_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Restate a data folder's revenue at historical prices."""
    silver = SilverView(spark, folder)
    changes = parse_price_changes(read_feed(spark, folder))
    return historic_revenue(
        silver.read("sales"), silver.bronze.read("product"), changes
    )


def _price_snapshot_sql(prefix: str, snapshot_ts: datetime) -> str:
    return f"""SELECT product_key, product_cost AS {prefix}_cost, product_price AS {prefix}_price
    FROM price_changes WHERE sent_ts < TIMESTAMP '{snapshot_ts}'
    QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY sent_ts DESC, message_id DESC) = 1
        AND product_price IS NOT NULL"""


SNAPSHOT_DIFF_SQL = f"""
WITH {PRICE_CHANGES_CTE}
SELECT product_key,
    CASE WHEN old_price IS NULL THEN 'insert' WHEN new_price IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    old_cost, old_price, new_cost, new_price
FROM ({_price_snapshot_sql("old", SNAPSHOT_TIMESTAMPS[0])})
FULL JOIN ({_price_snapshot_sql("new", SNAPSHOT_TIMESTAMPS[1])}) USING (product_key)
WHERE old_cost IS DISTINCT FROM new_cost OR old_price IS DISTINCT FROM new_price"""

HISTORIC_REVENUE_SQL = f"""
WITH {SALES_CTE}, {PRICE_CHANGES_CTE},
decisive AS (SELECT * FROM price_changes QUALIFY message_id = max(message_id) OVER (PARTITION BY product_key, sent_ts)),
listed AS (
    SELECT product_key, order_date::TIMESTAMP AS midnight, order_quantity::DECIMAL(20, 0) AS units, list_price
    FROM sales
    JOIN (SELECT product_key, max(product_price) AS list_price FROM raw_product GROUP BY ALL) USING (product_key)
    WHERE order_date IS NOT NULL AND order_quantity IS NOT NULL
)
SELECT listed.product_key, year(midnight)::INTEGER AS order_year, count(*) AS line_count,
    count(product_price) AS repriced_lines,
    sum(units * coalesce(product_price, list_price))::DOUBLE AS historic_revenue,
    sum(units * list_price)::DOUBLE AS list_revenue
FROM listed ASOF LEFT JOIN decisive ON listed.product_key = decisive.product_key AND midnight >= sent_ts GROUP BY ALL"""
