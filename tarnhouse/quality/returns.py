"""Checks for returns that exceed sales, which can indicate missing order lines, incorrect keys or fraud."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnhouse.plans.silver import SALES_CTE, SilverView


def excess_returns(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Find products whose cumulative units returned exceed cumulative units sold at the end of a day with returns.

    Reports the `first_day` and `last_day` with an excess, and the `greatest_excess`. Only rows with a date and a
    positive quantity count. Rows are pre-aggregated by day, so each window partition has at most one row per day.
    """
    sold = sales.selectExpr(
        "product_key",
        "order_date AS day",
        "greatest(order_quantity, 0) AS sold",
        "0 AS returned",
    )
    returned = returns.selectExpr(
        "try_cast(product_key AS bigint)",
        "try_cast(return_date AS date)",
        "0",
        "greatest(try_cast(return_quantity AS int), 0)",
    )
    cumulative_window = Window.partitionBy("product_key").orderBy(
        F.asc_nulls_last("day")
    )
    return (
        sold.union(returned)
        .groupBy("product_key", "day")
        .agg(F.sum("sold").alias("sold"), F.sum("returned").alias("returned"))
        .withColumn(
            "excess", F.sum(F.col("returned") - F.col("sold")).over(cumulative_window)
        )
        .filter(
            "product_key IS NOT NULL AND day IS NOT NULL AND returned > 0 AND excess > 0"
        )
        .groupBy("product_key")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.max("excess").alias("greatest_excess"),
        )
    )


def query_excess_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Find products in a data folder whose cumulative returns exceeded their sales."""
    silver = SilverView(spark, folder)
    return excess_returns(silver.read("sales"), silver.read("returns"))


EXCESS_RETURNS_SQL = f"""
WITH {SALES_CTE},
returned AS (SELECT * FROM raw_returns WHERE return_quantity > 0),
balances AS (
    SELECT product_key, return_date, (
        SELECT sum(return_quantity) FROM returned r
        WHERE r.product_key = days.product_key AND r.return_date <= days.return_date
    ) - (
        SELECT coalesce(sum(order_quantity), 0) FROM sales s
        WHERE s.product_key = days.product_key AND order_date <= days.return_date AND order_quantity > 0
    ) AS excess
    FROM (SELECT DISTINCT product_key, return_date FROM returned) days
)
SELECT product_key, min(return_date) AS first_day, max(return_date) AS last_day, max(excess)::BIGINT AS greatest_excess
FROM balances WHERE excess > 0 GROUP BY ALL"""
