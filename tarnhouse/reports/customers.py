"""Customer reports: RFM scores, cohort retention, order value quantiles and reach."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnhouse.functions.periods import month_index, month_start
from tarnhouse.operators.conform import decimals_to_doubles
from tarnhouse.operators.profile import SKETCH_BITS
from tarnhouse.operators.ranking import with_quantile_scores
from tarnhouse.operators.skew import skew_join
from tarnhouse.plans.gold import ENRICHED_CTE
from tarnhouse.plans.silver import LINE_KEY, SALES_CTE, SilverView, filter_dated_lines
from tarnhouse.reports.revenue import key_prices
from tarnhouse.storage.lake import TableReader
from tarnhouse.storage.scratch import materialize, new_scratch_path
from tarnhouse.storage.table import PartitionedTable

SCORED_COLUMNS = {
    "recency_score": "last_order_date",
    "frequency_score": "order_count",
    "value_score": "revenue",
}
ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def value_summary(silver: TableReader, num_buckets: int = 5) -> DataFrame:
    """Return each known customer's last order date, distinct order count and revenue, with RFM quantile scores."""
    summary = (
        _dated_lines_with_revenue(silver)
        .groupBy("customer_key")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count_distinct("order_number").alias("order_count"),
            F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
        )
        .join(silver.read("customer").select("customer_key").distinct(), "customer_key")
    )
    return decimals_to_doubles(
        with_quantile_scores(materialize(summary), SCORED_COLUMNS, num_buckets)
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    activity = (
        sales.filter("customer_key IS NOT NULL")
        .groupBy("customer_key")
        .agg(F.collect_set(month_start("order_date")).alias("months"))
        .select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
        .groupBy(
            "cohort_month",
            (month_index("month") - month_index("cohort_month")).alias("months_since"),
        )
        .agg(F.count("*").alias("active_customers"))
    )
    cohorts = activity.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return cohorts.withColumn(
        "retention", F.col("active_customers") / F.col("cohort_size")
    )


def order_value_quantiles(silver: TableReader, accuracy: int = 2000) -> DataFrame:
    """Return order counts and value quantiles per territory and year, with a relative rank error of 1 / `accuracy`."""
    group_keys = ["territory_key", "order_year"]
    quantiles = F.percentile_approx(
        "value", list(ORDER_VALUE_QUANTILES.values()), accuracy
    )
    return (
        _dated_lines_with_revenue(silver)
        .filter("order_number IS NOT NULL AND revenue IS NOT NULL")
        .withColumn("order_year", F.year("order_date"))
        .groupBy(*group_keys, "order_number")
        .agg(F.sum("revenue").cast("double").alias("value"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("order_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(ORDER_VALUE_QUANTILES)
            ),
        )
    )


class CustomerReach:
    """Persisted HyperLogLog sketches of distinct customers per territory and month, at most 16 KB each.

    Distinct counts aren't additive, but sketches can be merged. Rollups therefore don't need to rescan the
    sales, and adding order lines is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._sketches = PartitionedTable(spark, path, F.year("order_month"))

    def add(self, sales: DataFrame) -> None:
        """Merge the customers from a batch of order lines into the stored sketches."""
        group_keys = ["territory_key", "order_month"]
        sketches = (
            filter_dated_lines(
                sales.filter("customer_key IS NOT NULL AND territory_key IS NOT NULL")
            )
            .groupBy("territory_key", month_start("order_date").alias("order_month"))
            .agg(F.hll_sketch_agg("customer_key", SKETCH_BITS).alias("sketch"))
        )
        self._sketches.accumulate(
            materialize(sketches),
            lambda df: df.groupBy(*group_keys).agg(
                F.hll_union_agg("sketch").alias("sketch")
            ),
            self._sketches.next_batch(),
        )

    def estimates(self) -> DataFrame:
        """Return `approx_customers` at the territory_month, territory, month and total grains."""
        grain = F.get(
            F.lit(["territory_month", "territory", "month", "total"]),
            F.grouping_id().cast("int"),
        )
        return (
            self._sketches.read()
            .cube("territory_key", "order_month")
            .agg(
                grain.alias("grain"),
                F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                    "approx_customers"
                ),
            )
            .select("grain", "territory_key", "order_month", "approx_customers")
        )


def query_value_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute customer RFM scores for a data folder."""
    return value_summary(SilverView(spark, folder))


def query_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute customer cohort retention for a data folder."""
    return cohort_retention(SilverView(spark, folder).sales_with_repeats())


def query_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute order value quantiles for a data folder."""
    return order_value_quantiles(SilverView(spark, folder))


def query_customer_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Store customer sketches for a data folder and estimate distinct customers at every grain."""
    reach = CustomerReach(spark, new_scratch_path(spark, "reach"))
    reach.add(SilverView(spark, folder).sales_with_repeats())
    return reach.estimates()


def _dated_lines_with_revenue(silver: TableReader) -> DataFrame:
    """Return order lines that have an order date and a known product, with their exact `revenue`."""
    prices = materialize(key_prices(silver.read("product")))
    lines = skew_join(
        filter_dated_lines(silver.read("sales")),
        prices,
        ["product_key"],
        spread_by=LINE_KEY,
    )
    return lines.withColumn("revenue", F.col("order_quantity") * F.col("key_price"))


VALUE_SUMMARY_SQL = f"""
WITH {ENRICHED_CTE},
summary AS (
    SELECT customer_key, max(order_date) AS last_order_date, count(DISTINCT order_number) AS order_count,
        coalesce(sum(revenue), 0) AS earned, count(*) OVER () AS customers
    FROM enriched SEMI JOIN raw_customer USING (customer_key) WHERE order_date IS NOT NULL GROUP BY customer_key
)
SELECT customer_key, last_order_date, order_count, earned::DOUBLE AS revenue,
    (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // customers)::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // customers)::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY earned) - 1) // customers)::INTEGER AS value_score
FROM summary"""

COHORT_RETENTION_SQL = f"""
WITH {SALES_CTE},
cohorts AS (
    SELECT customer_key, date_trunc('month', min(order_date))::DATE AS cohort_month
    FROM sales WHERE customer_key IS NOT NULL GROUP BY ALL
),
sized AS (SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM cohorts)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
    count(DISTINCT customer_key) AS active_customers, cohort_size,
    count(DISTINCT customer_key) / cohort_size AS retention
FROM sales JOIN sized USING (customer_key) WHERE order_date IS NOT NULL
GROUP BY cohort_month, months_since, cohort_size"""
