"""Drift detection, outlier detection and audit sampling for order lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnhouse.functions.parsing import read_date
from tarnhouse.functions.periods import month_start
from tarnhouse.operators.ranking import with_weighted_median
from tarnhouse.operators.sampling import stratified_sample
from tarnhouse.operators.skew import skew_join
from tarnhouse.plans.silver import (
    LINE_KEY,
    SALES_COLUMNS,
    SALES_CTE,
    SilverView,
    to_export_schema,
    union_sales_exports,
    parse_order_lines,
)
from tarnhouse.sources.raw import RawTables
from tarnhouse.storage.scratch import materialize

# Binning expression for each monitored feature. Nulls form their own bin.
DRIFT_FEATURES = {
    "territory": "territory_key",
    "quantity": "CASE WHEN order_quantity < 0 THEN 0 WHEN order_quantity > 10 THEN 10 ELSE order_quantity END",
}


def distribution_drift(sales: DataFrame) -> DataFrame:
    """Compute the month-over-month population stability index (`psi`) of each feature.

    Additive smoothing of 0.5 per bin keeps the score finite when a bin is empty in either month.
    """
    bins = ", ".join(
        f"'{feature}', bigint({expression})"
        for feature, expression in DRIFT_FEATURES.items()
    )
    monthly_counts = (
        sales.select(
            month_start("order_date").alias("month"),
            F.expr(f"stack({len(DRIFT_FEATURES)}, {bins}) AS (feature, bin)"),
        )
        .groupBy("feature", "month", "bin")
        .agg(F.count("month").alias("lines"))
    )
    # Emit each month's counts twice: as the current period, and as the baseline for the next month.
    stack_expr = "stack(2, month, lines, 0L, add_months(month, 1), 0L, lines) AS (order_month, now, before)"
    paired_counts = (
        monthly_counts.selectExpr("feature", "bin", stack_expr)
        .groupBy("feature", "order_month", "bin")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    window = Window.partitionBy("feature", "order_month")
    curr_share, prev_share = (
        (F.col(period) + 0.5) / F.sum(F.col(period) + 0.5).over(window)
        for period in ("now", "before")
    )
    return (
        paired_counts.withColumn(
            "term", (curr_share - prev_share) * F.ln(curr_share / prev_share)
        )
        .groupBy("feature", "order_month")
        .agg(
            F.count("*").alias("bin_count"),
            F.sum("term").alias("psi"),
            F.least(F.sum("now"), F.sum("before")).alias("fewer_lines"),
        )
        .filter("fewer_lines > 0")
        .drop("fewer_lines")
    )


def quantity_outliers(
    sales: DataFrame, min_lines: int = 20, threshold: float = 10
) -> DataFrame:
    """Return order lines whose quantity deviates from the product median by more than `threshold` * max(mad, 1).

    `mad` is the median absolute deviation. Both medians are exact and computed from counts per product and
    quantity, which avoids skew from best-selling products. `sales` is scanned twice, so it should be materialized.
    """
    keys = ["product_key", "order_quantity"]
    lines = sales.select(*LINE_KEY, *keys).dropna(subset=keys)
    medians = with_weighted_median(
        lines.groupBy(*keys).count(),
        ["product_key"],
        "order_quantity",
        "count",
        "median_quantity",
    )
    deviations = medians.withColumn(
        "deviation", F.abs(F.col("order_quantity") - F.col("median_quantity"))
    )
    outlier_quantities = (
        with_weighted_median(deviations, ["product_key"], "deviation", "count", "mad")
        .withColumn("lines", F.sum("count").over(Window.partitionBy("product_key")))
        .filter(
            (F.col("lines") >= min_lines)
            & (F.col("deviation") > threshold * F.greatest("mad", F.lit(1)))
        )
        .select(*keys, "median_quantity", "mad")
    )
    outlier_lines = skew_join(
        lines, materialize(outlier_quantities), keys, spread_by=LINE_KEY
    )
    return outlier_lines.select(*lines.columns, "median_quantity", "mad")


def audit_sample(
    raw_sales: DataFrame, one_in_n: int = 100, seed: int = 42
) -> DataFrame:
    """Sample 1/`one_in_n` of the order lines, stratified by year and territory, adding order_year and stratum_lines.

    Sampling runs on the raw strings, so lines that become identical only after parsing are sampled independently.
    """
    order_year = F.year(read_date(F.col("order_date"))).alias("order_year")
    sample = parse_order_lines(
        stratified_sample(
            to_export_schema(raw_sales), [order_year, "territory_key"], one_in_n, seed
        )
    )
    return sample.selectExpr(
        *SALES_COLUMNS,
        "year(order_date) AS order_year",
        "stratum_rows AS stratum_lines",
    )


def query_distribution_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly distribution drift of a data folder's order lines."""
    return distribution_drift(SilverView(spark, folder).read("sales"))


def query_quantity_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find quantity outliers in a data folder's order lines."""
    sales = SilverView(spark, folder).read("sales")
    return quantity_outliers(
        materialize(sales.select(*LINE_KEY, "product_key", "order_quantity"))
    )


def query_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a 1% stratified sample of a data folder's order lines."""
    return audit_sample(union_sales_exports(RawTables(spark, folder)))


DISTRIBUTION_DRIFT_SQL = f"""
WITH {SALES_CTE},
counts AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, feature, coalesce(bin::VARCHAR, 'none') AS bin,
        count(*) AS n
    FROM (
        SELECT order_date, 'territory' AS feature, territory_key AS bin FROM sales
        UNION ALL SELECT order_date, 'quantity', {DRIFT_FEATURES["quantity"]} FROM sales
    ) WHERE order_date IS NOT NULL GROUP BY ALL
),
shifted AS (SELECT * REPLACE ((order_month + INTERVAL 1 MONTH)::DATE AS order_month) FROM counts),
shares AS (
    SELECT feature, order_month,
        (coalesce(counts.n, 0) + 0.5) / (sum(counts.n) OVER pair + 0.5 * count(*) OVER pair) AS a,
        (coalesce(shifted.n, 0) + 0.5) / (sum(shifted.n) OVER pair + 0.5 * count(*) OVER pair) AS b
    FROM counts FULL JOIN shifted USING (feature, order_month, bin)
    WINDOW pair AS (PARTITION BY feature, order_month)
)
SELECT feature, order_month, count(*) AS bin_count, sum((a - b) * ln(a / b)) AS psi
FROM shares WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY ALL"""

QUANTITY_OUTLIERS_SQL = f"""
WITH {SALES_CTE},
centred AS (
    SELECT order_number, order_line_item, product_key, order_quantity,
        median(order_quantity::DOUBLE) OVER (PARTITION BY product_key) AS median_quantity
    FROM sales WHERE product_key IS NOT NULL AND order_quantity IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY product_key) >= 20
)
SELECT *, median(abs(order_quantity - median_quantity)) OVER (PARTITION BY product_key) AS mad
FROM centred QUALIFY abs(order_quantity - median_quantity) > 10 * greatest(mad, 1)"""
