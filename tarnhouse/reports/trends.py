"""Revenue and margin over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnhouse.functions.periods import month_index, month_start
from tarnhouse.operators.conform import decimals_to_doubles
from tarnhouse.plans.gold import (
    ENRICHED_CTE,
    with_revenue,
    sales_totals,
    territory_lookup,
)
from tarnhouse.plans.silver import SilverView, filter_dated_lines
from tarnhouse.reports.revenue import product_revenue, safe_divide
from tarnhouse.storage.lake import TableReader


def margin_rollup(silver: TableReader) -> DataFrame:
    """Roll up revenue, cost and margin by year, category and subcategory, with subtotals and a grand total.

    `rollup_level` is the row's number of grouping columns, which distinguishes a subtotal from a group with null keys.
    Only lines with a quantity, a price and a cost are included.
    """
    levels = ["order_year", "product_category", "product_subcategory"]
    totals = sales_totals(
        silver.read("sales"), F.year("order_date").alias("order_year")
    )
    subcategory_totals = (
        with_revenue(
            totals, silver.read("product"), "product_subcategory", "product_cost"
        )
        .dropna(subset=["revenue", "product_cost"])
        .groupBy(*levels)
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum(F.col("units") * F.col("product_cost")).alias("cost"),
        )
    )
    rolled_up = subcategory_totals.rollup(*levels).agg(
        (len(levels) - F.bit_count(F.grouping_id())).alias("rollup_level"),
        F.sum("revenue").alias("revenue"),
        F.sum("cost").alias("total_cost"),
        (F.sum("revenue") - F.sum("cost")).alias("margin"),
    )
    metrics = rolled_up.select(
        "rollup_level", *levels, "revenue", "total_cost", "margin"
    )
    return decimals_to_doubles(
        metrics.withColumn("margin_rate", safe_divide("margin", "revenue"))
    )


def monthly_growth(silver: TableReader) -> DataFrame:
    """Compute monthly and year-to-date revenue per category, with month-over-month and year-over-year growth.

    Growth is null if the comparison month has no positive revenue.
    """
    totals = sales_totals(
        filter_dated_lines(silver.read("sales")),
        month_start("order_date").alias("order_month"),
    )
    monthly = (
        with_revenue(totals, silver.read("product"))
        .filter("revenue IS NOT NULL")
        .groupBy("product_category", "order_month")
        .agg(F.sum("revenue").alias("revenue"))
    )
    month_window = Window.partitionBy("product_category").orderBy(
        month_index("order_month")
    )
    ytd_window = Window.partitionBy("product_category", F.year("order_month")).orderBy(
        "order_month"
    )

    def growth_rate(months_back: int) -> Column:
        prior_revenue = F.max("revenue").over(
            month_window.rangeBetween(-months_back, -months_back)
        )
        return F.when(
            prior_revenue > 0,
            safe_divide(F.col("revenue") - prior_revenue, prior_revenue),
        )

    trend = monthly.withColumns(
        {"month_growth": growth_rate(1), "year_growth": growth_rate(12)}
    )
    year_to_date = F.sum("revenue").over(ytd_window).alias("ytd_revenue")
    return decimals_to_doubles(
        trend.select(*monthly.columns, year_to_date, "month_growth", "year_growth")
    )


def territory_date_spine(territory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build a date spine of every territory_key and calendar_date, for reports that must include days without data."""
    date_range = calendar.agg(
        F.sequence(F.min("calendar_date"), F.max("calendar_date"))
    ).scalar()
    territory_dates = territory_lookup(territory).select(
        "territory_key", date_range.alias("span")
    )
    return (
        territory_dates.select(
            "territory_key", F.explode("span").alias("calendar_date")
        )
        .join(calendar, "calendar_date", "left_semi")
        .select("territory_key", "calendar_date")
    )


def daily_trend(
    silver: TableReader, window_sizes: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute revenue per territory and calendar day (0 if no sales), with moving averages over `window_sizes` days."""
    keys = ["territory_key", "calendar_date"]
    sales = filter_dated_lines(silver.read("sales")).withColumnRenamed(
        "order_date", "calendar_date"
    )
    daily = (
        product_revenue(sales, silver.read("product"), *keys)
        .groupBy(*keys)
        .agg(F.sum("revenue").alias("revenue"))
    )
    day_window = Window.partitionBy("territory_key").orderBy(
        F.unix_date("calendar_date")
    )

    def moving_average(days: int) -> Column:
        trailing_window = day_window.rangeBetween(1 - days, 0)
        return safe_divide(
            F.sum("revenue").over(trailing_window), F.count("*").over(trailing_window)
        )

    return decimals_to_doubles(
        territory_date_spine(silver.read("territory"), silver.read("calendar"))
        .join(daily, keys, "left")
        .withColumn("revenue", F.coalesce("revenue", F.lit(0)))
        .withColumns(
            {f"avg_{days}_days": moving_average(days) for days in window_sizes}
        )
    )


def query_margin_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the margin rollup for a data folder."""
    return margin_rollup(SilverView(spark, folder))


def query_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly revenue trend for a data folder."""
    return monthly_growth(SilverView(spark, folder))


def query_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily revenue trend for a data folder."""
    return daily_trend(SilverView(spark, folder))


MARGIN_ROLLUP_SQL = f"""
WITH {ENRICHED_CTE},
costed AS (
    SELECT year(order_date)::INTEGER AS order_year, product_category, product_subcategory, revenue AS earned,
        order_quantity::DECIMAL(20, 0) * product_cost AS spent
    FROM enriched WHERE revenue IS NOT NULL AND product_cost IS NOT NULL
)
SELECT (3 - grouping(order_year) - grouping(product_category) - grouping(product_subcategory))::INTEGER AS rollup_level,
    order_year, product_category, product_subcategory, sum(earned)::DOUBLE AS revenue, sum(spent)::DOUBLE AS total_cost,
    sum(earned - spent)::DOUBLE AS margin, sum(earned - spent)::DOUBLE / nullif(sum(earned), 0)::DOUBLE AS margin_rate
FROM costed GROUP BY ROLLUP (order_year, product_category, product_subcategory) HAVING count(*) > 0"""

MONTHLY_GROWTH_SQL = f"""
WITH {ENRICHED_CTE},
monthly AS (
    SELECT product_category, date_trunc('month', order_date)::DATE AS order_month, sum(revenue) AS earned
    FROM enriched WHERE order_date IS NOT NULL AND revenue IS NOT NULL GROUP BY ALL
)
SELECT m.product_category, m.order_month, m.earned::DOUBLE AS revenue,
    (sum(m.earned) OVER (PARTITION BY m.product_category, year(m.order_month) ORDER BY m.order_month))::DOUBLE
        AS ytd_revenue,
    (m.earned - p.earned)::DOUBLE / p.earned::DOUBLE AS month_growth,
    (m.earned - y.earned)::DOUBLE / y.earned::DOUBLE AS year_growth
FROM monthly m
LEFT JOIN monthly p ON p.product_category IS NOT DISTINCT FROM m.product_category
    AND p.order_month = m.order_month - INTERVAL 1 MONTH AND p.earned > 0
LEFT JOIN monthly y ON y.product_category IS NOT DISTINCT FROM m.product_category
    AND y.order_month = m.order_month - INTERVAL 1 YEAR AND y.earned > 0"""

DAILY_TREND_SQL = f"""
WITH {ENRICHED_CTE},
frame AS (
    SELECT sales_territory_key AS territory_key, unnest((SELECT list(calendar_date) FROM raw_calendar)) AS order_date
    FROM raw_territory
),
daily AS (
    SELECT territory_key, order_date AS calendar_date, coalesce(sum(revenue), 0) AS earned
    FROM frame LEFT JOIN enriched USING (territory_key, order_date) GROUP BY ALL
)
SELECT territory_key, calendar_date, earned::DOUBLE AS revenue,
    avg(earned) OVER (by_day RANGE INTERVAL 6 DAY PRECEDING) AS avg_7_days,
    avg(earned) OVER (by_day RANGE INTERVAL 27 DAY PRECEDING) AS avg_28_days
FROM daily WINDOW by_day AS (PARTITION BY territory_key ORDER BY calendar_date)"""
