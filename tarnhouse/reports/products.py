"""Product reports: return rates, top sellers, ABC classification and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnhouse.operators.conform import sum_by_key, decimals_to_doubles
from tarnhouse.operators.pairs import frequent_pairs
from tarnhouse.operators.sequences import with_preceding_sums
from tarnhouse.operators.skew import skew_join
from tarnhouse.plans.gold import (
    ENRICHED_CTE,
    MODEL_NAMES,
    returns_totals,
    sales_totals,
    territory_lookup,
    join_product,
)
from tarnhouse.plans.silver import EXPORTS_CTE, SilverView
from tarnhouse.reports.revenue import product_revenue, safe_divide
from tarnhouse.storage.lake import TableReader
from tarnhouse.storage.scratch import materialize

# A product qualifies for a class if higher-ranked products account for less than this percentage of revenue.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def return_rates(silver: TableReader) -> DataFrame:
    """Compute units sold, units returned and return rate per category and model. The rate is null without net sales."""
    sold = sales_totals(silver.read("sales")).selectExpr(
        "product_key", "units AS units_sold"
    )
    returned = returns_totals(silver.read("returns")).select(
        "product_key", "units_returned"
    )
    by_product = join_product(
        sold.unionByName(returned, allowMissingColumns=True), silver.read("product")
    )
    return (
        sum_by_key(
            by_product.select(*MODEL_NAMES, "units_sold", "units_returned"), MODEL_NAMES
        )
        .fillna(0, ["units_sold", "units_returned"])
        .withColumn(
            "return_rate",
            F.when(
                F.col("units_sold") > 0, safe_divide("units_returned", "units_sold")
            ),
        )
    )


def top_products(silver: TableReader, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by revenue per territory and year, with their share of all positive product revenue.

    Spark applies the limit before the shuffle, so each task shuffles only its local top N.
    """
    market_keys = ["territory_key", "order_year"]
    year = F.year("order_date").alias("order_year")
    revenue_totals = materialize(
        product_revenue(
            silver.read("sales"), silver.read("product"), "territory_key", year
        ).filter("revenue > 0")
    )
    rank = F.row_number().over(
        Window.partitionBy(*market_keys).orderBy(F.desc("revenue"), "product_key")
    )
    return decimals_to_doubles(
        revenue_totals.withColumn("revenue_rank", rank)
        .filter(F.col("revenue_rank") <= top_n)
        .join(
            revenue_totals.groupBy(*market_keys).agg(F.sum("revenue").alias("total")),
            market_keys,
        )
        .join(territory_lookup(silver.read("territory")), "territory_key", "left_semi")
        .select(
            *market_keys,
            "revenue_rank",
            "product_key",
            "revenue",
            safe_divide("revenue", "total").alias("revenue_share"),
        )
    )


def abc_classes(silver: TableReader) -> DataFrame:
    """Rank all products with positive revenue and add their cumulative share and ABC class."""
    revenue_totals = materialize(
        product_revenue(silver.read("sales"), silver.read("product")).filter(
            "revenue > 0"
        )
    )
    total = F.lit(revenue_totals.agg(F.sum("revenue")).first()[0] or 0)
    ranked = with_preceding_sums(
        revenue_totals.withColumn("descending", -F.col("revenue")),
        keys=[],
        order=["descending", "product_key"],
        products_above=F.lit(1),
        revenue_above=F.col("revenue"),
    )
    classes = [
        F.when(F.col("revenue_above") * 100 < total * limit, name)
        for name, limit in ABC_THRESHOLDS.items()
    ]
    return ranked.select(
        "product_key",
        F.col("revenue").cast("double"),
        (F.col("products_above") + 1).alias("revenue_rank"),
        safe_divide(F.col("revenue_above") + F.col("revenue"), total).alias(
            "cumulative_share"
        ),
        F.coalesce(*classes, F.lit("C")).alias("abc_class"),
    )


def basket_pairs(sales: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs found in at least `min_orders` orders, with confidence and lift. All orders are included."""
    basket_items = materialize(
        sales.selectExpr("order_number AS basket", "product_key AS item")
        .dropna()
        .distinct()
    )
    frequent_items = materialize(
        basket_items.groupBy("item")
        .agg(F.count("*").alias("orders"))
        .filter(F.col("orders") >= min_orders)
    )

    pairs = materialize(frequent_pairs(basket_items, min_orders))
    for side in "ab":
        item_counts = frequent_items.selectExpr(
            f"item AS item_{side}", f"orders AS orders_{side}"
        )
        pairs = skew_join(
            pairs, item_counts, [f"item_{side}"], spread_by=["item_a", "item_b"]
        )
    confidence = safe_divide("baskets", "orders_a")
    return pairs.select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("baskets").alias("pair_orders"),
        "orders_a",
        "orders_b",
        confidence.alias("confidence"),
        (confidence * F.col("all_baskets") / F.col("orders_b")).alias("lift"),
    )


def query_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the return rates for a data folder."""
    return return_rates(SilverView(spark, folder))


def query_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products per territory and year for a data folder."""
    return top_products(SilverView(spark, folder))


def query_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ABC product classification for a data folder."""
    return abc_classes(SilverView(spark, folder))


def query_basket_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product pairs frequently bought together for a data folder."""
    return basket_pairs(SilverView(spark, folder).sales_with_repeats())


RETURN_RATES_SQL = f"""
WITH {ENRICHED_CTE},
moves AS (
    SELECT product_category, product_name, order_quantity AS sold, 0 AS returned FROM enriched
    UNION ALL SELECT product_category, model_name, 0, return_quantity FROM raw_returns JOIN product USING (product_key)
)
SELECT product_category, product_name, coalesce(sum(sold), 0)::BIGINT AS units_sold,
    coalesce(sum(returned), 0)::BIGINT AS units_returned,
    if(sum(sold) > 0, coalesce(sum(returned), 0) / sum(sold), NULL) AS return_rate
FROM moves GROUP BY ALL"""

TOP_PRODUCTS_SQL = f"""
WITH {ENRICHED_CTE},
sums AS (
    SELECT territory_key, year(order_date)::INTEGER AS order_year, product_key, sum(revenue) AS earned
    FROM enriched JOIN raw_territory ON territory_key = sales_territory_key
    WHERE order_date IS NOT NULL GROUP BY ALL HAVING sum(revenue) > 0
)
SELECT territory_key, order_year,
    (row_number() OVER (market ORDER BY earned DESC, product_key))::INTEGER AS revenue_rank,
    product_key, earned::DOUBLE AS revenue, earned::DOUBLE / (sum(earned) OVER market)::DOUBLE AS revenue_share
FROM sums WINDOW market AS (PARTITION BY territory_key, order_year) QUALIFY revenue_rank <= 10"""

ABC_CLASSES_SQL = f"""
WITH {ENRICHED_CTE},
ranked AS (
    SELECT product_key, sum(revenue) AS earned, row_number() OVER best_first AS revenue_rank,
        sum(sum(revenue)) OVER best_first AS so_far, sum(sum(revenue)) OVER () AS total
    FROM enriched GROUP BY product_key HAVING sum(revenue) > 0
    WINDOW best_first AS (ORDER BY sum(revenue) DESC, product_key)
)
SELECT product_key, earned::DOUBLE AS revenue, revenue_rank, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN (so_far - earned) * 100 < total * 80 THEN 'A' WHEN (so_far - earned) * 100 < total * 95 THEN 'B'
        ELSE 'C' END AS abc_class
FROM ranked"""

BASKET_PAIRS_SQL = f"""
WITH {EXPORTS_CTE},
bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_key) AS orders
    FROM (SELECT DISTINCT order_number, product_key FROM exports)
    WHERE order_number IS NOT NULL AND product_key IS NOT NULL
)
SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS pair_orders, a.orders AS orders_a,
    b.orders AS orders_b, count(*) / a.orders AS confidence,
    count(*) * (SELECT count(DISTINCT order_number) FROM bought) / (a.orders * b.orders) AS lift
FROM bought a JOIN bought b ON a.order_number = b.order_number AND a.product_key < b.product_key
GROUP BY a.product_key, b.product_key, a.orders, b.orders HAVING count(*) >= 3"""
