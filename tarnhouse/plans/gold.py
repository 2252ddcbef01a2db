"""The Gold job: business metrics per product, territory and month, and returns per model.

Revenue is quantity times the current list price. The product name is the model name, and 'orders' counts order lines.
Lines are inner-joined to products, so unmatched lines are dropped and conflicting product rows cause join fan-out.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.periods import month_name, month_start
from tarnhouse.incremental.corrections import read_corrected_silver
from tarnhouse.operators.conform import (
    sum_by_key,
    decimals_to_doubles,
    with_labels,
    union_by_name,
)
from tarnhouse.operators.skew import skew_join
from tarnhouse.plans.bronze import create_scratch_lake
from tarnhouse.plans.silver import (
    LINE_KEY,
    PRODUCT_CTE,
    SALES_COLUMNS,
    SALES_CTE,
    SilverView,
    refresh_silver,
)
from tarnhouse.storage.formats import PATH_ONLY, Formats
from tarnhouse.storage.lake import Lake, Release, TableReader, derive
from tarnhouse.storage.scratch import materialize

SILVER_SOURCES = ("sales", "product", "territory", "returns")

TERRITORY_NAMES = ("region", "country", "continent")
MONTH_NAMES = ("calendar_year", "month_name")
MODEL_NAMES = ("product_category", "product_name")


def product_lookup(product: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the product dimension columns used by the metrics, renamed for Gold, plus any `extra_cols`."""
    renames = {"product_price": "unit_price", "model_name": "product_name"}
    return product.select(
        "product_key", "product_sku", *renames, "product_category", *extra_cols
    ).withColumnsRenamed(renames)


def territory_lookup(territory: DataFrame) -> DataFrame:
    """Select the territory attributes, with the join key renamed to match the order lines."""
    return territory.select(
        F.col("sales_territory_key").try_cast("bigint").alias("territory_key"),
        *TERRITORY_NAMES,
    )


def enrich_sales(sales: DataFrame, product: DataFrame) -> DataFrame:
    """Add the product's SKU, unit price, name and category to each order line."""
    lookup_df = product_lookup(product)
    return skew_join(sales, lookup_df, ["product_key"], spread_by=LINE_KEY).select(
        *sales.columns, *lookup_df.columns[1:]
    )


def join_product(
    totals_df: DataFrame, product: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join totals to the product lookup. A key has few totals rows but may have many conflicting product rows."""
    return skew_join(product_lookup(product, *extra_cols), totals_df, ["product_key"])


def with_revenue(
    totals_df: DataFrame, product: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join totals that have a product_key and `units` to the product lookup, and add their exact `revenue`."""
    return join_product(totals_df, product, *extra_cols).selectExpr(
        "*", "units * unit_price AS revenue"
    )


def sales_totals(sales: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate `units` and `orders` by product_key and `group_cols`.

    The metrics pre-aggregate order lines before joining prices. This gives the same sums as pricing
    each line, but the join shuffles far fewer rows and best-selling products don't cause skew.
    """
    return sales.groupBy("product_key", *group_cols).agg(
        F.sum("order_quantity").alias("units"), F.count("order_number").alias("orders")
    )


def compute_product_metrics(totals_df: DataFrame, product: DataFrame) -> DataFrame:
    """Compute product metrics with exact revenue from `sales_totals` or running totals with the same schema."""
    aliases = {
        "revenue": "total_revenue",
        "units": "units_sold",
        "orders": "total_orders",
    }
    metrics_df = _sum_columns(
        with_revenue(totals_df, product),
        ["product_key", "product_name", "product_category"],
        aliases,
    )
    return metrics_df.filter("total_revenue > 0")


def compute_territory_metrics(
    sales: DataFrame, product: DataFrame, territory: DataFrame
) -> DataFrame:
    """Compute territory metrics with exact revenue. Results are additive across disjoint sets of order lines."""
    return territory_metrics_from_totals(
        sales_totals(sales, "territory_key"), product, territory
    )


def territory_metrics_from_totals(
    totals_df: DataFrame, product: DataFrame, territory: DataFrame
) -> DataFrame:
    """Compute territory metrics from totals per product_key and territory_key."""
    aliases = {
        "revenue": "regional_revenue",
        "units": "regional_units_sold",
        "orders": "order_count",
    }
    metrics_df = _sum_columns(
        with_revenue(totals_df, product), ["territory_key"], aliases
    )
    return sum_by_key(
        metrics_df.join(territory_lookup(territory), "territory_key").drop(
            "territory_key"
        ),
        TERRITORY_NAMES,
    )


def monthly_figures(sales: DataFrame, product: DataFrame) -> DataFrame:
    """Compute monthly metrics with exact revenue. Results are additive across disjoint sets of order lines."""
    return compute_monthly_metrics(
        sales_totals(sales, month_start("order_date").alias("month")), product
    )


def compute_monthly_metrics(totals_df: DataFrame, product: DataFrame) -> DataFrame:
    """Compute monthly metrics from totals per product_key and `month`."""
    aliases = {"revenue": "monthly_revenue", "orders": "monthly_orders"}
    return _sum_columns(with_revenue(totals_df, product), ["month"], aliases).select(
        F.year("month").alias("calendar_year"),
        month_name("month").alias("month_name"),
        *aliases.values(),
    )


def product_performance(silver: TableReader) -> DataFrame:
    """Return revenue, units and order line count for every product with positive revenue."""
    return decimals_to_doubles(
        compute_product_metrics(
            sales_totals(silver.read("sales")), silver.read("product")
        )
    )


def territory_performance(silver: TableReader) -> DataFrame:
    """Return revenue, units and order line count per region, country and continent, excluding unknown territories."""
    return decimals_to_doubles(
        compute_territory_metrics(*map(silver.read, ("sales", "product", "territory")))
    )


def monthly_performance(silver: TableReader) -> DataFrame:
    """Return revenue and order line count per year and month name. Lines with a null date form their own group."""
    return decimals_to_doubles(
        monthly_figures(silver.read("sales"), silver.read("product"))
    )


def returns_totals(returns: DataFrame) -> DataFrame:
    """Aggregate `units_returned` and `return_count` by product_key. Identical rows count as separate returns."""
    quantity = F.col("return_quantity").try_cast("bigint")
    return returns.groupBy(
        F.col("product_key").try_cast("bigint").alias("product_key")
    ).agg(
        F.sum(quantity).alias("units_returned"), F.count(quantity).alias("return_count")
    )


def compute_returns_metrics(totals_df: DataFrame, product: DataFrame) -> DataFrame:
    """Compute returns metrics from `returns_totals` or running totals with the same schema."""
    return sum_by_key(
        join_product(totals_df, product).select(
            *MODEL_NAMES, "units_returned", "return_count"
        ),
        MODEL_NAMES,
    )


def returns_performance(silver: TableReader) -> DataFrame:
    """Compute returned units and the number of returns per category and model."""
    return compute_returns_metrics(
        returns_totals(silver.read("returns")), silver.read("product")
    )


TABLE_BUILDERS: dict[str, Callable[[TableReader], DataFrame]] = {
    "product_performance": product_performance,
    "territory_performance": territory_performance,
    "monthly_finance_performance": monthly_performance,
    "returns_performance": returns_performance,
}

# Each table's source columns for `to_stacked_schema`: three grouping columns, then revenue, units and a count.
_STACKED_SOURCE_COLUMNS = {
    "product_performance": (
        "product_key",
        "product_name",
        "product_category",
        "total_revenue",
        "units_sold",
        "total_orders",
    ),
    "territory_performance": (
        *TERRITORY_NAMES,
        "regional_revenue",
        "regional_units_sold",
        "order_count",
    ),
    "monthly_finance_performance": (
        *MONTH_NAMES,
        "NULL",
        "monthly_revenue",
        "NULL",
        "monthly_orders",
    ),
    "returns_performance": (
        *MODEL_NAMES,
        "NULL",
        "NULL",
        "units_returned",
        "return_count",
    ),
}
_STACKED_TYPES = {
    "group_1": "string",
    "group_2": "string",
    "group_3": "string",
    "revenue": "double",
    "units": "bigint",
    "counted": "bigint",
}


def refresh_gold(
    lake: Lake,
    tables: Iterable[str] | None = None,
    approve: Callable[[Release], None] | None = None,
    keep_previous: bool = False,
) -> Release:
    """Rebuild all or selected Gold tables from stored Silver, including merged corrections.

    The new tables are published atomically, and only if every write succeeds and `approve` does not raise.
    A full refresh also unpublishes tables that earlier runs published under other names. The previous release's
    data and tables are deleted, unless `keep_previous` retains them for in-flight queries.
    """
    silver = read_corrected_silver(lake)
    builds = {
        table: derive(TABLE_BUILDERS[table], silver)
        for table in (TABLE_BUILDERS if tables is None else tables)
    }
    replaced_tables = builds.keys() & lake.gold.names()
    release = lake.gold.publish(builds, exclusive=tables is None, approve=approve)
    if replaced_tables and not keep_previous:
        lake.gold.clear_standby(replaced_tables)
    return release


def to_stacked_schema(table: str, df: DataFrame) -> DataFrame:
    """Project a Gold table onto the common schema: table_name, group_1 to group_3, revenue, units, counted."""
    return df.selectExpr(*_stacked_columns(table))


def build_scratch_lake(
    spark: SparkSession, folder: str, formats: Formats = Formats()
) -> Lake:
    """Create a scratch lake with Silver and Gold built from a data folder's raw tables."""
    lake = create_scratch_lake(spark, folder, formats)
    refresh_silver(lake)
    refresh_gold(lake)
    return lake


def build_silver_lake(spark: SparkSession, folder: str, tables: Iterable[str]) -> Lake:
    """Build the given Silver tables from a data folder in a scratch lake, as path copies only, for a downstream job."""
    path_only_lake = create_scratch_lake(spark, folder, PATH_ONLY)
    refresh_silver(path_only_lake, tables)
    return Lake(spark, path_only_lake.root)


def query_sales_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Return the enriched order lines for a data folder."""
    silver = SilverView(spark, folder)
    return enrich_sales(
        silver.read("sales").select(*SALES_COLUMNS), materialize(silver.read("product"))
    )


def query_product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the product metrics for a data folder."""
    return _build_table(spark, folder, "product_performance", ["sales", "product"])


def query_territory_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the territory metrics for a data folder."""
    return _build_table(
        spark, folder, "territory_performance", ["sales", "product", "territory"]
    )


def query_monthly_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the monthly metrics for a data folder. The result is sorted by year, then month name."""
    return _build_table(
        spark, folder, "monthly_finance_performance", ["sales", "product"]
    ).orderBy(*MONTH_NAMES)


def query_returns_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the returns metrics for a data folder."""
    return _build_table(spark, folder, "returns_performance", ["returns", "product"])


def query_gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the Gold job on a data folder and return totals for the path and catalog copies of each table."""
    release = refresh_gold(build_silver_lake(spark, folder, SILVER_SOURCES))
    agg_exprs = [
        F.count("*").alias("row_count"),
        F.sum(F.col("revenue").cast("decimal(28,6)")).cast("double").alias("revenue"),
        F.sum("units").alias("units"),
        F.sum("counted").alias("counted"),
    ]
    return union_by_name(
        with_labels(
            to_stacked_schema(table, df).agg(*agg_exprs),
            table_name=table,
            storage=storage,
        )
        for table, storage, df in release.copies()
    )


def _build_table(
    spark: SparkSession, folder: str, table: str, silver_tables: Iterable[str]
) -> DataFrame:
    return refresh_gold(build_silver_lake(spark, folder, silver_tables), [table]).read(
        table
    )


def _sum_columns(
    df: DataFrame, keys: Iterable[str], aliases: dict[str, str]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(column).alias(alias) for column, alias in aliases.items())
    )


def _stacked_columns(table: str) -> list[str]:
    mappings = zip(_STACKED_SOURCE_COLUMNS[table], _STACKED_TYPES.items(), strict=True)
    return [
        f"'{table}' AS table_name",
        *(
            f"CAST({column} AS {dtype}) AS {alias}"
            for column, (alias, dtype) in mappings
        ),
    ]


_ENRICHED_CLAUSE = """
enriched AS (
    SELECT sales.*, product_sku, product_price AS unit_price, model_name AS product_name, product_category,
        product_subcategory, product_cost, order_quantity::DECIMAL(20, 0) * product_price AS revenue
    FROM sales JOIN product USING (product_key)
)"""

ENRICHED_CTE = f"{SALES_CTE}, {PRODUCT_CTE}, {_ENRICHED_CLAUSE}"

# CTEs for the four Gold tables. The enclosing query must define `sales`, `product` and `silver_returns`.
METRICS_CTE = f"""{_ENRICHED_CLAUSE},
product_performance AS (
    SELECT product_key, product_name, product_category, sum(revenue)::DOUBLE AS total_revenue,
        sum(order_quantity)::BIGINT AS units_sold, count(order_number) AS total_orders
    FROM enriched GROUP BY ALL HAVING sum(revenue) > 0
),
territory_performance AS (
    SELECT region, country, continent, sum(revenue)::DOUBLE AS regional_revenue,
        sum(order_quantity)::BIGINT AS regional_units_sold, count(order_number) AS order_count
    FROM enriched JOIN raw_territory ON territory_key = sales_territory_key GROUP BY ALL
),
monthly_finance_performance AS (
    SELECT year(order_date)::INTEGER AS calendar_year, monthname(order_date) AS month_name,
        sum(revenue)::DOUBLE AS monthly_revenue, count(order_number) AS monthly_orders
    FROM enriched GROUP BY ALL
),
returns_performance AS (
    SELECT product_category, model_name AS product_name, sum(return_quantity)::BIGINT AS units_returned,
        count(return_quantity) AS return_count
    FROM silver_returns JOIN product USING (product_key) GROUP BY ALL
)"""

GOLD_CTE = f"{SALES_CTE}, {PRODUCT_CTE}, silver_returns AS (SELECT * FROM raw_returns), {METRICS_CTE}"

SALES_ENRICHED_SQL = f"WITH {ENRICHED_CTE} SELECT * EXCLUDE (product_subcategory, product_cost, revenue) FROM enriched"

PRODUCT_PERFORMANCE_SQL = f"WITH {GOLD_CTE} SELECT * FROM product_performance"

TERRITORY_PERFORMANCE_SQL = f"WITH {GOLD_CTE} SELECT * FROM territory_performance"

MONTHLY_PERFORMANCE_SQL = f"""
WITH {GOLD_CTE} SELECT * FROM monthly_finance_performance ORDER BY calendar_year NULLS FIRST, month_name NULLS FIRST"""

RETURNS_PERFORMANCE_SQL = f"WITH {GOLD_CTE} SELECT * FROM returns_performance"

STACKED_METRICS_SQL = " UNION ALL ".join(
    f"SELECT {', '.join(_stacked_columns(table))} FROM {table}"
    for table in TABLE_BUILDERS
)

STACKED_GOLD_SQL = f"WITH {GOLD_CTE} {STACKED_METRICS_SQL}"

GOLD_TOTALS_SQL = f"""
SELECT table_name, unnest(['path', 'catalog']) AS storage, count(counted) AS row_count,
    sum(revenue::DECIMAL(28, 2))::DOUBLE AS revenue, sum(units)::BIGINT AS units, sum(counted)::BIGINT AS counted
FROM (SELECT unnest({list(TABLE_BUILDERS)}) AS table_name) LEFT JOIN ({STACKED_GOLD_SQL}) USING (table_name)
GROUP BY table_name"""
