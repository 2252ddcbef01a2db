"""Star schema for self-service reporting: a sales fact that joins to its four dimensions without dropping rows.

Each dimension has one member per key, plus an unknown member with null attributes. The surrogate key `<name>_ref` is
the natural key cast to a string, or 'unknown', so it is stable across runs and needs no generated sequence.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.periods import month_name
from tarnhouse.incremental.corrections import read_corrected_silver
from tarnhouse.operators.conform import latest_per_key, cast_columns
from tarnhouse.operators.skew import skew_join
from tarnhouse.plans.gold import TERRITORY_NAMES, build_silver_lake
from tarnhouse.plans.silver import LINE_KEY, PRODUCT_CTE, SALES_CTE
from tarnhouse.session import run_in_parallel, create_local_dataframe
from tarnhouse.storage.lake import TableBuild, Lake, Release, TableReader
from tarnhouse.storage.scratch import materialize

FACT_TABLE = "fact_sales"
UNKNOWN = "unknown"


class Dimension(NamedTuple):
    """A dimension's Silver source table, its natural key, and the foreign key column in sales.

    Deduplication keeps each key's highest row by the `ranked` columns; `others` are additional attributes from that row.
    """

    table: str
    key: str
    line_column: str
    ranked: tuple[str, ...]
    others: tuple[str, ...] = ()
    derive: Callable[[DataFrame], DataFrame] = lambda df: df


def _with_year_and_month(days: DataFrame) -> DataFrame:
    return days.withColumns(
        {
            "calendar_year": F.year("calendar_date"),
            "month_name": month_name("calendar_date"),
        }
    )


DIMENSIONS = {
    "product": Dimension(
        "product",
        "product_key",
        "product_key",
        ("product_price", "model_name", "product_category"),
        ("product_subcategory", "product_name", "product_sku", "product_cost"),
    ),
    "customer": Dimension(
        "customer", "customer_key", "customer_key", ("annual_income", "occupation")
    ),
    "territory": Dimension(
        "territory", "sales_territory_key", "territory_key", TERRITORY_NAMES
    ),
    "date": Dimension(
        "calendar",
        "calendar_date",
        "order_date",
        ("calendar_year", "month_name"),
        derive=_with_year_and_month,
    ),
}

_REPORTED_COLUMNS = (
    *(
        *LINE_KEY,
        "order_quantity",
        "product_key",
        "model_name",
        "product_category",
        "customer_key",
        "annual_income",
    ),
    *(
        "occupation",
        "sales_territory_key",
        "country",
        "calendar_date",
        "calendar_year",
        "month_name",
    ),
)


def refresh_star(lake: Lake) -> Release:
    """Rebuild the sales fact and its dimensions from stored Silver and publish them in one Reports layer release."""
    silver = read_corrected_silver(lake)
    sales = silver.read("sales")

    def prepare_dim(name: str) -> tuple[DataFrame, DataFrame]:
        dimension = DIMENSIONS[name]
        members = materialize(
            _build_dimension(
                silver, dimension, dict(sales.dtypes)[dimension.line_column]
            )
        )
        dim_keys = members.select(F.col(dimension.key).alias(dimension.line_column))
        return members, materialize(
            sales.select(*dim_keys.columns)
            .distinct()
            .join(dim_keys, dim_keys.columns, "left_anti")
        )

    # Join order lines to each dimension's orphan keys. There are usually few, which avoids shuffling the order lines.
    builds, lines = {}, sales
    for name, (members, orphan_keys) in zip(
        DIMENSIONS, run_in_parallel(lake.spark, prepare_dim, DIMENSIONS), strict=True
    ):
        dimension, ref_col = DIMENSIONS[name], f"{name}_ref"
        keyed_members = members.select(
            F.col(dimension.key).cast("string").alias(ref_col), "*"
        )
        unknown_member = create_local_dataframe(
            lake.spark, [[UNKNOWN]], f"{ref_col} string"
        )
        builds[f"dim_{name}"] = TableBuild(
            keyed_members.unionByName(unknown_member, True),
            (("Silver", dimension.table),),
        )
        lines = skew_join(
            lines,
            orphan_keys.withColumn(ref_col, F.lit(UNKNOWN)),
            [dimension.line_column],
            "left",
            LINE_KEY,
        )
        lines = lines.withColumn(
            ref_col,
            F.coalesce(
                ref_col, F.col(dimension.line_column).cast("string"), F.lit(UNKNOWN)
            ),
        )

    sources = (("Silver", "sales"), *(build.sources[0] for build in builds.values()))
    fact = lines.select(
        *LINE_KEY, "order_quantity", *(f"{name}_ref" for name in DIMENSIONS)
    )
    return lake.reports.publish(builds | {FACT_TABLE: TableBuild(fact, sources)})


def join_dimensions(star: TableReader) -> DataFrame:
    """Join the sales fact to its four dimensions and add a `revenue` column."""
    lines = star.read(FACT_TABLE)
    for name in DIMENSIONS:
        lines = skew_join(
            lines, star.read(f"dim_{name}"), [f"{name}_ref"], spread_by=LINE_KEY
        )
    return lines.withColumn("revenue", F.col("order_quantity") * F.col("product_price"))


def query_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the star schema of a data folder, then join the fact table to all dimensions."""
    lake = build_silver_lake(
        spark,
        folder,
        ["sales", *(dimension.table for dimension in DIMENSIONS.values())],
    )
    return join_dimensions(refresh_star(lake)).select(*_REPORTED_COLUMNS, "revenue")


def _build_dimension(
    silver: TableReader, dimension: Dimension, key_type: str
) -> DataFrame:
    df = dimension.derive(
        cast_columns(silver.read(dimension.table), {dimension.key: key_type})
    )
    attributes = [*dimension.ranked, *dimension.others]
    return latest_per_key(
        df.select(dimension.key, *attributes).dropna(subset=dimension.key),
        [dimension.key],
        attributes,
    )


STAR_SCHEMA_SQL = f"""
WITH {SALES_CTE}, {PRODUCT_CTE},
products AS (
    SELECT * FROM product QUALIFY row_number() OVER (
        PARTITION BY product_key
        ORDER BY product_price DESC NULLS LAST, model_name DESC NULLS LAST, product_category DESC NULLS LAST
    ) = 1
),
customers AS (
    SELECT * FROM raw_customer QUALIFY row_number() OVER (
        PARTITION BY customer_key ORDER BY annual_income DESC NULLS LAST, occupation DESC NULLS LAST
    ) = 1
)
SELECT {", ".join(_REPORTED_COLUMNS)}, (order_quantity::DECIMAL(20, 0) * product_price)::DECIMAL(23, 2) AS revenue
FROM (SELECT * RENAME (product_key AS sold, customer_key AS buyer) FROM sales)
LEFT JOIN products ON product_key = sold LEFT JOIN customers ON customer_key = buyer
LEFT JOIN raw_territory ON sales_territory_key = territory_key
LEFT JOIN (SELECT *, year(calendar_date)::INT calendar_year, monthname(calendar_date) month_name FROM raw_calendar)
    ON calendar_date = order_date"""
