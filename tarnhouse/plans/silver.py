"""Silver job: build the sales fact and a denormalized product dimension from Bronze, and pass other tables through."""

import re
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.parsing import (
    parse_date_sql,
    read_date,
    read_whole_number,
    parse_integer_sql,
)
from tarnhouse.functions.rows import evaluate_once
from tarnhouse.operators.conform import (
    align_types,
    require_columns,
    standardize_column_names,
    union_by_name,
    cast_columns,
)
from tarnhouse.operators.profile import table_counts_sql, table_profile
from tarnhouse.operators.skew import skew_join
from tarnhouse.plans.bronze import create_scratch_lake
from tarnhouse.session import run_in_parallel, create_local_dataframe
from tarnhouse.sources.raw import RawTables
from tarnhouse.storage.lake import Lake, Release, TableReader, derive

SALES_TYPES = {
    "order_number": "string",
    "order_line_item": "int",
    "order_date": "date",
    "product_key": "bigint",
    "customer_key": "bigint",
    "territory_key": "bigint",
    "order_quantity": "int",
}
SALES_COLUMNS = tuple(SALES_TYPES)
LINE_KEY = ("order_number", "order_line_item")

# Order line types before the date and quantity are parsed. Deduplication compares these raw values.
EXPORT_TYPES = SALES_TYPES | {"order_date": "string", "order_quantity": "string"}
EXPORT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in EXPORT_TYPES.items())

# Amounts inferred as floating point are cast to this type so that their sums are exact.
MONEY = "decimal(18,6)"

_SALES_EXPORT = re.compile(r"sales(_data)?_[0-9]{4}")


def read_export(bronze: TableReader, table: str) -> DataFrame:
    """Read a Bronze table with snake_case column names, falling back to the name `<table>_data`."""
    alias, names = f"{table}_data", bronze.names()
    return standardize_column_names(
        bronze.read(alias if alias in names and table not in names else table)
    )


def sales_export_names(bronze: TableReader) -> list[str]:
    """List the yearly sales tables, oldest first. New years are discovered automatically."""
    names = sorted(
        filter(_SALES_EXPORT.fullmatch, bronze.names()), key=lambda name: name[-4:]
    )
    if not names:
        raise LookupError("Bronze has no sales_<year> table")
    return names


def read_sales_exports(bronze: TableReader) -> dict[str, DataFrame]:
    """Return the yearly sales tables by name, oldest first, with types aligned for a union. Raise on missing columns."""
    names = sales_export_names(bronze)
    exports = [read_export(bronze, name) for name in names]
    required_columns = {
        *SALES_COLUMNS,
        *(column for export in exports for column in export.columns),
    }
    for name, export in zip(names, exports, strict=True):
        require_columns(export, required_columns, name)
    return dict(zip(names, align_types(exports), strict=True))


def union_sales_exports(bronze: TableReader) -> DataFrame:
    """Union all sales exports without deduplicating or parsing them."""
    return union_by_name(read_sales_exports(bronze).values())


def to_export_schema(export: DataFrame) -> DataFrame:
    """Select and cast the seven sales columns of an export, with date and quantity as strings."""
    return cast_columns(export.select(*SALES_COLUMNS), EXPORT_TYPES)


def parse_order_lines(raw_sales: DataFrame) -> DataFrame:
    """Cast the sales columns to their Silver types. Unparseable values become null; no rows are dropped."""

    def parse_column(name: str, dtype: str) -> Column:
        target_type = SALES_TYPES[name]
        if dtype != "string":
            return F.col(name).try_cast(target_type)
        return (
            read_date(F.col(name))
            if target_type == "date"
            else read_whole_number(F.col(name), target_type)
        )

    mismatched_types = {
        name: dtype
        for name, dtype in raw_sales.dtypes
        if SALES_TYPES.get(name, dtype) != dtype
    }
    return raw_sales.withColumns(
        {name: parse_column(name, dtype) for name, dtype in mismatched_types.items()}
    )


def filter_dated_lines(sales: DataFrame) -> DataFrame:
    """Drop order lines with a null date, evaluating any upstream date parsing only once."""
    return sales.withColumn("order_date", evaluate_once("order_date")).filter(
        "order_date IS NOT NULL"
    )


def conform_sales(bronze: TableReader) -> DataFrame:
    """Deduplicate, then parse, all years' order lines. Rows differing only in format ('2' vs. '2.0') are both kept."""
    return parse_order_lines(union_sales_exports(bronze).distinct())


def join_product_categories(bronze: TableReader) -> DataFrame:
    """Left join products to their subcategory_name and category_name, leaving nulls for unmatched levels."""

    def read_with_bigint_keys(table: str) -> DataFrame:
        key_types = dict.fromkeys(
            ["product_key", "product_subcategory_key", "product_category_key"], "bigint"
        )
        return cast_columns(read_export(bronze, table), key_types)

    subcategories = read_with_bigint_keys("product_subcategories").select(
        "product_subcategory_key", "subcategory_name", "product_category_key"
    )
    categories = read_with_bigint_keys("product_categories").select(
        "product_category_key", "category_name"
    )
    products = skew_join(
        read_with_bigint_keys("product"),
        subcategories,
        ["product_subcategory_key"],
        "left",
        ["product_key"],
    )
    return skew_join(
        products, categories, ["product_category_key"], "left", ["product_key"]
    )


def conform_product(bronze: TableReader) -> DataFrame:
    """Return the distinct denormalized product rows. Conflicting rows for the same key are all kept."""
    products = join_product_categories(bronze)
    dtypes = dict(products.dtypes)
    columns_to_cast = [
        name
        for name in ("product_cost", "product_price")
        if not dtypes.get(name, "").startswith("decimal")
    ]
    return (
        cast_columns(products, dict.fromkeys(columns_to_cast, MONEY))
        .select(
            "product_key",
            "product_sku",
            "product_name",
            "model_name",
            *(
                F.col(f"product_{attribute}").alias(attribute)
                for attribute in ("color", "size", "style")
            ),
            "product_cost",
            "product_price",
            *(
                F.col(f"{level}_name").alias(f"product_{level}")
                for level in ("subcategory", "category")
            ),
        )
        .distinct()
    )


TABLE_BUILDERS: dict[str, Callable[[TableReader], DataFrame]] = {
    "sales": conform_sales,
    "product": conform_product,
    **{
        table: partial(read_export, table=table)
        for table in ("customer", "territory", "returns", "calendar")
    },
}


def refresh_silver(
    lake: Lake, tables: Iterable[str] = tuple(TABLE_BUILDERS)
) -> Release:
    """Rebuild Silver from the stored Bronze tables. Failures propagate so that Gold never runs on stale input."""
    bronze = lake.bronze.current()
    return lake.silver.publish(
        {table: derive(TABLE_BUILDERS[table], bronze) for table in tables}
    )


class SilverView:
    """A view of a data folder's Silver tables, computed on demand rather than persisted."""

    def __init__(self, spark: SparkSession, folder: str):
        self.bronze = RawTables(spark, folder)

    def names(self) -> list[str]:
        """List the Silver table names."""
        return sorted(TABLE_BUILDERS)

    def read(self, table: str) -> DataFrame:
        """Build the named Silver table from the raw data."""
        return TABLE_BUILDERS[table](self.bronze)

    def sales_with_repeats(self) -> DataFrame:
        """Return parsed order lines, skipping the deduplication shuffle for jobs that tolerate duplicates."""
        exports = (
            read_export(self.bronze, name) for name in sales_export_names(self.bronze)
        )
        return union_by_name(
            parse_order_lines(export.select(*SALES_COLUMNS)) for export in exports
        )


def query_silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the sales fact of a data folder."""
    return (
        refresh_silver(create_scratch_lake(spark, folder), ["sales"])
        .read("sales")
        .select(*SALES_COLUMNS)
    )


def query_silver_product(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the product dimension of a data folder."""
    return refresh_silver(create_scratch_lake(spark, folder), ["product"]).read(
        "product"
    )


def query_silver_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the Silver job on a data folder and profile the path and catalog copies of each table."""

    def profile_copy(table_copy: tuple[str, str, DataFrame]) -> tuple:
        table, storage, df = table_copy
        counts = table_profile(df).first()
        return (
            table,
            storage,
            counts.row_count,
            len(df.columns),
            counts.distinct_count,
            counts.null_value_count,
        )

    return create_local_dataframe(
        spark,
        run_in_parallel(
            spark,
            profile_copy,
            refresh_silver(create_scratch_lake(spark, folder)).copies(),
        ),
        "table_name string, storage string, row_count bigint, column_count int, "
        "distinct_count bigint, null_value_count bigint",
    )


EXPORTS_CTE = "exports AS ({})".format(
    " UNION ALL ".join(
        f"""SELECT 'raw_sales_{year}' AS export, order_number, order_line_item, order_date::VARCHAR AS order_date,
        product_key, customer_key, territory_key, order_quantity::VARCHAR AS order_quantity FROM raw_sales_{year}"""
        for year in (2020, 2021, 2022)
    )
)

PARSE_ORDER_LINES_SQL = f"* REPLACE ({parse_date_sql('order_date')} AS order_date, {parse_integer_sql('order_quantity')} AS order_quantity)"

SALES_CTE = f"{EXPORTS_CTE}, sales AS (SELECT {PARSE_ORDER_LINES_SQL} FROM (SELECT DISTINCT * EXCLUDE (export) FROM exports))"

PRODUCT_CTE = """
product AS (
    SELECT DISTINCT product_key, product_sku, product_name, model_name, product_color AS color, product_size AS size,
        product_style AS style, product_cost, product_price, subcategory_name AS product_subcategory,
        category_name AS product_category
    FROM raw_product
    LEFT JOIN raw_product_subcategories USING (product_subcategory_key)
    LEFT JOIN raw_product_categories USING (product_category_key)
)"""

SILVER_SALES_SQL = f"WITH {SALES_CTE} SELECT * FROM sales"

SILVER_PRODUCT_SQL = f"WITH {PRODUCT_CTE} SELECT * FROM product"

# The DuckDB relation that holds each Silver table's rows.
SILVER_RELATIONS = {
    table: table if table in ("sales", "product") else f"raw_{table}"
    for table in TABLE_BUILDERS
}

SILVER_COUNTS_SQL = f"""
WITH {SALES_CTE}, {PRODUCT_CTE}
SELECT table_name, unnest(['path', 'catalog']) AS storage, row_count, column_count, distinct_count, null_value_count
FROM ({table_counts_sql(SILVER_RELATIONS)})"""
