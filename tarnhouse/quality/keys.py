"""Checks for duplicate business keys and orphaned foreign keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.operators.conform import with_labels, union_by_name
from tarnhouse.operators.skew import skew_join
from tarnhouse.plans.silver import (
    EXPORTS_CTE,
    LINE_KEY,
    union_sales_exports,
    read_export,
    read_sales_exports,
)
from tarnhouse.session import run_in_parallel, create_local_dataframe
from tarnhouse.sources.raw import RAW_PREFIX, RawTables
from tarnhouse.storage.lake import TableReader
from tarnhouse.storage.scratch import materialize

# Maps each foreign key column to the parent table and column it references.
PARENT_KEYS = {
    "product_key": ("product", "product_key"),
    "customer_key": ("customer", "customer_key"),
    "territory_key": ("territory", "sales_territory_key"),
    "product_subcategory_key": ("product_subcategories", "product_subcategory_key"),
    "product_category_key": ("product_categories", "product_category_key"),
}
SALES_FOREIGN_KEYS = ("product_key", "customer_key", "territory_key")
OTHER_FOREIGN_KEYS = {
    "returns": ("product_key", "territory_key"),
    "product": ("product_subcategory_key",),
    "product_subcategories": ("product_category_key",),
}


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per duplicate key, with key_text, row_count, variant_count and differing_columns.

    Rows with a null in any key column are ignored. A single variant means harmless exact duplicates. Multiple
    variants are conflicts, which survive deduplication and cause join fan-out. Key hashes are counted first so
    that rows with a unique key skip the column comparison.
    """
    hashed_df = df.dropna(subset=list(keys)).withColumn("_hash", F.xxhash64(*keys))
    duplicate_hashes = materialize(
        hashed_df.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    value_columns = sorted(set(df.columns) - set(keys))
    # Wrap values in a struct so that min and max don't ignore nulls.
    diff_exprs = [
        F.when(F.min(F.struct(name)) != F.max(F.struct(name)), name)
        for name in value_columns
    ]
    return (
        skew_join(hashed_df, duplicate_hashes, ["_hash"], "left_semi")
        .groupBy(*keys, *value_columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*keys)
        .agg(
            F.concat_ws("/", *(F.col(key).cast("string") for key in keys)).alias(
                "key_text"
            ),
            F.sum("_copies").alias("row_count"),
            F.count("*").alias("variant_count"),
            F.concat_ws(",", *diff_exprs).alias("differing_columns"),
        )
        .filter("row_count > 1")
        .drop(*keys)
    )


def duplicate_business_keys(bronze: TableReader) -> DataFrame:
    """Run `find_duplicate_keys` for each `entity`: product, customer and sales (keyed by order number and line)."""
    sales = union_sales_exports(bronze)
    entities = {
        "product": (read_export(bronze, "product"), ["product_key"]),
        "customer": (read_export(bronze, "customer"), ["customer_key"]),
        "sales": (sales, LINE_KEY),
    }

    def check_entity(entity: str) -> DataFrame:
        return with_labels(find_duplicate_keys(*entities[entity]), entity=entity)

    return union_by_name(run_in_parallel(sales.sparkSession, check_entity, entities))


def select_foreign_keys(bronze: TableReader) -> dict[str, DataFrame]:
    """Select the foreign key columns of each Bronze table that has any."""
    sales_keys = {
        table: df.select(*SALES_FOREIGN_KEYS)
        for table, df in read_sales_exports(bronze).items()
    }
    return sales_keys | {
        table: read_export(bronze, table).select(*keys)
        for table, keys in OTHER_FOREIGN_KEYS.items()
    }


def key_usage(children: Mapping[str, DataFrame], parents: TableReader) -> DataFrame:
    """Count rows per foreign key value, returning table_name, column_name, key, `uses` and `is_orphan`.

    `children` must contain only foreign key columns. Values are aggregated before the join to the parent keys, so
    each table is scanned once and a hot key costs a single lookup.
    """

    def unpivot_keys(table: str, df: DataFrame) -> DataFrame:
        pairs = ", ".join(
            f"'{name}', try_cast({name} AS bigint)" for name in df.columns
        )
        return df.selectExpr(
            f"'{table}' AS table_name",
            f"stack({len(df.columns)}, {pairs}) AS (column_name, key)",
        )

    def read_parent_keys(column: str) -> DataFrame:
        table, key = PARENT_KEYS[column]
        return with_labels(
            read_export(parents, table).selectExpr(f"try_cast({key} AS bigint) AS key"),
            column_name=column,
        )

    columns = sorted({name for df in children.values() for name in df.columns})
    parent_keys = (
        union_by_name(map(read_parent_keys, columns))
        .distinct()
        .withColumn("is_known", F.lit(True))
    )
    return (
        union_by_name(unpivot_keys(table, df) for table, df in children.items())
        .groupBy("table_name", "column_name", "key")
        .agg(F.count("*").alias("uses"))
        .join(parent_keys, ["column_name", "key"], "left")
        .selectExpr(
            "table_name",
            "column_name",
            "key",
            "uses",
            "key IS NOT NULL AND is_known IS NULL AS is_orphan",
        )
    )


def count_orphan_keys(
    children: Mapping[str, DataFrame], parents: TableReader
) -> DataFrame:
    """Return row_count, null_rows, orphan_rows and distinct orphan_keys per table and foreign key column."""
    counts_df = (
        key_usage(children, parents)
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("uses").alias("row_count"),
            F.sum(F.when(F.col("key").isNull(), F.col("uses"))).alias("null_rows"),
            F.sum(F.when(F.col("is_orphan"), F.col("uses"))).alias("orphan_rows"),
            F.count_if("is_orphan").alias("orphan_keys"),
        )
    )
    foreign_keys = [
        (table, column) for table, df in children.items() for column in df.columns
    ]
    relations = create_local_dataframe(
        counts_df.sparkSession, foreign_keys, "table_name string, column_name string"
    )
    return relations.join(counts_df, ["table_name", "column_name"], "left").fillna(0)


def query_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate product, customer and order line keys in a data folder."""
    return duplicate_business_keys(RawTables(spark, folder))


def query_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Check referential integrity across a data folder's raw tables."""
    raw = RawTables(spark, folder)
    return count_orphan_keys(
        {RAW_PREFIX + table: df for table, df in select_foreign_keys(raw).items()}, raw
    )


def _duplicate_keys_sql(entity: str, relation: str, key_expr: str) -> str:
    keyed_sql = f"SELECT {key_expr} AS key_text, COLUMNS(*)::VARCHAR FROM {relation}"
    return f"""
    SELECT '{entity}' AS entity, key_text, row_count, variant_count, coalesce(differing, '') AS differing_columns
    FROM (SELECT key_text, count(*) AS row_count FROM ({keyed_sql}) GROUP BY ALL HAVING count(*) > 1)
    JOIN (SELECT key_text, count(*) AS variant_count FROM (SELECT DISTINCT * FROM ({keyed_sql})) GROUP BY ALL)
        USING (key_text)
    LEFT JOIN (
        SELECT key_text, string_agg(name, ',' ORDER BY name) AS differing FROM (
            SELECT key_text, name
            FROM (SELECT DISTINCT * FROM ({keyed_sql}) UNPIVOT INCLUDE NULLS (cell FOR name IN (* EXCLUDE (key_text))))
            GROUP BY ALL HAVING count(*) > 1
        ) GROUP BY ALL
    ) USING (key_text)"""


DUPLICATE_KEYS_SQL = f"""
WITH {EXPORTS_CTE}, lines AS (SELECT * EXCLUDE (export) FROM exports)
{_duplicate_keys_sql("product", "raw_product", "product_key::VARCHAR")}
UNION ALL {_duplicate_keys_sql("customer", "raw_customer", "customer_key::VARCHAR")}
UNION ALL {_duplicate_keys_sql("sales", "lines", "order_number || '/' || order_line_item")}"""


def _orphan_keys_sql(table: str, column: str) -> str:
    parent, key = PARENT_KEYS[column]
    return f"""
    SELECT 'raw_{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_rows, count({column}) FILTER (known IS NULL) AS orphan_rows,
        count(DISTINCT {column}) FILTER (known IS NULL) AS orphan_keys
    FROM raw_{table} LEFT JOIN (SELECT DISTINCT {key} AS known FROM raw_{parent}) ON {column} = known"""


ORPHAN_KEYS_SQL = " UNION ALL ".join(
    [
        _orphan_keys_sql(f"sales_{year}", column)
        for year in (2020, 2021, 2022)
        for column in SALES_FOREIGN_KEYS
    ]
    + [
        _orphan_keys_sql(table, column)
        for table, columns in OTHER_FOREIGN_KEYS.items()
        for column in columns
    ]
)
