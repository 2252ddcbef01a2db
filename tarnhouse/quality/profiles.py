"""The data quality job, plus column-level and approximate profiling of the Bronze tables."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.names import quoted
from tarnhouse.operators.compare import checksums_match
from tarnhouse.operators.conform import with_labels, union_by_name
from tarnhouse.operators.profile import (
    approximate_profile,
    column_profile,
    table_counts_sql,
    table_profile,
)
from tarnhouse.operators.skew import fits_broadcast
from tarnhouse.plans import gold
from tarnhouse.plans.bronze import create_scratch_lake
from tarnhouse.plans.silver import SILVER_RELATIONS, union_sales_exports
from tarnhouse.session import run_in_parallel, create_local_dataframe
from tarnhouse.sources.raw import RAW_PREFIX, RAW_RELATIONS, RawTables
from tarnhouse.storage.formats import PATH_ONLY
from tarnhouse.storage.lake import Lake

QUALITY_TABLE = "data_quality_metrics"
PROFILE_TABLE = "column_profiles"

# Fixed-size lookup tables, which don't benefit from approximate profiling.
REFERENCE_TABLES = (
    "calendar",
    "product_categories",
    "product_subcategories",
    "territory",
)

_METRICS_SCHEMA = (
    "layer_name string, table_name string, row_count bigint, duplicate_count bigint, "
    "distinct_count bigint, null_value_count bigint"
)


def passes_quality() -> Column:
    """Return the pass condition for every quality status: at least one row, no duplicates and no nulls."""
    return (
        (F.col("row_count") > 0)
        & (F.col("duplicate_count") == 0)
        & (F.col("null_value_count") == 0)
    )


def with_quality_status(metrics: DataFrame) -> DataFrame:
    """Add a `quality_status` column set to PASS or FAIL."""
    return metrics.withColumn(
        "quality_status", F.when(passes_quality(), "PASS").otherwise("FAIL")
    )


def run_quality(lake: Lake) -> DataFrame:
    """Append every table's exact row, duplicate, distinct and null counts to the metrics and return the new rows.

    A large table whose checksum matches its Bronze source reuses the source's counts, so its rows are scanned but
    not shuffled a second time.
    """
    tables = {(release.layer.name, table): release for release, table in lake.tables()}
    bronze = lake.bronze.current()

    def resolve_origin(key: tuple[str, str]) -> tuple[str, str]:
        sources = tables[key].sources(key[1])
        if (
            len(sources) == 1
            and sources[0] in tables
            and sources[0][0] == lake.bronze.name
        ):
            if _is_large_copy(tables[key].read(key[1]), bronze.read(sources[0][1])):
                return sources[0]
        return key

    def compute_counts(key: tuple[str, str]) -> tuple:
        return key, table_profile(tables[key].read(key[1])).first()

    origins = dict(
        zip(tables, run_in_parallel(lake.spark, resolve_origin, tables), strict=True)
    )
    counts = dict(
        run_in_parallel(lake.spark, compute_counts, dict.fromkeys(origins.values()))
    )
    metrics = create_local_dataframe(
        lake.spark, [(*key, *counts[origins[key]]) for key in tables], _METRICS_SCHEMA
    )
    results_df = with_quality_status(metrics).withColumn(
        "execution_ts", F.current_timestamp()
    )
    return lake.operations(QUALITY_TABLE).append(results_df)


def _is_large_copy(df: DataFrame, source_df: DataFrame) -> bool:
    if fits_broadcast(df) or [dtype for _, dtype in df.dtypes] != [
        dtype for _, dtype in source_df.dtypes
    ]:
        return False
    return checksums_match(df, source_df.toDF(*df.columns))


def run_column_profile(
    lake: Lake, tables: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Append exact column profiles of `tables` (default: all Bronze) to the profile table and return the new rows."""
    if tables is None:
        bronze = lake.bronze.current()
        tables = {table: bronze.read(table) for table in bronze.names()}
    return lake.operations(PROFILE_TABLE).append(column_profile(tables).drop("ordinal"))


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Find each column's values that occur in at least `min_share` of rows, using single-pass frequent-items sketches.

    Every such value is reported, and none below half that share. The error in `approx_rows` is less than
    `min_share` / 10 of the total row count.
    """
    top_k = math.ceil(2 / min_share) + 1
    max_items_tracked = math.ceil(50 / min_share)
    sketches_sql = ", ".join(
        f"approx_top_k({quoted(name)}, {top_k}, {max_items_tracked})"
        for name in columns
    )
    return (
        df.selectExpr("count(*) AS total", f"array({sketches_sql}) AS sketches")
        .selectExpr("total", "posexplode(sketches) AS (position, frequent)")
        .selectExpr("total", "position", "inline(frequent) AS (key_value, approx_rows)")
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("approx_rows") >= 0.75 * min_share * F.col("total"))
        )
        .select(
            F.get(F.lit(list(columns)), "position").alias("column_name"),
            "key_value",
            "approx_rows",
        )
    )


def query_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Build the layers from a data folder and compute their data quality metrics."""
    return run_quality(gold.build_scratch_lake(spark, folder, PATH_ONLY)).drop(
        "execution_ts"
    )


def query_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of a data folder's raw tables."""
    raw = RawTables(spark, folder)
    return run_column_profile(
        create_scratch_lake(spark),
        {RAW_PREFIX + table: raw.read(table) for table in raw.names()},
    )


def query_approximate_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct row and value counts for the raw tables, excluding reference tables."""
    raw = RawTables(spark, folder)
    return union_by_name(
        with_labels(approximate_profile(raw.read(table)), table_name=RAW_PREFIX + table)
        for table in raw.names()
        if table not in REFERENCE_TABLES
    )


def query_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot product, customer and territory keys in a data folder's sales exports."""
    return find_heavy_hitters(
        union_sales_exports(RawTables(spark, folder)),
        ["product_key", "customer_key", "territory_key"],
    )


TABLE_COUNTS_SQL = f"""
WITH {gold.GOLD_CTE}
SELECT 'Bronze' AS layer_name, * FROM ({table_counts_sql(RAW_RELATIONS)})
UNION ALL SELECT 'Silver', * FROM ({table_counts_sql(SILVER_RELATIONS)})
UNION ALL SELECT 'Gold', * FROM ({table_counts_sql({table: table for table in gold.TABLE_BUILDERS})})"""

DATA_QUALITY_SQL = f"""
SELECT layer_name, table_name, row_count, row_count - distinct_count AS duplicate_count, distinct_count,
    null_value_count,
    if(row_count > 0 AND row_count = distinct_count AND null_value_count = 0, 'PASS', 'FAIL') AS quality_status
FROM ({TABLE_COUNTS_SQL})"""

_RAW_CELLS_SQL = " UNION ALL ".join(
    f"""SELECT '{relation}' AS table_name, column_name, cell FROM (SELECT COLUMNS(*)::VARCHAR FROM {relation})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))"""
    for relation in RAW_RELATIONS.values()
)

RAW_VALUE_COUNTS_SQL = f"""
SELECT table_name, column_name, ordinal_position::INTEGER AS ordinal, cell, coalesce(n, 0) AS n
FROM information_schema.columns
LEFT JOIN (SELECT *, count(*) AS n FROM ({_RAW_CELLS_SQL}) GROUP BY ALL) USING (table_name, column_name)
WHERE table_name IN {tuple(RAW_RELATIONS.values())}"""

COLUMN_PROFILE_SQL = f"""
SELECT table_name, column_name, sum(n)::BIGINT AS row_count, sum(if(cell IS NULL, n, 0))::BIGINT AS null_count,
    count(cell) AS distinct_count, max(if(cell IS NULL, 0, n)) AS top_count
FROM ({RAW_VALUE_COUNTS_SQL}) GROUP BY ALL"""
