"""Demonstrate the catalog table write modes using the sales exports."""

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.operators.conform import with_labels, cast_columns
from tarnhouse.operators.profile import column_profile
from tarnhouse.plans.bronze import create_scratch_lake
from tarnhouse.plans.silver import EXPORT_TYPES
from tarnhouse.quality.profiles import COLUMN_PROFILE_SQL
from tarnhouse.session import create_local_dataframe
from tarnhouse.sources.raw import RawTables

_REPORT_SCHEMA = "load_no int, column_name string, ordinal int, row_count bigint, null_count bigint, distinct_count bigint"


def query_catalog_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Load a catalog table four times, reading it back by name and profiling it after each load.

    The loads create the table from the 2020 sales, attempt to create it again from 2021 (a no-op), overwrite it by
    column name with 2022 (which has a different column order), and replace both its data and schema with the returns.
    """
    raw = RawTables(spark, folder)
    bronze = create_scratch_lake(spark).bronze
    bronze.create_database()
    table = bronze.catalog_table("deliveries")
    loads = [
        (table.create_if_absent, "sales_2020"),
        (table.create_if_absent, "sales_2021"),
        (table.overwrite, "sales_2022"),
        (table.replace, "returns"),
    ]
    report_rows = []
    for load_no, (load, source) in enumerate(loads, start=1):
        load(cast_columns(raw.read(source), EXPORT_TYPES))
        profile = column_profile({source: table.read()}).drop("table_name", "top_count")
        report_rows += with_labels(profile, load_no=load_no).collect()
    return create_local_dataframe(spark, report_rows, _REPORT_SCHEMA)


CATALOG_LOADS_SQL = f"""
SELECT load_no, profile.column_name, ordinal_position::INTEGER AS ordinal, row_count, null_count, distinct_count
FROM (VALUES
    (1, 'raw_sales_2020', 'raw_sales_2020'), (2, 'raw_sales_2020', 'raw_sales_2020'),
    (3, 'raw_sales_2022', 'raw_sales_2020'), (4, 'raw_returns', 'raw_returns')
) AS loads(load_no, rows_of, layout_of)
JOIN ({COLUMN_PROFILE_SQL}) profile ON profile.table_name = rows_of
JOIN information_schema.columns layout ON layout.table_name = layout_of AND layout.column_name = profile.column_name"""
