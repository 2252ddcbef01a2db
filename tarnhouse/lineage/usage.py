"""Find tables that are still being loaded but feed no business-facing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.lineage.impact import get_dependency_edges
from tarnhouse.operators.graph import reachable_vertices
from tarnhouse.sources.job_log import ENTRIES_CTE, entries, read_job_log, is_success


def find_unused_tables(log: DataFrame, serving_layer: str = "Gold") -> DataFrame:
    """Return logged tables with no path to any table in `serving_layer`, as candidates for deprecation.

    `load_count` and `rows_written` cover successful loads only and show what removing each table would save.
    """
    serving_tables = log.filter(F.col("layer_name") == serving_layer).selectExpr(
        "table_name AS vertex"
    )
    used_tables = reachable_vertices(
        get_dependency_edges(log).selectExpr("dst AS src", "src AS dst"), serving_tables
    )
    return (
        entries(log, "processing_status", "row_count")
        .groupBy("table_name")
        .agg(
            F.count_if(is_success()).alias("load_count"),
            F.sum(F.when(is_success(), F.col("row_count"))).alias("rows_written"),
        )
        .join(used_tables.toDF("table_name"), "table_name", "left_anti")
    )


def query_unused_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tables in a data folder's job log that no Gold table depends on."""
    return find_unused_tables(read_job_log(spark, folder))


UNUSED_TABLES_SQL = f"""
WITH RECURSIVE {ENTRIES_CTE},
reads AS (SELECT DISTINCT table_name, unnest(source_tables) AS source_table FROM job_log),
needed AS (
    SELECT table_name FROM job_log WHERE layer_name = 'Gold'
    UNION SELECT source_table FROM needed JOIN reads USING (table_name)
)
SELECT table_name, count(*) FILTER (succeeded) AS load_count,
    (sum(row_count) FILTER (succeeded))::BIGINT AS rows_written
FROM entries ANTI JOIN needed USING (table_name) GROUP BY ALL"""
