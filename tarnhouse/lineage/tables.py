"""Lineage job that records the source tables of each bronze, silver and gold table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.plans.bronze import ingest_deliveries, create_scratch_lake
from tarnhouse.plans.gold import refresh_gold
from tarnhouse.plans.silver import refresh_silver
from tarnhouse.session import create_local_dataframe
from tarnhouse.sources.raw import RAW_PREFIX, RawTables
from tarnhouse.storage.formats import PATH_ONLY
from tarnhouse.storage.lake import Lake

LINEAGE_TABLE = "table_lineage"


def run_lineage(lake: Lake) -> DataFrame:
    """Append one row per direct dependency to the lineage table and return this run's rows.

    Dependencies are not maintained by hand. The layer jobs record each transformation's inputs and publish them
    with the table, so the edges always match the stored tables.
    """
    edges = create_local_dataframe(
        lake.spark,
        [
            (*source, release.layer.name, table)
            for release, table in lake.tables()
            for source in release.sources(table)
        ],
        "source_layer string, source_table string, target_layer string, target_table string",
    )
    return lake.operations(LINEAGE_TABLE).append(
        edges.withColumn("created_ts", F.current_timestamp())
    )


def query_table_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Build all three layers from a data folder and record their lineage."""
    lake = create_scratch_lake(spark, formats=PATH_ONLY)
    ingest_deliveries(lake, RawTables(spark, folder).deliveries.values(), RAW_PREFIX)
    refresh_silver(lake)
    refresh_gold(lake)
    return run_lineage(lake)
