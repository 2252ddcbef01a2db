"""Audit job that records every table's row count, schema and read status on each run."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarnhouse.plans.gold import build_scratch_lake
from tarnhouse.session import run_in_parallel, create_local_dataframe
from tarnhouse.sources.job_log import FAILED, SUCCESS
from tarnhouse.storage.formats import PATH_ONLY
from tarnhouse.storage.lake import Lake, Release

AUDIT_TABLE = "pipeline_execution_log"

_ENTRY_SCHEMA = (
    "layer_name string, table_name string, row_count bigint, column_count int, "
    "schema_definition string, processing_status string"
)

logger = logging.getLogger(__name__)


def run_audit(lake: Lake) -> DataFrame:
    """Append one entry per table to the execution log and return this run's entries.

    Every value is decoded, and the schema is read from the files. A table that can't be fully read is logged as
    FAILED with null metrics and doesn't block the others. Schemas are semicolon-separated `name:type` pairs.
    """
    entries = create_local_dataframe(
        lake.spark, run_in_parallel(lake.spark, _entry, lake.tables()), _ENTRY_SCHEMA
    )
    return lake.operations(AUDIT_TABLE).append(
        entries.withColumn("execution_ts", F.current_timestamp())
    )


def query_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Build the layers from a data folder and audit them."""
    return run_audit(build_scratch_lake(spark, folder, PATH_ONLY))


def _entry(stored: tuple[Release, str]) -> tuple:
    release, table = stored
    try:
        df = release.read_as_stored(table)
        observation = Observation()
        df.observe(observation, F.count("*").alias("rows")).write.save(
            format="noop", mode="overwrite"
        )
    except (PySparkException, Py4JJavaError):
        logger.exception("%s table %s can't be read", release.layer.name, table)
        return release.layer.name, table, None, None, None, FAILED
    schema_definition = ";".join(f"{name}:{dtype}" for name, dtype in df.dtypes)
    return (
        release.layer.name,
        table,
        observation.get["rows"],
        len(df.columns),
        schema_definition,
        SUCCESS,
    )
