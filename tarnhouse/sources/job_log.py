"""The execution log of all workflows in the lake: one entry per attempt to write a table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.sources.raw import read_table

SUCCESS = "SUCCESS"
FAILED = "FAILED"

ENTRY_ORDER = ("execution_ts", "entry_id")


def read_job_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the job log from a data folder. It may contain duplicate entries."""
    return read_table(spark, folder, "job_log")


def is_success() -> Column:
    """Check whether an entry has status SUCCESS. Any other status counts as a failure."""
    return F.col("processing_status") == SUCCESS


def entries(job_log: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate log entries, selecting only table_name, ENTRY_ORDER and `columns` to minimize the shuffle."""
    return job_log.select("table_name", *ENTRY_ORDER, *columns).distinct()


ENTRIES_CTE = "entries AS (SELECT DISTINCT *, processing_status = 'SUCCESS' AS succeeded FROM job_log)"
