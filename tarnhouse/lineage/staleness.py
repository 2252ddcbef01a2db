"""Detect loads that succeeded on stale input, which their status in the job log does not show."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.operators.sequences import with_preceding_max
from tarnhouse.sources.job_log import ENTRIES_CTE, ENTRY_ORDER, read_job_log, is_success


def find_stale_reads(log: DataFrame) -> DataFrame:
    """Return a row per successful load and `source_table` where the source's latest prior load attempt had failed.

    A table's load attempts and reads are unioned and ordered rather than joined, so the cost stays proportional
    to the number of reads, even for a table that every workflow reads.
    """
    outcome = F.struct(*ENTRY_ORDER, is_success().alias("succeeded")).alias("outcome")
    attempts = log.select(
        *ENTRY_ORDER, F.col("table_name").alias("source_table"), outcome
    )
    reads = (
        log.filter(is_success())
        .selectExpr(
            *ENTRY_ORDER, "table_name", "explode(source_tables) AS source_table"
        )
        .filter("source_table != table_name")
    )
    events = attempts.unionByName(reads, allowMissingColumns=True).distinct()
    return (
        with_preceding_max(
            events, ["source_table"], ENTRY_ORDER, F.col("outcome"), "last"
        )
        .filter("outcome IS NULL AND NOT last.succeeded")
        .selectExpr(
            "entry_id",
            "table_name",
            "source_table",
            "execution_ts",
            "last.entry_id AS failed_entry_id",
            "last.execution_ts AS failed_ts",
        )
    )


def query_stale_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stale reads in a data folder's job log."""
    return find_stale_reads(read_job_log(spark, folder))


STALE_READS_SQL = f"""
WITH {ENTRIES_CTE},
numbered AS (SELECT *, row_number() OVER (ORDER BY execution_ts, entry_id) AS place FROM entries),
reads AS (
    SELECT DISTINCT entry_id, table_name, unnest(source_tables) AS source_table, execution_ts, place
    FROM numbered WHERE succeeded
)
SELECT reads.* EXCLUDE (place), attempts.entry_id AS failed_entry_id, attempts.execution_ts AS failed_ts
FROM reads ASOF JOIN numbered attempts ON source_table = attempts.table_name AND reads.place > attempts.place
WHERE NOT attempts.succeeded AND source_table <> reads.table_name"""
