"""Analysis of load failure causes and how often a retry resolves each one."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.operators.skew import skew_join
from tarnhouse.sources.job_log import (
    ENTRIES_CTE,
    ENTRY_ORDER,
    entries,
    read_job_log,
    is_success,
)


def normalize_error_text(error_col: str) -> Column:
    """Replace numbers with '#' and deduplicate lines so that recurrences of an error group together."""
    return F.array_join(
        F.array_distinct(F.split(F.regexp_replace(error_col, "[0-9]+", "#"), "\n")),
        "\n",
    )


def summarize_failure_causes(log: DataFrame) -> DataFrame:
    """Summarize each `cause`: failed attempts, affected tables, recoveries, and first and last occurrence.

    `mended_by_retry` counts failed attempts followed by a successful load of the same table in the same run.
    """
    load_keys = ["workflow_name", "run_date", "table_name"]
    sort_key = F.struct(*ENTRY_ORDER)
    failures = entries(
        log.filter(~is_success()).withColumn(
            "cause", normalize_error_text("error_text")
        ),
        *load_keys[:2],
        "cause",
    )
    successes = (
        log.filter(is_success())
        .groupBy(*load_keys)
        .agg(F.max(sort_key).alias("success"))
    )
    return (
        skew_join(failures, successes, load_keys, "left", ["entry_id"])
        .groupBy("cause")
        .agg(
            F.count("*").alias("failed_attempts"),
            F.count_distinct("table_name").alias("tables_hit"),
            F.count_if(F.col("success") > sort_key).alias("mended_by_retry"),
            F.min("execution_ts").alias("first_seen"),
            F.max("execution_ts").alias("last_seen"),
        )
    )


def query_failure_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the failure causes in a data folder's job log."""
    return summarize_failure_causes(read_job_log(spark, folder))


FAILURE_CAUSES_SQL = f"""
WITH {ENTRIES_CTE},
failures AS (
    SELECT *, string_split(regexp_replace(error_text, '[0-9]+', '#', 'g'), chr(10)) AS lines,
        bool_or(succeeded) OVER (
            PARTITION BY workflow_name, run_date, table_name ORDER BY execution_ts DESC, entry_id DESC
        ) AS mended
    FROM entries QUALIFY NOT succeeded
)
SELECT array_to_string(list_filter(lines, lambda line, place: list_position(lines, line) = place), chr(10)) AS cause,
    count(*) AS failed_attempts, count(DISTINCT table_name) AS tables_hit, count(*) FILTER (mended) AS mended_by_retry,
    min(execution_ts) AS first_seen, max(execution_ts) AS last_seen
FROM failures GROUP BY ALL"""
