"""Table freshness and workflow run status for the lake, derived from the execution log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnhouse.functions.periods import whole_seconds_between
from tarnhouse.operators.skew import skew_join
from tarnhouse.sources.job_log import (
    ENTRIES_CTE,
    ENTRY_ORDER,
    FAILED,
    SUCCESS,
    entries,
    read_job_log,
    is_success,
)
from tarnhouse.storage.scratch import materialize_and_measure


def compute_table_freshness(job_log: DataFrame) -> DataFrame:
    """Return each table's last status, last success, failures since that success, and lag behind the latest run."""
    sort_key = F.struct(*ENTRY_ORDER)
    table_status, latest_run_date = materialize_and_measure(
        job_log.groupBy("table_name").agg(
            F.max_by("processing_status", sort_key).alias("last_status"),
            F.max(
                F.when(
                    is_success(),
                    F.struct(sort_key.alias("place"), "run_date", "row_count"),
                )
            ).alias("success"),
            F.max("run_date").alias("last_run"),
        ),
        F.max("last_run"),
    )
    last_successes = table_status.select("table_name", "success.place")
    failure_counts = (
        skew_join(
            entries(job_log.filter(~is_success())),
            last_successes,
            ["table_name"],
            spread_by=["entry_id"],
        )
        .filter(F.col("place").isNull() | (sort_key > F.col("place")))
        .groupBy("table_name")
        .count()
    )
    days_behind = F.datediff(F.lit(latest_run_date), "success.run_date")
    return table_status.join(failure_counts, "table_name", "left").select(
        "table_name",
        "last_status",
        F.col("success.run_date").alias("last_success_date"),
        F.col("success.row_count").alias("last_row_count"),
        F.coalesce("count", F.lit(0)).alias("failures_since"),
        days_behind.alias("days_behind"),
        F.coalesce(days_behind > 0, F.lit(True)).alias("is_stale"),
    )


def summarize_run_outcomes(job_log: DataFrame) -> DataFrame:
    """Return each workflow run's tried, retried and failed table counts, outcome, duration and failure streak.

    A run is RECOVERED if some attempts failed but the final attempt for every table succeeded.
    """
    run_keys = ["workflow_name", "run_date"]
    table_runs = job_log.groupBy(*run_keys, "table_name").agg(
        (F.max("attempt") > 1).alias("retried"),
        (~F.max_by(is_success(), F.struct(*ENTRY_ORDER))).alias("failed"),
        F.bool_or(~is_success()).alias("stumbled"),
        F.min("execution_ts").alias("first_ts"),
        F.max("execution_ts").alias("last_ts"),
    )
    outcome = (
        F.when(F.bool_or("failed"), FAILED)
        .when(F.bool_or("stumbled"), "RECOVERED")
        .otherwise(SUCCESS)
    )
    runs = table_runs.groupBy(*run_keys).agg(
        F.count("*").alias("tables_tried"),
        F.count_if("retried").alias("tables_retried"),
        F.count_if("failed").alias("tables_failed"),
        outcome.alias("outcome"),
        whole_seconds_between(F.min("first_ts"), F.max("last_ts")).alias(
            "span_seconds"
        ),
    )
    # Window partitions stay small: a workflow has at most one row per day here, regardless of log volume.
    run_window = Window.partitionBy("workflow_name").orderBy("run_date")
    last_success_no = F.max(
        F.when(F.col("outcome") != FAILED, F.col("run_no")).otherwise(0)
    ).over(run_window)
    numbered_runs = runs.withColumn("run_no", F.count("*").over(run_window))
    return numbered_runs.withColumn(
        "failed_streak", F.col("run_no") - last_success_no
    ).drop("run_no")


def query_table_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute table freshness from a data folder's job log."""
    return compute_table_freshness(read_job_log(spark, folder))


def query_run_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the workflow runs in a data folder's job log."""
    return summarize_run_outcomes(read_job_log(spark, folder))


TABLE_FRESHNESS_SQL = f"""
WITH {ENTRIES_CTE},
aged AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY execution_ts DESC, entry_id DESC) AS age FROM entries
),
summary AS (
    SELECT table_name, first(processing_status ORDER BY age) AS last_status,
        first(run_date ORDER BY age) FILTER (succeeded) AS last_success_date,
        first(row_count ORDER BY age) FILTER (succeeded) AS last_row_count,
        coalesce(min(age) FILTER (succeeded) - 1, count(*)) AS failures_since
    FROM aged GROUP BY ALL
)
SELECT *, coalesce(days_behind > 0, true) AS is_stale
FROM (SELECT *, ((SELECT max(run_date) FROM job_log) - last_success_date)::INTEGER AS days_behind FROM summary)"""

RUN_OUTCOMES_SQL = f"""
WITH {ENTRIES_CTE},
aged AS (
    SELECT *, row_number() OVER (
        PARTITION BY workflow_name, run_date, table_name ORDER BY execution_ts DESC, entry_id DESC
    ) AS age
    FROM entries
),
runs AS (
    SELECT workflow_name, run_date, count(DISTINCT table_name) AS tables_tried,
        count(DISTINCT table_name) FILTER (attempt > 1) AS tables_retried,
        count(*) FILTER (age = 1 AND NOT succeeded) AS tables_failed,
        CASE WHEN tables_failed > 0 THEN 'FAILED' WHEN bool_and(succeeded) THEN 'SUCCESS' ELSE 'RECOVERED' END
            AS outcome,
        (epoch_us(max(execution_ts)) - epoch_us(min(execution_ts))) // 1000000 AS span_seconds
    FROM aged GROUP BY workflow_name, run_date
),
stretches AS (
    SELECT *, count(*) FILTER (outcome <> 'FAILED') OVER (PARTITION BY workflow_name ORDER BY run_date) AS stretch
    FROM runs
)
SELECT * EXCLUDE (stretch),
    count(*) FILTER (outcome = 'FAILED') OVER (PARTITION BY workflow_name, stretch ORDER BY run_date) AS failed_streak
FROM stretches"""
