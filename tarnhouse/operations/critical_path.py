"""Critical path analysis: step durations, and the tables that would bound a workflow run under full parallelism."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.periods import whole_seconds_between
from tarnhouse.operators.graph import longest_path_depths
from tarnhouse.operators.sequences import with_lag
from tarnhouse.operators.skew import skew_join
from tarnhouse.sources.job_log import ENTRIES_CTE, ENTRY_ORDER, entries, read_job_log
from tarnhouse.storage.scratch import materialize

_RUN_KEYS = ("workflow_name", "run_date")


def find_critical_paths(log: DataFrame) -> DataFrame:
    """Return `step_seconds`, earliest `finish_seconds` and `is_critical` for each table in each run.

    An entry's duration is the time since the run's previous entry (zero for the first), so retries and backoff count.
    A table depends on those source tables that finished before it started in the same run. It is critical if it
    lies on one of the run's longest dependency paths.
    """
    steps = materialize(_aggregate_steps(log))
    upstream = steps.selectExpr(
        *_RUN_KEYS,
        "table_name AS source",
        "last",
        "step AS earlier",
        "step_seconds AS earlier_seconds",
    )
    downstream = steps.select(
        *_RUN_KEYS,
        "first",
        "step",
        "step_seconds",
        F.explode("sources").alias("source"),
    )
    dependencies = skew_join(
        downstream, upstream, [*_RUN_KEYS, "source"], spread_by=["step"]
    ).filter("last < first")

    # Add reversed edges so that one traversal finds the longest path both upstream and downstream of each step.
    edges = dependencies.select(
        _run_hash(),
        F.stack(
            F.lit(2),
            *(F.lit(True), "earlier", "step", "earlier_seconds"),
            *(F.lit(False), "step", "earlier", "step_seconds"),
        ).alias("is_wait", "src", "dst", "length"),
    )
    path_lengths = (
        longest_path_depths(edges, "length", within=["run", "is_wait"])
        .groupBy("run", F.col("vertex").alias("step"))
        .agg(
            F.expr("sum(if(is_wait, depth, 0)) AS before"),
            F.expr("sum(depth) AS around"),
        )
    )
    keyed_steps = steps.select(
        *_RUN_KEYS, "table_name", "step_seconds", _run_hash(), "step"
    )
    joined = keyed_steps.join(path_lengths, ["run", "step"], "left").drop("run", "step")
    step_timings = materialize(joined.fillna(0, ["before", "around"]))
    run_durations = step_timings.groupBy(*_RUN_KEYS).agg(
        F.expr("max(before + step_seconds) AS run_seconds")
    )
    return skew_join(
        step_timings, run_durations, _RUN_KEYS, spread_by=["table_name"]
    ).selectExpr(
        *_RUN_KEYS,
        "table_name",
        "step_seconds",
        "before + step_seconds AS finish_seconds",
        "around + step_seconds = run_seconds AS is_critical",
    )


def query_critical_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Find the critical paths of all runs in a data folder's job log."""
    return find_critical_paths(read_job_log(spark, folder))


def _aggregate_steps(log: DataFrame) -> DataFrame:
    """Aggregate the log to one row per run and table. Within a run, a `step` is identified by its first entry ID."""
    lagged = with_lag(
        entries(log, *_RUN_KEYS, "source_tables"),
        _RUN_KEYS,
        ENTRY_ORDER,
        F.col("execution_ts"),
        "started",
    )
    sort_key = F.struct(*ENTRY_ORDER)
    seconds = whole_seconds_between(F.col("started"), F.col("execution_ts"))
    return (
        lagged.groupBy(*_RUN_KEYS, "table_name")
        .agg(
            F.coalesce(F.sum(seconds), F.lit(0)).alias("step_seconds"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            F.array_distinct(F.flatten(F.collect_set("source_tables"))).alias(
                "sources"
            ),
        )
        .withColumn("step", F.col("first.entry_id"))
    )


def _run_hash() -> Column:
    return F.xxhash64(*_RUN_KEYS).alias("run")


CRITICAL_PATHS_SQL = f"""
WITH RECURSIVE {ENTRIES_CTE},
paced AS (
    SELECT *, row_number() OVER run AS place, (epoch_us(execution_ts) - lag(epoch_us(execution_ts)) OVER run) AS micros
    FROM entries WINDOW run AS (PARTITION BY workflow_name, run_date ORDER BY execution_ts, entry_id)
),
steps AS (
    SELECT workflow_name, run_date, table_name, min(entry_id) AS step, min(place) AS began, max(place) AS ended,
        coalesce(sum(micros // 1000000), 0)::BIGINT AS step_seconds, flatten(list(source_tables)) AS sources
    FROM paced GROUP BY ALL
),
waits AS (
    SELECT DISTINCT a.step AS earlier, b.step, b.step_seconds
    FROM steps a JOIN (SELECT *, unnest(sources) AS source FROM steps) b USING (workflow_name, run_date)
    WHERE a.table_name = b.source AND a.ended < b.began
),
chains AS (
    SELECT step, step_seconds AS seconds FROM steps
    UNION SELECT waits.step, seconds + step_seconds FROM chains JOIN waits ON chains.step = earlier
),
finishes AS (SELECT step, max(seconds) AS finish_seconds FROM chains GROUP BY step),
tight AS (
    SELECT earlier, waits.step FROM waits JOIN finishes ON finishes.step = earlier
    QUALIFY finish_seconds = max(finish_seconds) OVER (PARTITION BY waits.step)
),
critical AS (
    (SELECT step FROM steps JOIN finishes USING (step)
        QUALIFY finish_seconds = max(finish_seconds) OVER (PARTITION BY workflow_name, run_date))
    UNION SELECT earlier FROM critical JOIN tight USING (step)
)
SELECT workflow_name, run_date, table_name, step_seconds, finish_seconds, step IN (FROM critical) AS is_critical
FROM steps JOIN finishes USING (step)"""
