"""Detection of volume anomalies, schema drift and data quality incidents across each table's successful loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.rows import evaluate_once
from tarnhouse.operators.sequences import (
    with_preceding_values,
    with_lag,
    with_preceding_sums,
)
from tarnhouse.quality.profiles import passes_quality
from tarnhouse.sources.job_log import (
    ENTRIES_CTE,
    ENTRY_ORDER,
    entries,
    read_job_log,
    is_success,
)


def detect_volume_anomalies(
    log: DataFrame, lookback: int = 7, min_history: int = 3, factor: float = 2
) -> DataFrame:
    """Return loads whose row count differs from `baseline` by more than `factor` times, labelled 'drop' or 'spike'.

    The baseline is the median of up to `lookback` previous loads of the table; at least `min_history` are required.
    """
    loads = entries(
        log.filter(is_success() & F.col("row_count").isNotNull()),
        "run_date",
        "row_count",
    )
    size = F.size("recent")
    lower, upper = (
        F.get("recent", F.shiftright(index, 1)).cast("double")
        for index in (size - 1, size)
    )
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    return (
        with_preceding_values(
            loads, ["table_name"], ENTRY_ORDER, row_count, "recent", lookback
        )
        .withColumn("recent", evaluate_once(F.sort_array("recent")))
        .filter(size >= min_history)
        .select(
            "entry_id",
            "table_name",
            "run_date",
            "row_count",
            ((lower + upper) / 2).alias("baseline"),
        )
        .withColumn(
            "anomaly",
            F.when(row_count < baseline / factor, "drop").when(
                row_count > baseline * factor, "spike"
            ),
        )
        .filter("anomaly IS NOT NULL")
    )


def detect_schema_drift(log: DataFrame) -> DataFrame:
    """Return the columns 'added', 'removed' or 'retyped' in each load, relative to the table's previous load.

    Schemas are semicolon-separated `name:type` pairs, and are parsed only when the schema string has changed.
    """
    loads = entries(
        log.filter(is_success() & F.col("schema_definition").isNotNull()),
        "schema_definition",
    )
    fields = (
        with_lag(
            loads, ["table_name"], ENTRY_ORDER, F.col("schema_definition"), "previous"
        )
        .filter("previous != schema_definition")
        .selectExpr(
            "entry_id",
            "table_name",
            "stack(2, 'old', previous, 'new', schema_definition) AS (side, text)",
        )
        .selectExpr(
            "entry_id",
            "table_name",
            "side",
            "posexplode(split(text, ';')) AS (place, piece)",
        )
        .filter(F.col("piece").contains(":"))
    )
    dtype = F.expr("substring(piece, instr(piece, ':') + 1)")
    type_aggs = [
        F.min_by(dtype, F.when(F.col("side") == side, F.col("place"))).alias(
            f"{side}_type"
        )
        for side in ("old", "new")
    ]
    change_type = "CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'retyped' END"
    return (
        fields.groupBy(
            "entry_id",
            F.substring_index("piece", ":", 1).alias("column_name"),
            "table_name",
        )
        .agg(*type_aggs)
        .filter("old_type IS DISTINCT FROM new_type")
        .selectExpr(
            "entry_id",
            "column_name",
            "table_name",
            f"{change_type} AS change_type",
            "old_type",
            "new_type",
        )
    )


def detect_quality_incidents(log: DataFrame) -> DataFrame:
    """Group a table's consecutive loads that fail the quality check into incidents, with a close time if resolved."""
    metrics = ["row_count", "duplicate_count", "null_value_count"]
    loads = entries(
        log.filter(is_success()).dropna(subset=metrics), *metrics
    ).withColumn("passes", passes_quality())
    is_failing = ~F.col("passes")
    first_failure = F.min(F.when(is_failing, F.struct(*ENTRY_ORDER)))
    # Gaps and islands: an incident's failing loads and the load that closes it share the same count of prior passes.
    return (
        with_preceding_sums(
            loads,
            ["table_name"],
            ENTRY_ORDER,
            passes_before=F.col("passes").cast("int"),
        )
        .groupBy("table_name", "passes_before")
        .agg(
            first_failure["entry_id"].alias("first_entry_id"),
            first_failure["execution_ts"].alias("opened_ts"),
            F.max(F.when(~is_failing, F.col("execution_ts"))).alias("closed_ts"),
            F.count_if(is_failing).alias("bad_loads"),
            F.max(F.when(is_failing, F.col("duplicate_count"))).alias("max_duplicates"),
            F.max(F.when(is_failing, F.col("null_value_count"))).alias("max_nulls"),
        )
        .filter("bad_loads > 0")
        .select(
            "first_entry_id",
            "table_name",
            "opened_ts",
            "closed_ts",
            "bad_loads",
            "max_duplicates",
            "max_nulls",
        )
    )


def query_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect volume anomalies in a data folder's job log."""
    return detect_volume_anomalies(read_job_log(spark, folder))


def query_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect schema drift in a data folder's job log."""
    return detect_schema_drift(read_job_log(spark, folder))


def query_quality_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Detect data quality incidents in a data folder's job log."""
    return detect_quality_incidents(read_job_log(spark, folder))


_LOAD_WINDOW_SQL = "PARTITION BY table_name ORDER BY execution_ts, entry_id"

VOLUME_ANOMALIES_SQL = f"""
WITH {ENTRIES_CTE},
compared AS (
    SELECT entry_id, table_name, run_date, row_count, median(row_count::DOUBLE) OVER recent AS baseline
    FROM entries WHERE succeeded AND row_count IS NOT NULL
    WINDOW recent AS ({_LOAD_WINDOW_SQL} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) QUALIFY count(*) OVER recent >= 3
)
SELECT *, if(row_count < baseline / 2, 'drop', 'spike') AS anomaly
FROM compared WHERE row_count < baseline / 2 OR row_count > baseline * 2"""

SCHEMA_DRIFT_SQL = f"""
WITH {ENTRIES_CTE},
loads AS (
    SELECT entry_id, table_name, string_split(schema_definition, ';') AS pieces,
        lag(entry_id) OVER ({_LOAD_WINDOW_SQL}) AS previous_id, lead(entry_id) OVER ({_LOAD_WINDOW_SQL}) AS next_id
    FROM entries WHERE succeeded AND schema_definition IS NOT NULL
),
typed AS (
    SELECT entry_id, previous_id, next_id, table_name, split_part(piece, ':', 1) AS column_name,
        first(piece[instr(piece, ':') + 1:] ORDER BY place) AS kind
    FROM (SELECT * EXCLUDE (pieces), unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM loads)
    WHERE contains(piece, ':') GROUP BY ALL
),
olds AS (SELECT next_id AS entry_id, table_name, column_name, kind AS old_type FROM typed WHERE next_id IS NOT NULL),
news AS (SELECT entry_id, table_name, column_name, kind AS new_type FROM typed WHERE previous_id IS NOT NULL)
SELECT entry_id, column_name, table_name,
    CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'retyped' END AS change_type,
    old_type, new_type
FROM olds FULL JOIN news USING (entry_id, table_name, column_name) WHERE old_type IS DISTINCT FROM new_type"""

QUALITY_INCIDENTS_SQL = f"""
WITH {ENTRIES_CTE},
loads AS (
    SELECT *, row_count > 0 AND duplicate_count = 0 AND null_value_count = 0 AS passes FROM entries
    WHERE succeeded AND row_count IS NOT NULL AND duplicate_count IS NOT NULL AND null_value_count IS NOT NULL
),
closed AS (
    SELECT *, min(execution_ts) FILTER (passes) OVER later AS closed_ts,
        count(*) FILTER (passes) OVER later AS passes_after
    FROM loads WINDOW later AS ({_LOAD_WINDOW_SQL} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT first(entry_id ORDER BY execution_ts, entry_id) AS first_entry_id, table_name, min(execution_ts) AS opened_ts,
    closed_ts, count(*) AS bad_loads, max(duplicate_count) AS max_duplicates, max(null_value_count) AS max_nulls
FROM closed WHERE NOT passes GROUP BY table_name, passes_after, closed_ts"""
