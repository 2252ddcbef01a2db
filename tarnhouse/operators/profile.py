"""Data profiling: row, null and distinct counts for any table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StructField

from tarnhouse.functions.names import quoted
from tarnhouse.functions.rows import count_null_columns, row_hash
from tarnhouse.operators.conform import with_labels, union_by_name
from tarnhouse.session import create_local_dataframe

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
SKETCH_BITS = 14
WHOLE_ROW = "*"


def table_profile(df: DataFrame) -> DataFrame:
    """Return one row with row_count, duplicate_count, distinct_count (of whole rows) and null_value_count.

    Duplicates are aggregated map-side, so a heavily repeated row doesn't cause skew.
    """
    occurrences = F.col("_copies")
    row_count = F.coalesce(F.sum(occurrences), F.lit(0))
    return (
        df.groupBy(*map(quoted, df.columns))
        .agg(F.count("*").alias("_copies"))
        .agg(
            row_count.alias("row_count"),
            (row_count - F.count("*")).alias("duplicate_count"),
            F.count("*").alias("distinct_count"),
            F.coalesce(
                F.sum(occurrences * count_null_columns(df.columns)), F.lit(0)
            ).alias("null_value_count"),
        )
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return column_name, ordinal, row_count, null_count and data_type for each column, using a single scan."""
    non_null_counts_sql = ", ".join(f"count({quoted(name)})" for name in df.columns)
    names, types = map(list, zip(*df.dtypes, strict=True))
    return (
        df.selectExpr(
            "count(*) AS row_count", f"array({non_null_counts_sql}) AS filled"
        )
        .selectExpr("row_count", "posexplode(filled) AS (position, filled)")
        .select(
            F.get(F.lit(names), "position").alias("column_name"),
            (F.col("position") + 1).alias("ordinal"),
            "row_count",
            (F.col("row_count") - F.col("filled")).alias("null_count"),
            F.get(F.lit(types), "position").alias("data_type"),
        )
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact row_count, null_count, distinct_count and top_count for every column of the named tables.

    top_count is the number of rows with the column's most frequent value. Each table is read once.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = create_local_dataframe(
        spark,
        [
            (table, name, position)
            for table, df in tables.items()
            for position, name in enumerate(df.columns)
        ],
        "table_name string, column_name string, position int",
    )
    unpivoted = union_by_name(
        with_labels(_unpivot_columns(df), table_name=table)
        for table, df in tables.items()
    )
    has_value = F.col("value").isNotNull()
    counts = {
        "row_count": F.sum("count"),
        "null_count": F.sum(F.when(~has_value, F.col("count"))),
        "distinct_count": F.count_if(has_value),
        "top_count": F.max(F.when(has_value, F.col("count"))),
    }
    column_stats = (
        unpivoted.groupBy("table_name", "position", "value")
        .count()
        .groupBy("table_name", "position")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    return (
        columns.join(column_stats, ["table_name", "position"], "left")
        .select(
            "table_name",
            "column_name",
            (F.col("position") + 1).alias("ordinal"),
            *counts,
        )
        .fillna(0, list(counts))
    )


def approximate_profile(df: DataFrame) -> DataFrame:
    """Return row_count, null_count and the estimate approx_distinct per column, and for whole rows under '*'.

    Scans the input once and shuffles only one fixed-size HyperLogLog sketch per task and column.
    """
    # Hash in a separate projection to keep it in whole-stage codegen, which the sketch aggregates don't support.
    hashes = {
        f"hash_{position}": quoted(name) for position, name in enumerate(df.columns)
    }
    hash_exprs = (
        F.expr(f"if({name} IS NULL, NULL, xxhash64({name})) AS {alias}")
        for alias, name in hashes.items()
    )
    hashed = df.select(*hash_exprs, row_hash(df.columns).alias("row_hash"))

    null_counts = [f"count(*) - count({alias})" for alias in hashes]
    stats_sql = ", ".join(
        f"struct({null_count} AS null_count, hll_sketch_agg({alias}, {SKETCH_BITS}) AS sketch)"
        for alias, null_count in zip(
            [*hashes, "row_hash"], [*null_counts, " + ".join(null_counts)], strict=True
        )
    )
    return (
        hashed.selectExpr("count(*) AS row_count", f"array({stats_sql}) AS figures")
        .selectExpr("row_count", "posexplode(figures) AS (position, figures)")
        .select(
            F.get(F.lit([*df.columns, WHOLE_ROW]), "position").alias("column_name"),
            "row_count",
            "figures.null_count",
            F.hll_sketch_estimate("figures.sketch").alias("approx_distinct"),
        )
    )


def table_counts_sql(relations: Mapping[str, str]) -> str:
    """Build DuckDB SQL for the `table_profile` counts and the column count of `relations`, keyed by table name."""
    return " UNION ALL ".join(f"""SELECT '{table}' AS table_name, count(*) AS row_count,
            (SELECT len([*COLUMNS(*)]) FROM (SELECT count(COLUMNS(*)) FROM {relation}))::INTEGER AS column_count,
            (SELECT count(*) FROM (SELECT DISTINCT * FROM {relation})) AS distinct_count,
            (SELECT list_sum([*COLUMNS(*)]) FROM (SELECT count(*) - count(COLUMNS(*)) FROM {relation}))::BIGINT
                AS null_value_count
        FROM {relation}""" for table, relation in relations.items())


def _unpivot_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        f"posexplode(array({', '.join(map(_to_string_sql, df.schema))})) AS (position, value)"
    )


def _to_string_sql(field: StructField) -> str:
    """Build a SQL expression that converts the column to a string while keeping distinct values distinct."""
    name = quoted(field.name)
    if isinstance(field.dataType, BinaryType):
        return f"hex({name})"
    return (
        f"string({name})"
        if isinstance(field.dataType, AtomicType)
        else f"to_json({name})"
    )
