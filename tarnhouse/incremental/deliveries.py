"""Append-only Bronze history that stores each batch as received and supports schema evolution without a rebuild."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.operators.conform import with_labels, union_by_name
from tarnhouse.plans.silver import (
    EXPORTS_CTE,
    SALES_COLUMNS,
    to_export_schema,
    read_sales_exports,
)
from tarnhouse.session import create_local_dataframe
from tarnhouse.sources.feed import SALES_MESSAGES_CTE, read_feed, well_formed_sales
from tarnhouse.sources.raw import RAW_PREFIX, RawTables
from tarnhouse.storage.ledger import BATCH_COLUMN, Ledger
from tarnhouse.storage.scratch import new_scratch_path

# Columns of each sales payload schema version, keyed by field count.
SALES_SCHEMA_VERSIONS = {6: SALES_COLUMNS, 7: (*SALES_COLUMNS, "channel")}


def append_batch(
    history: Ledger, df: DataFrame, batch_id: int, source_name: str
) -> None:
    """Append all rows, tagged with their batch ID and source. Idempotent: an already stored batch is skipped."""
    history.append(
        df.withColumn("source_name", F.lit(source_name)), batch_id, evolve=True
    )


def summarize_batches(history_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each batch's `row_count` and `new_rows`, the number of distinct `columns` tuples first seen in it."""
    first_seen_df = history_df.groupBy(*columns).agg(
        F.min(BATCH_COLUMN).alias(BATCH_COLUMN)
    )
    new_counts_df = first_seen_df.groupBy(BATCH_COLUMN).agg(
        F.count("*").alias("new_rows")
    )
    return (
        history_df.groupBy(BATCH_COLUMN)
        .agg(F.count("*").alias("row_count"))
        .join(new_counts_df, BATCH_COLUMN, "left")
        .fillna(0)
    )


def append_sales_with_schema_evolution(table: Ledger, messages_df: DataFrame) -> None:
    """Append well-formed sales messages by schema version, oldest first, writing only each version's columns.

    New columns extend the table schema. They read as null for older rows, and existing files are not rewritten.
    """
    sales_df = well_formed_sales(messages_df)
    for version, (field_count, columns) in enumerate(
        SALES_SCHEMA_VERSIONS.items(), start=1
    ):
        version_df = (
            sales_df.filter(F.col("field_count") == field_count)
            .select("message_id", *columns)
            .distinct()
        )
        table.append(
            version_df.withColumn("schema_version", F.lit(version)), evolve=True
        )


def query_append_history(spark: SparkSession, folder: str) -> DataFrame:
    """Append the sales exports in `folder`, replay the second one, and summarize the table as of each batch."""
    exports = read_sales_exports(RawTables(spark, folder))
    batches = list(enumerate(exports, start=1))
    history = Ledger(spark, new_scratch_path(spark, "history"))
    for batch_id, table in batches + batches[1:2]:
        append_batch(
            history, to_export_schema(exports[table]), batch_id, RAW_PREFIX + table
        )

    summaries_df = union_by_name(
        with_labels(
            summarize_batches(history.read(last=batch_id), SALES_COLUMNS),
            as_of_batch=batch_id,
        )
        for batch_id in history.batches()
    )
    batch_rows = [
        (as_of, batch_id, RAW_PREFIX + table)
        for as_of, _ in batches
        for batch_id, table in batches[:as_of]
    ]
    batches_df = create_local_dataframe(
        spark, batch_rows, f"as_of_batch int, {BATCH_COLUMN} int, source_name string"
    )
    return batches_df.join(summaries_df, ["as_of_batch", BATCH_COLUMN], "left").fillna(
        0
    )


def query_schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Load the old-schema sales messages in `folder`, append those with `channel`, and return the full table."""
    table = Ledger(spark, new_scratch_path(spark, "sales"))
    append_sales_with_schema_evolution(table, read_feed(spark, folder))
    return table.read().drop(BATCH_COLUMN)


APPEND_HISTORY_SQL = f"""
WITH {EXPORTS_CTE},
firsts AS (SELECT * EXCLUDE (export), min(export) AS first_export FROM exports GROUP BY ALL),
batches(batch, source_name) AS (VALUES (1, 'raw_sales_2020'), (2, 'raw_sales_2021'), (3, 'raw_sales_2022'))
SELECT unnest(range(batch, 4))::INTEGER AS as_of_batch, batch AS ingest_batch, source_name,
    (SELECT count(*) FROM exports WHERE export = source_name) AS row_count,
    (SELECT count(*) FROM firsts WHERE first_export = source_name) AS new_rows
FROM batches"""

SCHEMA_EVOLUTION_SQL = f"""
WITH {SALES_MESSAGES_CTE}
SELECT message_id, {", ".join(SALES_COLUMNS)}, (field_count - 5)::INTEGER AS schema_version, channel
FROM sales_messages"""
