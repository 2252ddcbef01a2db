"""Retention job that moves old messages from the live Bronze feed to an archive without losing history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.periods import month_start
from tarnhouse.operators.conform import latest_per_key
from tarnhouse.operators.skew import skew_join
from tarnhouse.sources.feed import (
    MESSAGE_ORDER,
    PRICE_CHANGES_CTE,
    parse_price_changes,
    read_feed,
)
from tarnhouse.storage.ledger import BATCH_COLUMN, Ledger
from tarnhouse.storage.rewriting import rewrite_matching_partitions
from tarnhouse.storage.scratch import materialize, new_scratch_path

SAMPLE_CUTOFF = datetime(2023, 3, 1)

# Archive column holding the batch in which a row was ingested into the live table.
LIVE_BATCH = "live_batch"


def archive_feed(live: Ledger, archive: Ledger, cutoff: datetime) -> None:
    """Move rows that arrived before `cutoff` to the archive, except those with a product's latest price change.

    Rows are archived before they are deleted, and each run first completes the previous run's delete, so an
    interruption never loses or duplicates rows. The live table's stream must be paused while this runs.
    """
    _remove_archived(live, archive)
    expired = live.read().filter(_arrived_before(cutoff))
    to_archive = skew_join(
        expired, _get_latest_change_ids(live.read()), ["message_id"], "left_anti"
    ).select(*expired.columns)
    archive.append(to_archive.withColumnRenamed(BATCH_COLUMN, LIVE_BATCH), evolve=True)
    _remove_archived(live, archive)


def summarize_retention(live: Ledger, archive: Ledger, cutoff: datetime) -> DataFrame:
    """Count `live_rows`, `held_rows` (expired but still live) and `archived_rows` per topic and `arrival_month`."""
    latest_ids = _get_latest_change_ids(live.read()).withColumn(
        "is_latest", F.lit(True)
    )
    messages = skew_join(live.read(), latest_ids, ["message_id"], "left").unionByName(
        archive.read(), True
    )
    # Partition paths don't distinguish an empty topic from a null one, and a topic is never null.
    return (
        messages.fillna({"topic": ""})
        .groupBy("topic", month_start("arrived_ts").alias("arrival_month"))
        .agg(
            F.count_if(F.col(LIVE_BATCH).isNull()).alias("live_rows"),
            F.count_if(F.col("is_latest") & _arrived_before(cutoff)).alias("held_rows"),
            F.count(LIVE_BATCH).alias("archived_rows"),
        )
    )


def query_feed_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest a data folder's feed, archive messages that arrived before March 2023, and count rows in both tables."""
    root = new_scratch_path(spark, "retention")
    live, archive = (
        Ledger(spark, f"{root}/{name}", partition_by="topic")
        for name in ("live", "archive")
    )
    live.append(read_feed(spark, folder))
    archive_feed(live, archive, SAMPLE_CUTOFF)
    return summarize_retention(live, archive, SAMPLE_CUTOFF)


def _arrived_before(cutoff: datetime) -> Column:
    return F.col("arrived_ts") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")


def _get_latest_change_ids(messages: DataFrame) -> DataFrame:
    return materialize(
        latest_per_key(
            parse_price_changes(messages), ["product_key"], MESSAGE_ORDER
        ).select("message_id")
    )


def _remove_archived(live: Ledger, archive: Ledger) -> None:
    """Delete the rows in the latest archive batch from the live table's files."""
    if batches := archive.batches():
        join_keys = ["message_id", BATCH_COLUMN]
        archived = materialize(
            archive.read(first=batches[-1])
            .select("message_id", LIVE_BATCH)
            .toDF(*join_keys)
            .distinct()
        )
        rewrite_matching_partitions(
            live,
            find=lambda df: skew_join(df, archived, join_keys, "left_semi"),
            change=lambda df: skew_join(df, archived, join_keys, "left_anti"),
        )


FEED_ARCHIVE_SQL = f"""
WITH {PRICE_CHANGES_CTE},
judged AS (
    SELECT *, arrived_ts < '{SAMPLE_CUTOFF}' AS expired,
        message_id IN (SELECT last(message_id ORDER BY sent_ts, message_id) FROM price_changes GROUP BY product_key)
            AS is_latest
    FROM feed_messages
)
SELECT topic, date_trunc('month', arrived_ts)::DATE AS arrival_month,
    count(*) FILTER (is_latest OR NOT expired) AS live_rows, count(*) FILTER (is_latest AND expired) AS held_rows,
    count(*) FILTER (expired AND NOT is_latest) AS archived_rows
FROM judged GROUP BY ALL"""
