"""Feed arrival latency, used to decide how long to wait for late data before closing a period."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnhouse.sources.feed import read_feed

# Inclusive upper bound of each delay band. Clock skew on the sender can produce a negative delay ("ahead").
DELAY_BANDS = {
    "ahead": timedelta(microseconds=-1),
    "1 minute": timedelta(minutes=1),
    "10 minutes": timedelta(minutes=10),
    "1 hour": timedelta(hours=1),
    "1 day": timedelta(days=1),
    "7 days": timedelta(days=7),
}
_BAND_NAMES = [*DELAY_BANDS, "later"]


def arrival_delays(messages: DataFrame) -> DataFrame:
    """Count distinct messages per topic and `delay_band`, with the cumulative `share_arrived` through each band.

    Messages with a null `sent_ts` are excluded.
    """
    delay = F.col("arrived_ts") - F.col("sent_ts")
    band_exprs = [
        F.when(delay <= F.lit(limit), band_no)
        for band_no, limit in enumerate(DELAY_BANDS.values())
    ]
    window = Window.partitionBy("topic")
    cumulative_share = F.sum("message_count").over(window.orderBy("band_no")) / F.sum(
        "message_count"
    ).over(window)
    return (
        messages.filter("sent_ts IS NOT NULL")
        .groupBy(
            "topic", F.coalesce(*band_exprs, F.lit(len(band_exprs))).alias("band_no")
        )
        .agg(F.count_distinct("message_id").alias("message_count"))
        .withColumns(
            {
                "delay_band": F.get(F.lit(_BAND_NAMES), "band_no"),
                "share_arrived": cumulative_share,
            }
        )
        .select("topic", "band_no", "delay_band", "message_count", "share_arrived")
    )


def query_arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the arrival delay distribution for a data folder's feed."""
    return arrival_delays(read_feed(spark, folder))


ARRIVAL_DELAYS_SQL = f"""
WITH banded AS (
    SELECT DISTINCT message_id, topic, len(list_filter(
        {[limit // timedelta(microseconds=1) for limit in DELAY_BANDS.values()]},
        lambda allowed: epoch_us(arrived_ts) - epoch_us(sent_ts) > allowed
    ))::INTEGER AS band_no
    FROM feed_messages WHERE sent_ts IS NOT NULL
)
SELECT DISTINCT topic, band_no, {_BAND_NAMES}[band_no + 1] AS delay_band,
    count(*) OVER (PARTITION BY topic, band_no) AS message_count,
    cume_dist() OVER (PARTITION BY topic ORDER BY band_no) AS share_arrived
FROM banded"""
