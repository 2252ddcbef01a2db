"""Kafka source for the feed. Requires Spark's Kafka connector on the classpath."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOPICS = ("sales", "returns", "prices")

# Bit widths of the fallback ID for records without a message ID: topic hash, partition and offset.
_TOPIC_BITS = 10
_PARTITION_BITS = 13
_OFFSET_BITS = 40


def read_kafka_stream(
    spark: SparkSession,
    servers: str,
    topics: Sequence[str] = TOPICS,
    messages_per_batch: int = 100_000_000,
) -> DataFrame:
    """Read the topics as a stream of raw Kafka records, starting from the earliest offsets."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "includeHeaders": True,
        "maxOffsetsPerTrigger": messages_per_batch,
    }
    return spark.readStream.format("kafka").options(**options).load()


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to feed messages. Producers send `message_id` and `sent_ts` as string headers.

    A record without these headers gets a negative ID, derived from its topic, partition and offset, that increases
    with the offset. Its `sent_ts` falls back to the broker timestamp.
    """

    def get_header(name: str) -> Column:
        return F.get(F.filter("headers", lambda header: header["key"] == name), 0)[
            "value"
        ].cast("string")

    topic_partition = F.pmod(
        F.xxhash64("topic"), F.lit(2**_TOPIC_BITS)
    ) * 2**_PARTITION_BITS + F.col("partition")
    fallback_id = topic_partition * 2**_OFFSET_BITS + F.col("offset") + -(2**63)
    header_id = get_header("message_id").try_cast("bigint")
    since_epoch = F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros("timestamp")
    arrived_ts = F.expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch
    return records_df.select(
        F.coalesce(header_id, fallback_id).alias("message_id"),
        "topic",
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("message_offset"),
        F.coalesce(
            get_header("sent_ts").try_cast("timestamp_ntz"),
            F.when(header_id.isNull(), arrived_ts),
        ).alias("sent_ts"),
        arrived_ts.alias("arrived_ts"),
        F.col("key").cast("string").try_cast("bigint").alias("product_key"),
        F.col("value").cast("string").alias("payload"),
    )
