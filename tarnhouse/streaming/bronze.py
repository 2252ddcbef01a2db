"""Streaming ingestion into Bronze from the message feed, file notifications and streamed CSV rows."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tarnhouse.functions.rows import count_null_columns, row_hash
from tarnhouse.operators.conform import union_by_name, cast_columns
from tarnhouse.operators.joins import distinct_anti_join
from tarnhouse.plans.silver import SALES_COLUMNS
from tarnhouse.session import run_in_parallel, create_local_dataframe
from tarnhouse.sources.csv import CsvReader
from tarnhouse.sources.csv_records import SOURCE_FILE, inspect_files, literal_pattern
from tarnhouse.sources.feed import SALES_FIELDS, read_feed
from tarnhouse.storage import files
from tarnhouse.storage.formats import Formats
from tarnhouse.storage.ledger import BATCH_COLUMN
from tarnhouse.storage.scratch import materialize, new_scratch_path
from tarnhouse.storage.table import BucketedTable
from tarnhouse.streaming.job import StreamJob

FILE_NOTIFICATION_SCHEMA = "path string"
RECORD_SCHEMA = "topic string, partition int, offset bigint, key binary, value binary"
LOADED = "LOADED"
MISSING = "MISSING"
REPEATED = "REPEATED"

# Spark lists a scan's files on the driver, so paths are fetched, resolved and read in chunks of this size.
PATHS_PER_SCAN = 10_000


class BronzeFeed(StreamJob):
    """Ingest every raw message, including redeliveries, partitioned by topic and stored in both formats."""

    def __init__(self, spark: SparkSession, root: str, formats: Formats = Formats()):
        super().__init__(spark, root, formats)
        self.copies = self._copies("messages", partition_by="topic")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("arrival_date", F.col("arrived_ts").cast("date"))

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        run_in_parallel(
            self.spark,
            lambda table: table.append(batch_df, batch, evolve=True),
            self.copies,
        )

    def read(self) -> DataFrame:
        # Partition directories don't distinguish empty strings from nulls. Topics are never null, so restore "".
        return self.copies[0].read().drop(BATCH_COLUMN).fillna({"topic": ""})


class AnnouncedFiles(StreamJob):
    """Load each CSV delivery named by a notification's `path` once, as strings, into a Bronze table in both formats.

    A delivery is identified by its qualified path and named after the last path segment. A path that doesn't exist
    is recorded as missing, and is loaded if another notification arrives once it does.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        formats: Formats = Formats(),
        columns: Sequence[str] = SALES_COLUMNS,
    ):
        super().__init__(spark, root, formats)
        self.copies = self._copies("rows")
        self.table = self.copies[0]
        self._notices = self._ledger("notices")
        self._schema = StructType([StructField(name, StringType()) for name in columns])

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        self._store(self._announced_rows(batch_df, batch), batch)

    def read(self) -> DataFrame:
        """Return the `deliveries` summary without the path column."""
        return self.deliveries().drop("delivery_path")

    def deliveries(self) -> DataFrame:
        """Return each delivery's path, name, notice_count, load_status, and stored row_count and null_value_count."""
        is_loaded = F.bool_or(F.col("load_status") == LOADED)
        notifications = self._notices.read().groupBy(
            "delivery_path", _delivery_file_stem().alias("delivery_name")
        )
        notifications = notifications.agg(
            F.sum("notice_count").alias("notice_count"),
            F.when(is_loaded, LOADED).otherwise(MISSING).alias("load_status"),
        )
        count_exprs = [
            F.count("*").alias("row_count"),
            F.sum(count_null_columns(self._schema.names)).alias("null_value_count"),
        ]
        stats_df = self.table.read().groupBy("delivery_path").agg(*count_exprs)
        return notifications.join(stats_df, "delivery_path", "left").fillna(0)

    def _store(self, df: DataFrame, batch: int) -> None:
        for table in self.copies:
            df = table.append(df, batch)

    def _announced_rows(self, notifications: DataFrame, batch: int) -> DataFrame:
        """Read the deliveries that exist and aren't loaded yet, adding `delivery_path` and `delivery_name`."""
        # Persist the load plan first, so that a retried batch loads exactly the same deliveries.
        to_load_df = self._notices.append(self._decide(notifications), batch).filter(
            F.col("load_status") == LOADED
        )
        paths = (row.delivery_path for row in to_load_df.toLocalIterator())
        return union_by_name(
            [self._read(chunk) for chunk in batched(paths, PATHS_PER_SCAN)]
            or [self._read([])]
        )

    def _decide(self, notifications: DataFrame) -> DataFrame:
        """Return `delivery_path`, `notice_count` and `load_status` for each delivery in `notifications`."""

        def resolve_path(notification: tuple[str, int]) -> tuple[str, int, bool]:
            path, count = notification
            return (
                files.qualify_path(self.spark, path),
                count,
                files.exists(self.spark, path),
            )

        def resolve_paths(chunk: Sequence[tuple[str, int]]) -> DataFrame:
            resolved = run_in_parallel(self.spark, resolve_path, chunk)
            return create_local_dataframe(
                self.spark,
                resolved,
                "delivery_path string, notice_count bigint, is_present boolean",
            )

        path_counts = (
            notifications.filter("path != ''").groupBy("path").count().toLocalIterator()
        )
        deliveries = (
            union_by_name(
                [
                    resolve_paths([]),
                    *map(resolve_paths, batched(path_counts, PATHS_PER_SCAN)),
                ]
            )
            .groupBy("delivery_path")
            .agg(
                F.sum("notice_count").alias("notice_count"),
                F.bool_or("is_present").alias("is_present"),
            )
        )
        status = F.when(F.col("is_present"), LOADED).otherwise(MISSING)
        if self._notices.batches():
            loaded_df = (
                self._notices.read()
                .filter(F.col("load_status") == LOADED)
                .select("delivery_path", "load_status")
            )
            deliveries = deliveries.join(loaded_df, "delivery_path", "left")
            status = F.when(F.col("load_status") == LOADED, REPEATED).otherwise(status)
        return deliveries.select(
            "delivery_path", "notice_count", status.alias("load_status")
        )

    def _read(self, paths: Sequence[str]) -> DataFrame:
        """Read CSV files using one scan to inspect all headers, then one scan per distinct header."""
        inspected_files = inspect_files(self.spark, list(map(literal_pattern, paths)))
        delivery_paths = set(paths)
        file_deliveries = [
            (file.uri, file.path() if file.path() in delivery_paths else file.folder())
            for file in inspected_files
        ]
        lookup_df = create_local_dataframe(
            self.spark, file_deliveries, f"{SOURCE_FILE} string, delivery_path string"
        )
        # Extracting the name costs more than parsing a row, so do it once per file.
        lookup_df = lookup_df.withColumn("delivery_name", _delivery_file_stem())
        df = CsvReader().read_inspected(self.spark, inspected_files, self._schema)
        return df.join(lookup_df, SOURCE_FILE).drop(SOURCE_FILE)


class BrokerRecords(AnnouncedFiles):
    """Ingest sales into one Bronze table from broker records holding CSV rows or file paths. No message ID is needed.

    `source_name` is the topic, or the file's parent directory and name. Text stays raw, but empty strings become null.
    Identical records are deduplicated. Records on `row_topic` without six or seven fields go to `rejected` unchanged.
    """

    # Deduplication state is bucketed by offset range, so a batch reads only the buckets that cover its offsets.
    _STRETCH_BITS = 16

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        formats: Formats = Formats(),
        row_topic: str = "sales",
        path_topic: str = "paths",
    ):
        super().__init__(spark, root, formats)
        self.topics = (row_topic, path_topic)
        self.rejected = self._ledger("rejected")
        self._fresh = self._ledger("fresh")
        self._seen = BucketedTable(
            spark,
            f"{root}/seen",
            ["topic", "partition", "stretch"],
            file_format=formats.path,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(F.col("topic").isin(*self.topics)).select(
            *StructType.fromDDL(RECORD_SCHEMA).names
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        row_topic, path_topic = self.topics
        records = self._first_deliveries(batch_df, batch)
        fields = F.split(F.col("value").cast("string"), ",", len(SALES_FIELDS) + 1)
        sales = records.filter(F.col("topic") == row_topic)
        is_valid = F.coalesce(F.size(fields).isin(6, 7), F.lit(False))
        inline_rows = sales.filter(is_valid).select(
            F.col("topic").alias("source_name"),
            F.col("partition").cast("bigint").alias("partition_id"),
            F.col("offset").alias("message_offset"),
            F.col("key").cast("string").alias("product_key"),
            *(
                F.nullif(F.get(fields, index), F.lit("")).alias(name)
                for index, name in enumerate(SALES_FIELDS)
            ),
        )
        notifications = records.filter(F.col("topic") == path_topic).select(
            F.col("value").cast("string").alias("path")
        )
        file_rows = self._announced_rows(notifications, batch).drop("delivery_name")
        file_rows = file_rows.withColumn(
            "source_name", F.substring_index("delivery_path", "/", -2)
        )
        self._store(
            cast_columns(
                inline_rows.unionByName(file_rows, True), {"product_key": "bigint"}
            ),
            batch,
        )
        self.rejected.append(sales.filter(~is_valid), batch)

    def read(self) -> DataFrame:
        """Read the Bronze table."""
        return self.table.read().drop("delivery_path", BATCH_COLUMN)

    def _first_deliveries(self, records: DataFrame, batch: int) -> DataFrame:
        """Return the distinct records not seen in earlier batches, persisting their keys before any other write."""
        derived_columns = {
            "stretch": F.shiftright("offset", self._STRETCH_BITS),
            "content": row_hash(["key", "value"]),
        }
        keyed_df = records.withColumns(derived_columns)
        dedup_columns = ["topic", "partition", "offset", *derived_columns]
        incoming_keys = keyed_df.select(*dedup_columns)
        seen_keys = (
            self._seen.read(self._seen.partitions_of(incoming_keys))
            if self._seen.exists()
            else incoming_keys.limit(0)
        )
        new_keys = self._fresh.append(
            distinct_anti_join(incoming_keys, seen_keys, dedup_columns), batch
        )
        self._seen.accumulate(new_keys, lambda df: df, batch)
        return materialize(
            keyed_df.join(new_keys, dedup_columns, "left_semi")
            .drop(*derived_columns)
            .distinct()
        )


def _delivery_file_stem() -> Column:
    return F.regexp_extract("delivery_path", r"(?i)([^/]+?)(\.csv)?\z", 1)


def query_bronze_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a data folder's feed into Bronze."""
    return BronzeFeed(spark, new_scratch_path(spark, "feed")).replay(
        read_feed(spark, folder)
    )


BRONZE_FEED_SQL = "SELECT *, arrived_ts::DATE AS arrival_date FROM feed_messages"
