"""Base class for streaming jobs, with shared start, resume and replay logic.

Messages are accepted regardless of lateness and duplicates can arrive arbitrarily far apart, so no watermark could
safely evict Spark's streaming state. Jobs therefore persist their state in tables and read back only the
days or partitions affected by each batch.
"""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tarnhouse.session import run_in_parallel, create_local_dataframe
from tarnhouse.storage import files
from tarnhouse.storage.formats import Formats
from tarnhouse.storage.lake import Layer
from tarnhouse.storage.ledger import Ledger
from tarnhouse.storage.scratch import new_scratch_path, scratch_scope
from tarnhouse.storage.state import StateFile

PROGRESS_FOLDER = "progress"


class StreamJob(ABC):
    """A job that applies the micro-batches of a stream to tables under `root`.

    On restart, Spark reruns the unfinished batch with the same batch ID. Each table tracks its committed batches,
    so retries are idempotent: they complete missing writes without creating duplicates. The job's `ledgers`
    are compacted every `compact_every` batches to keep small files from accumulating in long-running jobs.
    """

    compact_every = 100

    def __init__(self, spark: SparkSession, root: str, formats: Formats = Formats()):
        self.spark = spark
        self.root = root
        self.file_formats = formats.file_formats()
        self.ledgers: list[Ledger] = []

    def take_over(self, bronze: Layer) -> None:
        """Bootstrap from the output of earlier batch runs, for jobs that continue from them."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply row-level transformations. As part of the streaming plan, they run once and prune the source scan."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: int) -> None:
        """Write one prepared micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last completed batch."""

    def start(
        self,
        stream_df: DataFrame,
        checkpoint: str | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query from the `checkpoint` directory, which defaults to one under the job's root.

        With an `interval` such as '5 minutes', the query runs until stopped. Without one, it terminates after
        processing all available data, which suits scheduled runs.
        """
        checkpoint = checkpoint or f"{self.root}/{PROGRESS_FOLDER}"

        def process_batch(batch_df: DataFrame, batch: int) -> None:
            self._require_own_progress(checkpoint)
            batch_df.persist()
            try:
                with scratch_scope(self.spark):
                    self.apply(batch_df, batch)
            finally:
                batch_df.unpersist()
            if (batch + 1) % self.compact_every == 0:
                run_in_parallel(self.spark, Ledger.compact, self.ledgers)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.prepare(stream_df).writeStream.foreachBatch(process_batch)
        return writer.trigger(**trigger).start(checkpointLocation=checkpoint)

    def catch_up(self, stream_df: DataFrame, checkpoint: str | None = None) -> None:
        """Process all currently available data, blocking until done."""
        self.start(stream_df, checkpoint).awaitTermination()

    def replay(self, archive_df: DataFrame, batches: int = 3) -> DataFrame:
        """Stream all archived rows through a new job in arbitrary order and return its result.

        The query is stopped before the last of the `batches` and resumed from its checkpoint. Rows are assigned
        to batches by their position in the archive, so duplicates usually land in different batches.
        """
        staging_dir = new_scratch_path(self.spark, "inbox")
        split_id = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(batches))
        archive_df.withColumn("piece", split_id).write.parquet(
            staging_dir, partitionBy="piece"
        )
        if not files.list_folder(self.spark, staging_dir):
            create_local_dataframe(self.spark, [], archive_df.schema).write.parquet(
                f"{staging_dir}/piece=0"
            )

        splits = files.list_folder(self.spark, staging_dir)
        file_count = sum(
            len(files.list_folder(self.spark, split.path)) for split in splits
        )
        for available_splits in filter(None, (splits[:-1], splits)):
            glob = f"{staging_dir}/{{{','.join(split.name for split in available_splits)}}}"
            self.catch_up(
                read_file_stream(
                    self.spark,
                    glob,
                    archive_df.schema,
                    math.ceil(file_count / len(splits)),
                )
            )
        return self.read()

    def _ledger(
        self, name: str, partition_by: str | None = None, file_format: str | None = None
    ) -> Ledger:
        ledger = Ledger(
            self.spark,
            f"{self.root}/{name}",
            file_format or self.file_formats[0],
            partition_by,
        )
        self.ledgers.append(ledger)
        return ledger

    def _copies(self, name: str, partition_by: str | None = None) -> list[Ledger]:
        """Create one ledger per configured file format."""
        return [
            self._ledger(f"{name}/{file_format}", partition_by, file_format)
            for file_format in self.file_formats
        ]

    def _require_own_progress(self, checkpoint: str) -> None:
        """Reject a different checkpoint: its batch IDs restart at 0, so the tables would skip them as retries."""
        state_file = StateFile(self.spark, self.root)
        state = state_file.load()
        query_metadata = files.read_text(self.spark, f"{checkpoint}/metadata")
        if "stream" not in state:
            state_file.save(state, stream=query_metadata)
        elif state["stream"] != query_metadata:
            raise ValueError(
                f"the tables in {self.root} were filled with another progress folder than {checkpoint}"
            )


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
    file_format: str = "parquet",
) -> DataFrame:
    """Read existing and new files under `path` as a stream with an explicit schema."""
    return spark.readStream.load(
        path, file_format, schema, maxFilesPerTrigger=files_per_batch
    )
