"""Append-only tables that are loaded in numbered batches."""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnhouse.functions.names import quoted
from tarnhouse.functions.periods import date_in_filter
from tarnhouse.operators.joins import distinct_anti_join
from tarnhouse.session import run_in_parallel, create_local_dataframe
from tarnhouse.storage import files
from tarnhouse.storage.state import StateFile

BATCH_COLUMN = "ingest_batch"
TARGET_FILE_BYTES = 128 * 2**20
# Auto-compaction interval in batches. Applies only when the ledger assigns the batch numbers.
COMPACT_EVERY = 100

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionSegment(NamedTuple):
    """The files produced by one write to one partition, and the batch range they cover."""

    write: str
    partition: str
    first: int
    last: int


class Ledger:
    """An append-only table that stores each row's batch number in `ingest_batch`.

    Each batch is written to its own directory and committed by recording that directory in the state file.
    Partial writes are therefore never visible, and replayed batches are detected and skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self.partition_by = partition_by
        self._state = StateFile(spark, path)

    @classmethod
    def stored_at(cls, spark: SparkSession, path: str) -> "Ledger | None":
        """Open the ledger at `path`, or return None if there is none."""
        state = StateFile(spark, path).load()
        return (
            cls(spark, path, state["format"], state["partition_by"])
            if "folders" in state
            else None
        )

    def batches(self) -> range:
        """Return the range of committed batch numbers."""
        return _batch_range(self._state.load())

    def read(self, first: int | None = None, last: int | None = None) -> DataFrame:
        """Read batches `first` to `last`, inclusive. Pass only `last` to read the table as of that batch."""
        state = self._state.load()
        committed = _batch_range(state)
        if not committed:
            raise LookupError(f"no batch has been stored in {self.path}")
        first = committed[0] if first is None else first
        last = committed[-1] if last is None else last
        segments = [
            seg for seg in _folders(state) if seg.first <= last and seg.last >= first
        ]
        return self._scan(state, segments).filter(
            f"{BATCH_COLUMN} BETWEEN {first} AND {last}"
        )

    def read_days(self, date_col: str, dates: Collection[date | None]) -> DataFrame:
        """Read the rows whose `date_col` is in `dates`, pruning partitions if it is the partition column."""
        state = self._state.load()
        partitions = {f"{date_col}={value or _NULL_PARTITION}" for value in dates}
        segments = [
            seg
            for seg in _folders(state)
            if date_col != self.partition_by or seg.partition in partitions
        ]
        return self._scan(state, segments).filter(date_in_filter(date_col, dates))

    def append(
        self, df: DataFrame, batch: int | None = None, evolve: bool = False
    ) -> DataFrame:
        """Append `df` as a batch, by default the next one, and return that batch's committed rows.

        A gap in batch numbers is an error, as it indicates a lost delivery. Columns are matched by name.
        `evolve` enables schema evolution: existing files are not rewritten, and columns that are missing
        from a file are read as null.
        """
        state = self._state.load()
        committed = _batch_range(state)
        should_compact = batch is None and committed.stop % COMPACT_EVERY == 0
        batch = committed.stop if batch is None else batch
        if batch not in committed:
            if committed and batch != committed.stop:
                raise ValueError(
                    f"{self.path} expects batch {committed.stop} next, not {batch}"
                )
            df = df.selectExpr("*", f"bigint({batch}) AS {BATCH_COLUMN}")
            schema = self._schema_after(state, df.schema, evolve)
            segments = _folders(state) + self._write(
                df, f"write={state['revision']}", batch, batch
            )
            layout = {
                "schema": schema.jsonValue(),
                "format": self.file_format,
                "partition_by": self.partition_by,
            }
            self._state.save(
                state,
                first=state.get("first", batch),
                last=batch,
                folders=segments,
                **layout,
            )
        if should_compact:
            self.compact()
        return self.read(batch, batch).drop(BATCH_COLUMN)

    def append_unseen(
        self, df: DataFrame, batch: int | None, keys: Sequence[str], date_col: str
    ) -> DataFrame:
        """Like `append`, but deduplicate on `keys`, both within the batch and against earlier batches.

        Rows with equal keys are assumed to be duplicates with the same `date_col`, so only the dates in the
        batch are checked. If the ledger is partitioned by `date_col`, the cost depends on those partitions
        rather than the full history, and duplicates are detected no matter how late they arrive.
        """
        committed = self.batches()
        if not committed or batch in committed:
            new_df = df.dropDuplicates([*keys, date_col])
        else:
            dates = [row[0] for row in df.select(date_col).distinct().collect()]
            new_df = distinct_anti_join(
                df, self.read_days(date_col, dates), [*keys, date_col]
            )
        # Without rebalancing, every task would write a small file to every date partition.
        return self.append(
            new_df.hint("rebalance", date_col) if self.partition_by else new_df, batch
        )

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], data_files: Collection[str]
    ) -> None:
        """Apply `transform` to the segments that contain `data_files`, and commit the result in their place."""
        state = self._state.load()
        affected = {
            re.match(r".*/(write=[^/]+)/(?:([^/]+)/)?", path).groups("")
            for path in data_files
        }
        segments = [seg for seg in _folders(state) if seg[:2] in affected]
        df = transform(self._scan(state, segments)).hint(
            "rebalance", *filter(None, [self.partition_by])
        )
        first = min(seg.first for seg in segments)
        last = max(seg.last for seg in segments)
        new_segments = self._write(df, f"write={state['revision']}", first, last)
        self._state.save(
            state,
            folders=[seg for seg in _folders(state) if seg[:2] not in affected]
            + new_segments,
        )

    def file_sizes(self) -> dict[PartitionSegment, list[int]]:
        """Return the data file sizes in bytes for each of the table's segments."""

        def list_sizes(segment: PartitionSegment) -> list[int]:
            return [
                entry.size
                for entry in files.list_folder(self.spark, self._location(segment))
            ]

        segments = _folders(self._state.load())
        return dict(
            zip(
                segments, run_in_parallel(self.spark, list_sizes, segments), strict=True
            )
        )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> int:
        """Compact small files into files of about `target_bytes` and return the number of partitions compacted.

        Segments with well-sized files are skipped, so the cost scales with the data appended since the last
        compaction. The new files are committed atomically after all of them are written.
        """
        state = self._state.load()
        candidates: dict[str, dict[PartitionSegment, list[int]]] = defaultdict(dict)
        for segment, sizes in self.file_sizes().items():
            if sum(sizes) < target_bytes or min(sizes) < target_bytes / 2:
                candidates[segment.partition][segment] = sizes

        plans = []
        for sizes_by_segment in candidates.values():
            sizes = [
                size
                for segment_sizes in sizes_by_segment.values()
                for size in segment_sizes
            ]
            file_count = max(1, math.ceil(sum(sizes) / target_bytes))
            if file_count < len(sizes):
                plans.append(
                    (
                        f"write={state['revision']}c{len(plans)}",
                        list(sizes_by_segment),
                        file_count,
                    )
                )

        def run_plan(
            plan: tuple[str, list[PartitionSegment], int],
        ) -> list[PartitionSegment]:
            write_dir, segments, file_count = plan
            # Cluster adjacent batches so that file statistics still allow data skipping by date and batch.
            df = self._scan(state, segments).withColumn(
                "_file", F.col("_metadata.file_path")
            )
            compacted_df = df.repartitionByRange(
                file_count, BATCH_COLUMN, "_file"
            ).drop("_file")
            first = min(seg.first for seg in segments)
            last = max(seg.last for seg in segments)
            return self._write(compacted_df, write_dir, first, last)

        if plans:
            new_segments = [
                seg
                for segments in run_in_parallel(self.spark, run_plan, plans)
                for seg in segments
            ]
            replaced = {seg for _, segments, _ in plans for seg in segments}
            self._state.save(
                state,
                folders=[seg for seg in _folders(state) if seg not in replaced]
                + new_segments,
            )
        return len(plans)

    def superseded_folders(self) -> list[str]:
        """List directories the table no longer references. Deleting them is left to storage retention policies."""
        active = {(seg.write, seg.partition) for seg in _folders(self._state.load())}
        return [
            f"{write_dir.path}/{partition}".rstrip("/")
            for write_dir in files.list_folder(self.spark, self.path)
            for partition in self._partitions(write_dir.name)
            if (write_dir.name, partition) not in active
        ]

    def _location(self, segment: PartitionSegment) -> str:
        return f"{self.path}/{segment.write}/{segment.partition}"

    def _write(
        self, df: DataFrame, write_dir: str, first: int, last: int
    ) -> list[PartitionSegment]:
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.save(
            f"{self.path}/{write_dir}", self.file_format, "overwrite", self.partition_by
        )
        return [
            PartitionSegment(write_dir, partition, first, last)
            for partition in self._partitions(write_dir)
        ]

    def _partitions(self, write_dir: str) -> list[str]:
        if not self.partition_by:
            return [""]
        return [
            entry.name
            for entry in files.list_folder(self.spark, f"{self.path}/{write_dir}")
        ]

    def _scan(
        self, state: dict[str, Any], segments: Sequence[PartitionSegment]
    ) -> DataFrame:
        schema = StructType.fromJson(state["schema"])
        if not segments:
            return create_local_dataframe(self.spark, [], schema)
        df = self.spark.read.load(
            list(map(self._location, segments)),
            state["format"],
            schema,
            basePath=self.path,
        )
        return df.selectExpr(*map(quoted, schema.names))

    def _schema_after(
        self, state: dict[str, Any], incoming: StructType, evolve: bool
    ) -> StructType:
        if "schema" not in state:
            return incoming
        if state["format"] != self.file_format:
            raise ValueError(
                f"{self.path} is stored as {state['format']}, not as {self.file_format}"
            )
        existing = StructType.fromJson(state["schema"])
        if not evolve and set(existing.names) != set(incoming.names):
            raise ValueError(
                f"{self.path} has the columns {existing.names}, but the batch has {incoming.names}"
            )
        for name in set(existing.names) & set(incoming.names):
            old_type = existing[name].dataType.simpleString()
            new_type = incoming[name].dataType.simpleString()
            if old_type != new_type:
                raise ValueError(
                    f"{name} is {old_type} in {self.path}, but {new_type} in the batch"
                )
        return StructType(
            [
                *existing,
                *(field for field in incoming if field.name not in existing.names),
            ]
        )


def _batch_range(state: dict[str, Any]) -> range:
    return range(state.get("first", 1), state.get("last", 0) + 1)


def _folders(state: dict[str, Any]) -> list[PartitionSegment]:
    return [PartitionSegment(*seg) for seg in state.get("folders", [])]
