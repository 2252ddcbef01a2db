"""Tables that support updates and deletes by rewriting only the affected partitions."""

import math
import re
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnhouse.functions.names import quoted
from tarnhouse.operators.skew import fits_broadcast, capped_estimated_bytes, skew_join
from tarnhouse.session import run_in_parallel, create_local_dataframe
from tarnhouse.storage import files
from tarnhouse.storage.scratch import materialize
from tarnhouse.storage.state import StateFile

PARTITION_COLUMN = "table_part"
SLOT_COLUMN = "table_slot"

# Sentinel for a null partition value.
NULL_PARTITION_ID = -(2**31)

# Target hash bucket size. Smaller buckets make small loads cheaper, but a full scan has to open more files.
BUCKET_BYTES_SETTING = "spark.tarnhouse.bucket.bytes"
DEFAULT_BUCKET_BYTES = 2 * 2**20
# At this limit, buckets grow in size instead of number. A large bucket is still written by many tasks.
MAX_BUCKETS = 2**16
_SHELVES = 4
# Maximum number of change keys to broadcast per pass. Broadcasting them avoids shuffling the stored rows.
KEYS_PER_PASS = 500_000
# Each merge can add a file to a partition. Compact once there are this many files per partition.
_MAX_FILES = 8
_KEY = "_key"


class PartitionedTable:
    """A table partitioned by `partition`, an integer expression over its columns such as a month or a bucket.

    Every partition has a blue and a green directory. A write overwrites the inactive directories of the affected
    partitions, then activates them and records the batch ID in one atomic commit. A failed write leaves the
    table unchanged, and a job can always tell which batches have already been applied.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: Column,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self._partition = F.coalesce(partition.cast("int"), F.lit(NULL_PARTITION_ID))
        self._state = StateFile(spark, path)

    @classmethod
    def stored_at(cls, spark: SparkSession, path: str) -> "PartitionedTable | None":
        """Open the table at `path`, if any, for reading or rewriting without knowing its partition expression."""
        state = StateFile(spark, path).load()
        return (
            cls(spark, path, F.col(PARTITION_COLUMN), state["format"])
            if "slots" in state
            else None
        )

    @property
    def partition(self) -> Column:
        """The expression that computes a row's partition ID."""
        return self._partition

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return "schema" in self._state.load()

    def next_batch(self) -> int:
        """Return the lowest batch ID that hasn't been applied."""
        return self._state.load().get("batch", -1) + 1

    def partitions(self) -> set[int]:
        """Return the IDs of the non-empty partitions."""
        return set(map(int, self._state.load().get("slots", {})))

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        state = self._state.load()
        if "schema" not in state:
            raise LookupError(f"no table has been stored in {self.path}")
        schema = StructType.fromJson(state["schema"])
        paths = self._folders(state, partitions)
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.load(paths, state["format"], schema).selectExpr(
            *map(quoted, schema.names)
        )

    def folders(self) -> list[str]:
        """Return the table's active data directories."""
        return self._folders(self._state.load())

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition IDs of the rows in `df`."""
        return {row[0] for row in df.select(self.partition).distinct().collect()}

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[int] | None = None,
        batch: int | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table by default, with `df`."""
        partitioned_df = _rebalance_by_partition(
            df.withColumn(PARTITION_COLUMN, self.partition)
        )
        self._replace(
            [partitioned_df], partitions, **({} if batch is None else {"batch": batch})
        )

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], data_files: Collection[str]
    ) -> None:
        """Apply `transform` to the partitions that contain `data_files`. Every row stays in its partition."""
        pattern = f".*/{PARTITION_COLUMN}=(-?[0-9]+)/"
        partitions = {int(re.match(pattern, path)[1]) for path in data_files}
        partition_id = F.regexp_extract("_metadata.file_path", pattern, 1).cast("int")
        self._replace(
            [
                _rebalance_by_partition(
                    transform(
                        self.read(partitions).withColumn(PARTITION_COLUMN, partition_id)
                    )
                )
            ],
            partitions,
        )

    def superseded_folders(self) -> list[str]:
        """Return the inactive directories, which hold the previous version of each partition."""
        active_folders = set(self.folders())
        folders = (
            entry
            for part in files.list_folder(self.spark, self.path)
            for entry in self._list(part.path)
        )
        return [entry.path for entry in folders if entry.path not in active_folders]

    def accumulate(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: int,
        partitions: Collection[int] | None = None,
    ) -> None:
        """Upsert a batch of partial results, unless that batch has already been applied.

        `changes` has the table's columns. It is unioned with the existing rows of `partitions` (by default, the
        partitions affected by the changes), and `combine` reduces the result to one row per key.
        """
        if batch < self.next_batch():
            return
        if self.exists():
            partitions = (
                self.partitions_of(changes) if partitions is None else partitions
            )
            self.replace(
                combine(self.read(partitions).unionByName(changes)), partitions, batch
            )
        else:
            self.replace(combine(changes), batch=batch)

    def _replace(
        self,
        chunks: Iterable[DataFrame],
        partitions: Collection[int] | None,
        **metadata: Any,
    ) -> None:
        """Write `chunks` sequentially to the inactive directories, then atomically activate them and save `metadata`.

        At least one chunk is required. Each must include PARTITION_COLUMN, and no two may share a partition.
        """
        state = self._state.load()
        if state.get("format", self.file_format) != self.file_format:
            raise ValueError(
                f"{self.path} is stored as {state['format']}, not as {self.file_format}"
            )
        green_targets = {
            int(part) for part, slot in state.get("slots", {}).items() if slot == "blue"
        }

        def get_inactive_slot(part: int) -> str:
            return "green" if part in green_targets else "blue"

        def list_inactive_files() -> dict[int, list[files.Entry]]:
            parts = self._ever_written() if partitions is None else list(partitions)
            listings = run_in_parallel(
                self.spark,
                lambda part: self._list(self._folder(part, get_inactive_slot(part))),
                parts,
            )
            return dict(zip(parts, listings, strict=True))

        # Dynamic overwrite skips partitions that receive no rows. Detect them by their unchanged file listings.
        files_before = list_inactive_files()
        for chunk in chunks:
            self._write(
                chunk,
                partitions,
                (
                    green_targets
                    if partitions is None
                    else green_targets & set(partitions)
                ),
            )
        written = {
            part: entries
            for part, entries in list_inactive_files().items()
            if entries and entries != files_before.get(part)
        }

        unchanged = (
            set()
            if partitions is None
            else state.get("slots", {}).keys() - map(str, partitions)
        )
        slots = {part: state["slots"][part] for part in unchanged} | {
            str(part): get_inactive_slot(part) for part in written
        }
        sizes = {part: state["bytes"][part] for part in unchanged}
        sizes |= {
            str(part): sum(entry.size for entry in entries)
            for part, entries in written.items()
        }
        layout = {
            "schema": chunk.drop(PARTITION_COLUMN).schema.jsonValue(),
            "format": self.file_format,
        }
        self._state.save(state, slots=slots, bytes=sizes, **layout, **metadata)

    def _write(
        self,
        df: DataFrame,
        allowed_partitions: Collection[int] | None,
        green_targets: Collection[int],
    ) -> None:
        slot_sql = f"if({_partition_filter_sql(green_targets)}, 'green', 'blue')"
        if allowed_partitions is not None:
            slot_sql = f"if({_partition_filter_sql(allowed_partitions)}, {slot_sql}, raise_error('a row is outside the replaced partitions'))"
        writer = df.withColumn(SLOT_COLUMN, F.expr(slot_sql)).write
        writer.option("partitionOverwriteMode", "dynamic").save(
            self.path, self.file_format, "overwrite", [PARTITION_COLUMN, SLOT_COLUMN]
        )

    def _ever_written(self) -> list[int]:
        return [
            int(entry.name.removeprefix(f"{PARTITION_COLUMN}="))
            for entry in self._list(self.path)
        ]

    def _folders(
        self, state: dict[str, Any], partitions: Collection[int] | None = None
    ) -> list[str]:
        slots = state.get("slots", {})
        selected = (
            slots.keys() if partitions is None else slots.keys() & map(str, partitions)
        )
        return [self._folder(part, slots[part]) for part in sorted(selected)]

    def _folder(self, part: int | str, slot: str) -> str:
        return f"{self.path}/{PARTITION_COLUMN}={part}/{SLOT_COLUMN}={slot}"

    def _list(self, folder: str) -> list[files.Entry]:
        return files.list_if_present(self.spark, folder)


class BucketedTable(PartitionedTable):
    """A table hash-bucketed by `keys`, so that a load reads and rewrites only the affected buckets.

    The bucket count is derived from the table size and saved in its state. Once buckets reach four times their target
    size, the table is rebucketed. `shelf`, a SQL expression with values from 0 to 3, splits each bucket into
    sub-partitions to separate internal state from the rows exposed to readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        shelf: str = "0",
        file_format: str = "parquet",
    ):
        super().__init__(spark, path, F.expr(shelf), file_format)
        self._keys = keys

    @property
    def partition(self) -> Column:
        return self._first_shelf(self.buckets()) + self._partition

    def buckets(self) -> int:
        """Return the current number of buckets."""
        return self._state.load().get("buckets", 1)

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the IDs of all sub-partitions of the buckets that the keys in `df` hash to."""
        base_ids = df.select(self._first_shelf(self.buckets())).distinct().collect()
        return {base_id + shelf for (base_id,) in base_ids for shelf in range(_SHELVES)}

    def read_shelves(self, *subpartitions: int) -> DataFrame:
        """Read the given sub-partitions (`shelf` values) of every bucket."""
        return self.read(
            {
                partition
                for partition in self.partitions()
                if partition % _SHELVES in subpartitions
            }
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[int] | None = None,
        batch: int | None = None,
    ) -> None:
        if partitions is None:
            self._deal_out(
                df,
                capped_estimated_bytes(df),
                **({} if batch is None else {"batch": batch}),
            )
        else:
            super().replace(df, partitions, batch)
        self._grow()

    def copy_from(self, source: "BucketedTable", batch: int) -> None:
        """Copy a table with the same keys and sub-partitions, preserving its bucketing to avoid a shuffle."""
        self._replace(
            [source.read().withColumn(PARTITION_COLUMN, source.partition)],
            None,
            buckets=source.buckets(),
            batch=batch,
        )

    def matching(self, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the existing rows that match `changes` on `keys` (null-safe). `keys` must include the bucket keys."""
        matched_df = self.read(partitions=())
        for partitions, pass_changes, count in self._passes(changes):
            matched_df = matched_df.unionByName(
                materialize(
                    _null_safe_filter_join(
                        self.read(partitions), pass_changes, count, keys, "left_semi"
                    )
                )
            )
        return matched_df

    def revise(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        batch: int,
    ) -> None:
        """Replace the rows that match `changes` with `merge(matched, changes)`, unless the batch is already applied.

        Unmatched rows in the affected buckets are copied unchanged. `changes` should be materialized.
        """
        if batch < self.next_batch():
            return
        passes = list(self._passes(changes)) or [(set(), changes, 0)]

        def merge_partitions(
            partitions: set[int], pass_changes: DataFrame, count: int
        ) -> DataFrame:
            existing_df = self.read(partitions)
            unmatched_df = _null_safe_filter_join(
                existing_df, pass_changes, count, keys, "left_anti"
            ).withColumn(PARTITION_COLUMN, self.partition)
            merged_df = merge(
                _null_safe_filter_join(
                    existing_df, pass_changes, count, keys, "left_semi"
                ),
                pass_changes,
            ).withColumn(PARTITION_COLUMN, self.partition)
            needs_compaction = len(existing_df.inputFiles()) >= _MAX_FILES * len(
                partitions & self.partitions()
            )
            if needs_compaction or count > KEYS_PER_PASS or fits_broadcast(existing_df):
                return _rebalance_by_partition(
                    unmatched_df.unionByName(merged_df, allowMissingColumns=True)
                )
            return unmatched_df.unionByName(
                _rebalance_by_partition(merged_df), allowMissingColumns=True
            )

        affected_partitions = set().union(*(partitions for partitions, _, _ in passes))
        self._replace(
            (merge_partitions(*pass_args) for pass_args in passes),
            affected_partitions,
            batch=batch,
        )
        self._grow()

    def _passes(self, changes: DataFrame) -> Iterator[tuple[set[int], DataFrame, int]]:
        """Yield (partitions, changes, change count) per pass. Only a single-bucket pass can exceed KEYS_PER_PASS."""
        base_id_expr = self._first_shelf(self.buckets())
        passes = []
        counts = []
        for base_id, count in sorted(changes.groupBy(base_id_expr).count().collect()):
            if not passes or counts[-1] + count > KEYS_PER_PASS:
                passes.append([])
                counts.append(0)
            passes[-1].append(base_id)
            counts[-1] += count
        for base_ids, count in zip(passes, counts, strict=True):
            partitions = {
                base_id + shelf for base_id in base_ids for shelf in range(_SHELVES)
            }
            yield partitions, changes.filter(
                base_id_expr.between(base_ids[0], base_ids[-1])
            ), count

    def _grow(self) -> None:
        stored_bytes = sum(self._state.load()["bytes"].values())
        if self._buckets_for(stored_bytes) >= 4 * self.buckets():
            self._deal_out(self.read(), stored_bytes)

    def _deal_out(self, df: DataFrame, size: int, **metadata: Any) -> None:
        # Without statistics, as for a streaming micro-batch, Spark reports an extremely large size estimate.
        num_buckets = self._buckets_for(size if size < 2**55 else 0)
        partitioned_df = df.withColumn(
            PARTITION_COLUMN, self._first_shelf(num_buckets) + self._partition
        )
        self._replace(
            [_rebalance_by_partition(partitioned_df)],
            None,
            buckets=num_buckets,
            **metadata,
        )

    def _buckets_for(self, size: int) -> int:
        target_bytes = int(
            self.spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
        )
        return min(max(math.ceil(size / target_bytes), 1), MAX_BUCKETS)

    def _first_shelf(self, num_buckets: int) -> Column:
        return (F.pmod(F.xxhash64(*self._keys), F.lit(num_buckets)) * _SHELVES).cast(
            "int"
        )


def _rebalance_by_partition(df: DataFrame) -> DataFrame:
    return df.hint("rebalance", PARTITION_COLUMN)


def _null_safe_filter_join(
    existing_df: DataFrame,
    changes: DataFrame,
    change_count: int,
    keys: Sequence[str],
    how: str,
) -> DataFrame:
    """Run a null-safe semi or anti join against `changes`, broadcasting its keys if `change_count` is small enough."""
    if change_count <= KEYS_PER_PASS:
        change_keys = changes.select(
            *(F.col(key).alias(f"{_KEY}_{key}") for key in keys)
        )
        return existing_df.join(
            F.broadcast(change_keys),
            [F.col(key).eqNullSafe(F.col(f"{_KEY}_{key}")) for key in keys],
            how,
        )
    composite_key = F.struct(
        *(F.col(key).cast(existing_df.schema[key].dataType).alias(key) for key in keys)
    ).alias(_KEY)
    return skew_join(
        existing_df.select("*", composite_key),
        changes.select(composite_key),
        [_KEY],
        how,
    ).drop(_KEY)


def _partition_filter_sql(partitions: Collection[int]) -> str:
    return (
        f"{PARTITION_COLUMN} IN ({', '.join(map(str, partitions))})"
        if partitions
        else "false"
    )
