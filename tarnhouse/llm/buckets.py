"""Join rows that share a `bucket`, regardless of its size, without materializing a row per pair.

Rows are shuffled into cells and compared locally. A normal bucket is one cell. A skewed bucket is split into stripes by
the hash of `vertex`, a numeric row id, and each stripe or pair of stripes is a cell, identified by `tile`.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.operators.skew import skew_join
from tarnhouse.storage.scratch import materialize

STRIPE_ROWS = 1024
_SAMPLES_PER_STRIPE = 16

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


class CellBatch:
    """A batch of complete cells, where cell i is `rows[bounds[i] : bounds[i + 1]]`."""

    def __init__(self, rows: pa.RecordBatch, bounds: np.ndarray):
        self.rows, self.bounds = rows, bounds
        self._columns: dict[str, np.ndarray] = {}

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._columns:
            self._columns[name] = self.rows[name].to_numpy(zero_copy_only=False)
        return self._columns[name]

    def pairs(self) -> Pairs:
        """Yield the indices of all row pairs within each cell, in batches no larger than the row count."""
        ends = np.repeat(self.bounds[1:], np.diff(self.bounds))
        row_indices = np.arange(len(ends))
        return _iter_range_pairs(row_indices, row_indices + 1, ends)

    def probe_pairs(self) -> Pairs:
        """Like `pairs`, but for cells from `assign_tiles`: pair each probe with every member of its cell."""
        probes = np.flatnonzero(self["is_probe"])
        members = np.flatnonzero(~self["is_probe"])
        cell_ids = np.searchsorted(self.bounds, probes, "right") - 1
        member_bounds = np.searchsorted(members, self.bounds)
        return (
            (left, members[right])
            for left, right in _iter_range_pairs(
                probes, member_bounds[cell_ids], member_bounds[cell_ids + 1]
            )
        )


def find_skewed_buckets(
    df: DataFrame, stripe_rows: int, **conditions: Column
) -> DataFrame:
    """Return each `bucket` that needs multiple stripes, with a stripe count for the rows matching each named condition.

    Sizes are estimated from a sample of the vertices. They affect only partitioning, never which rows are compared.
    """
    step = max(stripe_rows // _SAMPLES_PER_STRIPE, 1)
    sampled = df.filter(F.pmod(F.xxhash64("vertex"), F.lit(step)) == 0)
    stripe_counts = [
        F.ceil(F.count_if(cond) * step / stripe_rows).alias(name)
        for name, cond in conditions.items()
    ]
    return materialize(
        sampled.groupBy("bucket")
        .agg(*stripe_counts)
        .filter(F.greatest(F.lit(1), *conditions) > 1)
    )


def assign_stripe(num_stripes: Column, seed: int = 0) -> Column:
    """Hash a row to a stripe. The assignment varies by bucket and seed."""
    return F.pmod(F.xxhash64("vertex", "bucket", F.lit(seed)), num_stripes)


def assign_tiles(
    probes: DataFrame, members: DataFrame, stripe_rows: int = STRIPE_ROWS
) -> DataFrame:
    """Union both sides, adding `is_probe` and `tile` so each probe-member pair in a bucket shares exactly one cell."""
    is_probe = F.col("is_probe")
    combined = probes.withColumn("is_probe", F.lit(True)).unionByName(
        members.withColumn("is_probe", F.lit(False)), allowMissingColumns=True
    )
    skewed_buckets = find_skewed_buckets(
        combined, stripe_rows, probe_stripes=is_probe, member_stripes=~is_probe
    )
    grid_height, grid_width = (
        F.greatest(F.lit(1), name) for name in ("probe_stripes", "member_stripes")
    )
    stripe = assign_stripe(F.when(is_probe, grid_height).otherwise(grid_width))
    probe_tiles = F.sequence(stripe * grid_width, stripe * grid_width + grid_width - 1)
    member_tiles = F.sequence(
        stripe, stripe + (grid_height - 1) * grid_width, grid_width
    )
    return skew_join(combined, skewed_buckets, ["bucket"], "left", ["vertex"]).select(
        *combined.columns,
        F.explode(F.when(is_probe, probe_tiles).otherwise(member_tiles)).alias("tile"),
    )


def map_cells(
    df: DataFrame, func: Callable[[CellBatch], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Repartition by `bucket` and `tile`, then apply `func` to batches of complete cells."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cells in _iter_complete_cells(batches):
            yield from func(cells)

    return (
        df.repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile")
        .mapInArrow(process_partition, schema)
    )


def _iter_complete_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[CellBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        bucket = rows["bucket"].to_numpy()
        tile = rows["tile"].to_numpy()
        starts = np.flatnonzero(
            np.r_[True, (bucket[1:] != bucket[:-1]) | (tile[1:] != tile[:-1])]
        )
        if len(starts) > 1:
            yield CellBatch(rows[: starts[-1]], starts)
        pending = [rows[starts[-1] :]]
    for rows in pending:
        yield CellBatch(rows, np.array([0, len(rows)]))


def _iter_range_pairs(left: np.ndarray, right: np.ndarray, ends: np.ndarray) -> Pairs:
    """Pair each `left[i]` with every index in `range(right[i], ends[i])`, advancing one index per iteration."""
    while (in_range := right < ends).any():
        left = left[in_range]
        right = right[in_range]
        ends = ends[in_range]
        yield left, right
        right = right + 1
