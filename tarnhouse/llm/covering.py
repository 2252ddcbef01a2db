"""Cluster fingerprints within a large Hamming radius using covering LSH (Pagh, "LSH without False Negatives", 2016).

The radius is split across blocks so that, by the pigeonhole principle, a matching pair is within the radius of at
least one block. A block of radius r is searched with 2 ** (r + 1) - 1 masks, the non-zero codewords of a linear code.
Any r differing bits give r equations in r + 1 unknowns, so some mask excludes them all and the pair collides under it.

There are too many masks to shuffle one row per mask, so each task receives the fingerprints once and sorts them under
many masks. When only rows of similar size can match, a task receives a single size band, and fewer rows need fewer
masks.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import cache, partial
from itertools import accumulate, batched, groupby, pairwise, zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm.buckets import Pairs
from tarnhouse.llm.columns import bit_field
from tarnhouse.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    to_star_edges,
)
from tarnhouse.llm.text import concat_ranges
from tarnhouse.operators.conform import union_by_name
from tarnhouse.storage.scratch import discard_materialized, materialize

# Target fingerprints per task (about 100 MB). Affects only partitioning, never which rows match.
ROWS_PER_TASK = 3_000_000
# Number of fingerprint replicas on disk at a time.
_REPLICAS_PER_PASS = 6
# A band's keys are split across tasks, with one task per this many rows.
_ROWS_PER_REPLICA = 800_000
_MIN_BAND_ROWS = 50_000
_MAX_BANDS = 64
# Maps a band's maximum row count to the fastest block count.
_BLOCKS_BY_ROWS = {2_000_000: 6, 5_000_000: 5, math.inf: 4}
# Target rows per sort partition within a task: small enough for the CPU cache and to pack index and key into 32 bits.
_PART_ROWS = 100_000
_KEYS_PER_BATCH = 2**19
_ROWS_AT_ONCE = 2**14
_PAIRS_PER_BATCH = 2**15
_DISTANCES_AT_ONCE = 2**19
# Runs of equal keys are padded to one of these sizes so that many runs can be compared as one array.
_RUN_SIZES = np.unique([2, 4, *(int(1.2**power) | 1 for power in range(6, 120))])
# Runs longer than this are sampled to detect large clusters of near-duplicates.
_LARGE_RUN_ROWS = 64
_PROBES = 6
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Key(NamedTuple):
    """An LSH `mask` for pairs within `radius` on one block: `width` bits of each word, starting at bit `shift`."""

    shift: int
    width: int
    radius: int
    mask: int


class _KeyGroup(NamedTuple):
    """Keys whose masks all include the `shared` (word index, bit position) bits, so rows can be partitioned on them."""

    keys: list[Key]
    shared: list[tuple[int, int]]


class _SizeBand(NamedTuple):
    """An inclusive size range from `least` to `most`, and the number of `rows` in it."""

    least: int
    most: int
    rows: int


def build_covering_keys(words: int, blocks: int, max_bits: int) -> list[Key]:
    """Build keys such that any two fingerprints of `words` 64-bit words within `max_bits` collide on at least one."""
    return [
        Key(shift, width, dimension - 1, mask)
        for shift, width, dimension in _compute_block_layout(blocks, max_bits)
        for mask in _generate_codewords(words * width, dimension)
    ]


def cluster_by_hamming_distance(
    fingerprints_df: DataFrame,
    words: Sequence[str],
    blocks: int | None,
    max_bits: int,
    rows_per_task: int = ROWS_PER_TASK,
    size: str | None = None,
    min_ratio: float = 0.0,
) -> DataFrame:
    """Return each `vertex` within `max_bits` of another, with its connected component's minimum vertex as `bucket`.

    A pair may be skipped if one row's `size` is less than `min_ratio` times the other's. If `blocks` is None, it is
    chosen from the row count. `fingerprints_df` is read several times, so it should be materialized.
    """
    size_col = F.col(size) if size else F.lit(0)
    histogram = sorted(
        fingerprints_df.select(size_col.alias("size")).groupBy("size").count().collect()
    )
    searches = []
    for band in _build_size_bands(histogram or [(0, 0)], min_ratio, rows_per_task):
        auto_blocks = next(
            count
            for max_rows, count in _BLOCKS_BY_ROWS.items()
            if band.rows <= max_rows
        )
        shared_bits = math.ceil(math.log2(max(band.rows / rows_per_task, 1)))
        replicas = min(band.rows // _ROWS_PER_REPLICA + 1, _REPLICAS_PER_PASS)
        groups = _group_keys(
            build_covering_keys(len(words), blocks or auto_blocks, max_bits),
            shared_bits,
            replicas,
        )
        searches.append(
            batched(
                [(band, blocks or auto_blocks, group) for group in groups],
                _REPLICAS_PER_PASS,
            )
        )
    edge_dfs = [
        materialize(
            _links(fingerprints_df, words, max_bits, size_col, sum(pass_searches, ()))
        )
        for pass_searches in zip_longest(*searches, fillvalue=())
    ]
    components_df = find_connected_components(union_by_name(edge_dfs))
    discard_materialized(*edge_dfs)
    roots_df = components_df.select(
        F.col("component").alias("vertex"), "component"
    ).distinct()
    return components_df.unionByName(roots_df).withColumnRenamed("component", "bucket")


def _compute_block_layout(blocks: int, max_bits: int) -> list[tuple[int, int, int]]:
    """Return each block's bit offset and width within a word, and its share of `max_bits` + 1."""
    widths = [(64 + block) // blocks for block in range(blocks)]
    return [
        (sum(widths[:block]), widths[block], (max_bits + 1 + block) // blocks)
        for block in range(blocks)
    ]


def _build_size_bands(
    histogram: Sequence[tuple[int, int]], min_ratio: float, rows_per_task: int
) -> list[_SizeBand]:
    """Split a sorted size histogram into overlapping bands, ordered by descending row count.

    Any two sizes within `min_ratio` share at least one band.
    """
    sizes = [size for size, _ in histogram]
    offsets = [0, *accumulate(count for _, count in histogram)]
    ends = [
        bisect_right(sizes, (size + 0.001) / min_ratio if min_ratio > 0 else math.inf)
        for size in sizes
    ]
    ends = [max(end, i + 1) for i, end in enumerate(ends)]
    min_rows = max(min(_MIN_BAND_ROWS, rows_per_task // 2), offsets[-1] // _MAX_BANDS)
    bands = []
    first = 0
    for last, end in enumerate(ends):
        if end == len(sizes):
            bands.append(
                _SizeBand(sizes[first], sizes[-1], offsets[-1] - offsets[first])
            )
            break
        # The overlap is searched again in the next band, so keep it relatively small unless the task is at capacity.
        core_rows = offsets[last + 1] - offsets[first]
        overlap_rows = offsets[end] - offsets[last + 1]
        is_full = (
            core_rows + overlap_rows
            <= rows_per_task
            < offsets[ends[last + 1]] - offsets[first]
        )
        if core_rows >= max(
            min_rows, overlap_rows / 2 if is_full else 2 * overlap_rows
        ):
            bands.append(
                _SizeBand(sizes[first], sizes[end - 1], core_rows + overlap_rows)
            )
            first = last + 1
    return sorted(bands, key=lambda band: -band.rows)


def _links(
    df: DataFrame,
    words: Sequence[str],
    max_bits: int,
    size: Column,
    searches: Sequence[tuple[_SizeBand, int, _KeyGroup]],
) -> DataFrame:
    """Run each (size band, block count, key group) search and return the resulting edges."""
    work, task_ids = [], []
    for band, blocks, group in searches:
        partition = sum(
            F.shiftleft(bit_field(words[word], pos, 1), i)
            for i, (word, pos) in enumerate(group.shared)
        )
        task_ids.append(
            F.when(size.between(band.least, band.most), F.lit(len(work)) + partition)
        )
        work += [(blocks, group.keys)] * 2 ** len(group.shared)
    replicated_df = df.select(
        "vertex", *words, F.explode(F.array(*task_ids).cast("array<int>")).alias("task")
    )
    partitioned_df = replicated_df.filter("task IS NOT NULL").repartitionById(
        len(work), "task"
    )
    return partitioned_df.mapInArrow(
        partial(_find_edges, work, words, max_bits), EDGE_SCHEMA
    )


@cache
def _generate_codewords(length: int, dimension: int) -> list[int]:
    """Encode all non-zero messages with a linear code whose columns are chosen to give few low-weight codewords."""
    messages = np.arange(2**dimension)
    parities = (np.bitwise_count(messages[:, None] & messages[1:]) & 1).astype(np.int64)
    collision_probs = 0.5**parities
    rng = np.random.default_rng(0)
    codes = []
    for _ in range(4):
        columns = rng.choice(messages, length)
        for pos in [*range(length)] * 3:
            other_weights = parities[columns].sum(axis=0) - parities[columns[pos]]
            columns[pos] = np.einsum(
                "ij,j->i", collision_probs, 0.5**other_weights
            ).argmin()
        codes.append(parities[columns])
    best_code = min(codes, key=lambda code: (0.5 ** code.sum(axis=0)).sum())
    return (best_code << np.arange(length)[:, None]).sum(axis=0).tolist()


def _group_keys(keys: list[Key], shared_bits: int, replicas: int) -> list[_KeyGroup]:
    """Split keys into groups that have `shared_bits` mask bits in common, or all the bits of a key that has fewer.

    If `shared_bits` is zero, return at most `replicas` groups.
    """
    if not shared_bits:
        return [
            _KeyGroup(list(batch), [])
            for batch in batched(keys, math.ceil(len(keys) / replicas))
        ]
    groups = []
    while keys:
        seed_key, shared = keys[0], []
        members = [key for key in keys if key.shift == seed_key.shift]
        candidate_bits = [bit for bit in range(64) if seed_key.mask >> bit & 1]
        while candidate_bits and len(shared) < shared_bits:
            best_bit = max(
                candidate_bits,
                key=lambda bit: sum(key.mask >> bit & 1 for key in members),
            )
            candidate_bits.remove(best_bit)
            members = [key for key in members if key.mask >> best_bit & 1]
            shared.append(
                (best_bit // seed_key.width, seed_key.shift + best_bit % seed_key.width)
            )
        groups.append(_KeyGroup(members, shared))
        keys = [key for key in keys if key not in members]
    return groups


def _find_edges(
    work: Sequence[tuple[int, list[Key]]],
    words: Sequence[str],
    max_bits: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield edges that connect the matching pairs covered by this task's keys."""
    if not (buffered := list(batches)):
        return
    blocks, keys = work[buffered[0]["task"][0].as_py()]
    vertices, *columns = (
        np.concatenate([batch[name].to_numpy() for batch in buffered])
        for name in ("vertex", *words)
    )
    buffered.clear()
    labels = _label_components(
        [column.view(np.uint64) for column in columns], keys, blocks, max_bits
    )
    is_non_root = labels != np.arange(len(labels))
    yield pa.record_batch(
        {"src": vertices[is_non_root], "dst": vertices[labels[is_non_root]]}
    )


def _label_components(
    words: list[np.ndarray], keys: list[Key], blocks: int, max_bits: int
) -> np.ndarray:
    """Label each row with the lowest row index in its connected component."""
    components = _ComponentLabels(words, max_bits)
    for (shift, width, _), block_keys in groupby(keys, lambda key: key[:3]):
        block, (sketch, radius) = _extract_block(words, shift, width), _build_sketch(
            words, shift, blocks, max_bits
        )
        for rows, masks in _partition_block(block, list(block_keys)):
            _search_partition(
                components, rows, block.take(rows), masks, sketch.take(rows), radius
            )
    components.relabel()
    return components.labels


class _ComponentLabels:
    """Tracks connected components. `labels` holds each row's lowest connected row index as of the last `relabel`."""

    def __init__(self, words: list[np.ndarray], max_bits: int):
        self.labels = np.arange(len(words[0]))
        self._words, self._max_bits = words, max_bits
        self._merged = np.empty(0, np.int64)
        self._links: list[np.ndarray] = []
        self._waiting = 0

    def compare(self, left: np.ndarray, right: np.ndarray) -> int:
        """Add an edge for each pair of rows within `max_bits` whose labels differ, and return the number added."""
        labels_differ = self.labels[left] != self.labels[right]
        left, right = left[labels_differ], right[labels_differ]
        distances = sum(
            np.bitwise_count(word[left] ^ word[right]).astype(np.int16)
            for word in self._words
        )
        matches = np.flatnonzero(distances <= self._max_bits)
        if len(matches):
            self._links.append(self.labels[np.array([left[matches], right[matches]])])
            self._waiting += len(matches)
            # Relabelling scans all rows merged so far, so defer it until enough edges are pending to amortize the cost.
            if self._waiting >= max(len(self._merged), _ROWS_AT_ONCE):
                self.relabel()
        return len(matches)

    def relabel(self) -> None:
        """Apply all pending edges to the labels."""
        if self._links:
            merged, roots = (
                column.to_numpy()
                for column in to_star_edges(
                    *np.concatenate(self._links, axis=1)
                ).columns
            )
            self.labels[merged] = roots
            self.labels[self._merged] = self.labels[self.labels[self._merged]]
            self._merged, self._links, self._waiting = (
                np.concatenate([self._merged, merged]),
                [],
                0,
            )


def _extract_block(words: list[np.ndarray], shift: int, width: int) -> np.ndarray:
    return sum(
        (word >> shift & 2**width - 1) << i * width for i, word in enumerate(words)
    )


def _build_sketch(
    words: list[np.ndarray], shift: int, blocks: int, max_bits: int
) -> tuple[np.ndarray, int]:
    """XOR-fold the block at `shift` and the next block into one word, and return it with the candidate filter radius.

    With the blocks arranged in a ring, every matching pair has a block that is within its share of the radius both
    alone and combined with the next (Qin and Xiao, "Pigeonring", 2018). XOR-folding never increases a distance.
    """
    layout = _compute_block_layout(blocks, max_bits)
    block, next_block = next(
        pair for pair in pairwise([*layout, layout[0]]) if pair[0][0] == shift
    )
    sketch = (
        _extract_block(words, *block[:2])
        ^ _extract_block(words, *next_block[:2]) << 64 - len(words) * next_block[1]
    )
    return sketch, block[2] + next_block[2] - 1


def _partition_block(
    block: np.ndarray, keys: list[Key]
) -> Iterator[tuple[np.ndarray, list[int]]]:
    """Yield (row indices, masks) partitions. Rows that collide on a key share a partition that has its mask."""
    shift, width = keys[0].shift, keys[0].width
    block_bytes = [(block >> offset).astype(np.uint8) for offset in range(0, 64, 8)]
    for group in _group_keys(
        keys, min(math.ceil(math.log2(max(len(block) / _PART_ROWS, 1))), 8), 1
    ):
        partition_ids = np.zeros(len(block), np.uint8)
        for word, pos in group.shared:
            byte, bit = divmod(word * width + pos - shift, 8)
            partition_ids += partition_ids + (block_bytes[byte] >> bit & 1)
        order = np.argsort(partition_ids, kind="stable")
        splits = np.searchsorted(
            partition_ids,
            np.arange(1, 2 ** len(group.shared), dtype=np.uint8),
            sorter=order,
        )
        for rows in np.split(order, splits):
            if len(rows) > 1:
                yield rows, [key.mask for key in group.keys]


def _search_partition(
    components: _ComponentLabels,
    rows: np.ndarray,
    block: np.ndarray,
    masks: list[int],
    sketch: np.ndarray,
    radius: int,
) -> None:
    """Connect the matching pairs in `rows` that collide under any mask. `block` and `sketch` align with `rows`."""
    for mask_batch in batched(masks, max(_KEYS_PER_BATCH // len(rows), 1)):
        order, starts, sizes = _find_hash_runs(block, mask_batch)
        large_runs = np.flatnonzero(sizes > _LARGE_RUN_ROWS)
        # Sampling only selects the faster of two search strategies for a run. Neither strategy misses an edge.
        samples = order[
            starts[large_runs]
            + sizes[large_runs] * np.arange(_PROBES)[:, None] // _PROBES
        ]
        bits = sketch[samples]
        labels = components.labels[rows[samples]]
        is_similar = (np.bitwise_count(bits[1:] ^ bits[:-1]) <= radius) | (
            labels[1:] == labels[:-1]
        )
        if len(dense_runs := large_runs[is_similar.any(axis=0)]):
            indices = order[concat_ranges(starts[dense_runs], sizes[dense_runs])]
            members = rows[indices]
            if components.compare(members[:-1], members[1:]) >= _LARGE_RUN_ROWS:
                components.relabel()
            for left, right in _find_pairs_in_large_runs(
                components.labels[members], sizes[dense_runs], sketch[indices], radius
            ):
                components.compare(members[left], members[right])
            starts = np.delete(starts, dense_runs)
            sizes = np.delete(sizes, dense_runs)
        for left, right in _coalesce_batches(
            _find_pairs_in_runs(order, starts, sizes, sketch, radius)
        ):
            components.compare(rows[left], rows[right])


def _find_hash_runs(
    block: np.ndarray, masks: Sequence[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices sorted by key hash for each mask, and the start and size of each run of equal hashes."""
    # Sorting values with the key hash packed above the row index is several times faster than an argsort by key.
    hashes = block & np.array(masks, np.uint64)[:, None]
    hashes *= _HASH_MULTIPLIER
    if len(block) <= 2 * _PART_ROWS:
        hashes >>= 32
        hashes = hashes.astype(np.uint32)
    index_mask = hashes.dtype.type(2 ** (len(block) - 1).bit_length() - 1)
    hashes &= ~index_mask
    hashes |= np.arange(len(block), dtype=hashes.dtype)
    hashes.sort()
    packed = hashes.ravel()
    same_as_prev = np.zeros(len(packed) + 1, bool)
    np.less_equal(packed[1:] ^ packed[:-1], index_mask, out=same_as_prev[1:-1])
    same_as_prev[:: len(block)] = False
    bounds = np.flatnonzero(same_as_prev[1:] != same_as_prev[:-1])
    packed &= index_mask
    return packed, bounds[::2], bounds[1::2] - bounds[::2] + 1


def _find_pairs_in_runs(
    order: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    sketch: np.ndarray,
    radius: int,
) -> Pairs:
    """Yield row pairs with sketches within `radius`, including all such pairs in the given runs of `order`.

    Each run is padded with the rows after it and treated as a ring. Rotating it by every offset up to half its length
    generates all of its pairs.
    """
    size_ids = (
        np.searchsorted(_RUN_SIZES, np.arange(sizes.max(initial=0) + 1))
        .astype(np.uint8)
        .take(sizes)
    )
    starts = starts[np.argsort(size_ids, kind="stable")]
    bounds = [0, *np.cumsum(np.bincount(size_ids)).tolist()]
    for size, (start, end) in zip(_RUN_SIZES.tolist(), pairwise(bounds), strict=False):
        batch_size = max(_ROWS_AT_ONCE // size, 1)
        for offset in range(start, end, batch_size):
            batch_starts = starts[offset : min(offset + batch_size, end)]
            rows = (
                order.take(batch_starts + np.arange(size)[:, None], mode="wrap")
                .ravel()
                .astype(np.intp)
            )
            for left, right in _find_pairs_in_rings(
                sketch.take(rows, mode="wrap"), len(batch_starts), radius
            ):
                yield rows[left], rows.take(right, mode="wrap")


def _find_pairs_in_rings(sketch: np.ndarray, num_rings: int, radius: int) -> Pairs:
    """Yield the indices of pairs within `radius` in `num_rings` interleaved rings. The second index may wrap around."""
    stride = num_rings * sketch.itemsize
    num_shifts = len(sketch) // num_rings // 2
    unrolled = np.concatenate([sketch, sketch[: num_shifts * num_rings]])
    rotations = np.ndarray(
        (num_shifts, len(sketch)),
        sketch.dtype,
        unrolled,
        stride,
        (stride, sketch.itemsize),
    )
    batch_size, chunk_size = (
        max(limit // len(sketch), 1) for limit in (_DISTANCES_AT_ONCE, _PAIRS_PER_BATCH)
    )
    for start in range(0, num_shifts, batch_size):
        batch = rotations[start : start + batch_size]
        distances = np.empty(batch.shape, np.uint8)
        for i in range(0, len(batch), chunk_size):
            np.bitwise_count(
                batch[i : i + chunk_size] ^ sketch, out=distances[i : i + chunk_size]
            )
        [matches] = (distances.min(axis=0) <= radius).nonzero()
        if len(matches):
            shifts, left = np.divmod(
                np.flatnonzero(distances.take(matches, axis=1) <= radius), len(matches)
            )
            yield matches[left], matches[left] + (start + shifts + 1) * num_rings


def _coalesce_batches(pairs: Pairs) -> Pairs:
    """Merge small batches of pairs into fewer, larger ones."""
    buffered, count = [], 0
    for left, right in pairs:
        buffered.append((left, right))
        count += len(left)
        if count >= _PAIRS_PER_BATCH:
            yield np.concatenate(buffered, axis=1)
            buffered, count = [], 0
    if buffered:
        yield np.concatenate(buffered, axis=1)


def _find_pairs_in_large_runs(
    labels: np.ndarray, sizes: np.ndarray, sketch: np.ndarray, radius: int
) -> Pairs:
    """Yield the indices of all pairs within `radius` with different `labels`, in consecutive runs of the given `sizes`.

    A large cluster of near-duplicates already shares one label, so its internal pairs are never generated.
    """
    group_ids = np.repeat(np.arange(len(sizes)), sizes) * (labels.max() + 1) + labels
    order = np.argsort(group_ids)
    bits, group_ids = sketch[order], group_ids[order]
    group_ends = np.searchsorted(group_ids, group_ids, "right")
    counts = np.repeat(np.cumsum(sizes), sizes) - group_ends
    batch_starts = np.flatnonzero(
        np.diff(np.cumsum(counts) // _PAIRS_PER_BATCH, prepend=-1)
    )
    for start, end in pairwise([*batch_starts, len(group_ids)]):
        left = np.repeat(np.arange(start, end), counts[start:end])
        right = concat_ranges(group_ends[start:end], counts[start:end])
        matches = np.flatnonzero(
            np.bitwise_count(bits.take(left) ^ bits.take(right)) <= radius
        )
        yield order[left[matches]], order[right[matches]]
