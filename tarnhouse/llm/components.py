"""Find connected components of rows that share a bucket and match a predicate, without materializing all pairs."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm.buckets import (
    STRIPE_ROWS,
    CellBatch,
    Pairs,
    find_skewed_buckets,
    map_cells,
    assign_stripe,
    assign_tiles,
)
from tarnhouse.operators.graph import connected_components
from tarnhouse.operators.skew import skew_join
from tarnhouse.storage.scratch import materialize, materialize_and_measure

# Each task contracts up to about this many edges into stars before the distributed search, like a partial aggregation.
_LINKS_PER_TASK = 2**20
_PAIRS_PER_BATCH = 2**12
EDGE_SCHEMA = "src bigint, dst bigint"


@dataclass(frozen=True)
class EdgePredicate:
    """Two rows in a cell share an edge if they pass `screen` and then the costlier `confirm`. Both are vectorized."""

    screen: Callable[[CellBatch, np.ndarray, np.ndarray], np.ndarray]
    confirm: Callable[[CellBatch, np.ndarray, np.ndarray], np.ndarray] = (
        lambda cells, left, right: np.ones(len(left), bool)
    )

    def spanning_links(
        self, cells: CellBatch, pairs: Pairs, label_col: str
    ) -> Iterator[pa.RecordBatch]:
        """Yield a spanning forest of the matching pairs. Each row is assumed to be connected to its label already."""
        vertices, labels = np.unique(cells[label_col], return_inverse=True)
        for left, right in self._screened(cells, pairs, labels):
            is_match = self.confirm(cells, left, right)
            src, dst = (
                column.to_numpy()
                for column in to_star_edges(
                    labels[left[is_match]], labels[right[is_match]]
                ).columns
            )
            roots = np.arange(len(vertices))
            roots[src] = dst
            labels[:] = roots[labels]
            if len(src):
                yield pa.record_batch({"src": vertices[src], "dst": vertices[dst]})

    def _screened(self, cells: CellBatch, pairs: Pairs, labels: np.ndarray) -> Pairs:
        """Yield batches of pairs that pass `screen` and whose `labels` still differ.

        The flush interval doubles each time: early batches connect near-duplicates before many of their pairs are
        generated, and later batches accumulate the sparse candidate pairs of rows that match nothing.
        """
        buffer, num_buffered = [], 0
        for step, (left, right) in enumerate(pairs, 1):
            labels_differ = labels[left] != labels[right]
            left = left[labels_differ]
            right = right[labels_differ]
            if len(candidates := np.flatnonzero(self.screen(cells, left, right))):
                buffer.append((left[candidates], right[candidates]))
                num_buffered += len(candidates)
            if buffer and (step.bit_count() == 1 or num_buffered >= _PAIRS_PER_BATCH):
                yield np.concatenate(buffer, axis=1)
                buffer, num_buffered = [], 0
        if buffer:
            yield np.concatenate(buffer, axis=1)


def cluster_bucket_members(
    members: DataFrame, predicate: EdgePredicate, stripe_rows: int = STRIPE_ROWS
) -> DataFrame:
    """Map each non-root `vertex` to its `component`, identified by the component's smallest vertex (the root).

    `members` must have `bucket`, `vertex` and the columns `predicate` reads. Skewed buckets are first clustered within
    stripes. Each row is hashed to two stripes, so a large cluster of near-duplicates merges at linear cost. Only rows
    outside the bucket's largest component are then compared with all of its rows, which keeps the result exact.
    """
    skewed_buckets = find_skewed_buckets(members, stripe_rows, stripes=F.lit(True))
    stripe_ids = F.array(
        *(assign_stripe(F.coalesce("stripes", F.lit(1)), seed) for seed in (0, 1))
    )
    striped = skew_join(members, skewed_buckets, ["bucket"], "left", ["vertex"]).select(
        *members.columns, F.explode(F.array_distinct(stripe_ids)).alias("tile")
    )
    intra_stripe_edges = map_cells(
        striped,
        lambda cells: predicate.spanning_links(cells, cells.pairs(), "vertex"),
        EDGE_SCHEMA,
    )
    components = find_connected_components(intra_stripe_edges)
    if skewed_buckets.isEmpty():
        return components

    skewed_members = skew_join(
        members, skewed_buckets, ["bucket"], "left_semi", ["vertex"]
    ).join(components, "vertex", "left")
    labelled = materialize(
        skewed_members.withColumn("component", F.coalesce("component", "vertex"))
    )
    component_sizes = labelled.groupBy("bucket", "component").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"),
        F.count("*").alias("components"),
    )
    unresolved_buckets = materialize(
        bucket_stats.filter("components > 1").drop("components")
    )
    if unresolved_buckets.isEmpty():
        return components

    unresolved_members = skew_join(
        labelled, unresolved_buckets, ["bucket"], spread_by=["vertex"]
    )
    cross_stripe_edges = map_cells(
        assign_tiles(
            unresolved_members.filter("component != largest"),
            unresolved_members,
            stripe_rows,
        ),
        lambda cells: predicate.spanning_links(cells, cells.probe_pairs(), "component"),
        EDGE_SCHEMA,
    )
    return find_connected_components(cross_stripe_edges.union(components))


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `vertex` in `edges` to its `component`, identified by its smallest vertex (the root)."""

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while buffer := _take_batches(batches, 2 * _LINKS_PER_TASK):
            yield to_star_edges(
                *(column.to_numpy() for column in pa.concat_batches(buffer).columns)
            )

    materialized_edges, num_edges = materialize_and_measure(edges, F.count("*"))
    num_partitions = max(math.ceil(num_edges / _LINKS_PER_TASK), 1)
    return connected_components(
        materialized_edges.coalesce(num_partitions).mapInArrow(
            contract_edges, EDGE_SCHEMA
        )
    )


def _take_batches(
    batches: Iterator[pa.RecordBatch], num_rows: int
) -> list[pa.RecordBatch]:
    """Take batches until they total at least `num_rows` rows or the iterator is exhausted."""
    buffer = []
    while num_rows > 0 and (batch := next(batches, None)) is not None:
        buffer.append(batch)
        num_rows -= len(batch)
    return buffer


def to_star_edges(sources: np.ndarray, targets: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root vertex to the smallest vertex in its connected component."""
    vertices, endpoints = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(vertices))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        endpoints = roots[endpoints]
    is_leaf = roots != np.arange(len(vertices))
    return pa.record_batch({"src": vertices[is_leaf], "dst": vertices[roots[is_leaf]]})
