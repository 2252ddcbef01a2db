"""Graph algorithms that each task runs on its own block of edges, to reduce the work of the distributed iterations.

Edges are range-partitioned by destination. Tables in the same workflow have similar names, so most cycles and chains
fall within one block. This locality affects only the number of iterations, not correctness.
"""

import sys
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarnhouse.operators.skew import skew_join

BLOCK_EDGES = 250_000

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

AdjacencyList = Mapping[Hashable, list]


def local_cycles(edges: DataFrame) -> DataFrame:
    """Find cycles per block, returning `src`, `dst` and `is_settled`. `edges` must be distinct and materialized.

    If `is_settled` is true, `src` is on a cycle and `dst` identifies its complete strongly connected component. The
    other rows are edges that may be on cross-block cycles: those on a path between two boundary vertices, which also
    have edges in other blocks.
    """
    degrees = (
        edges.selectExpr("explode(array(src, dst)) AS vertex").groupBy("vertex").count()
    )
    with_degrees = edges
    for end in ("src", "dst"):
        with_degrees = skew_join(
            with_degrees,
            degrees.toDF(end, f"{end}_degree"),
            [end],
            spread_by=["src", "dst"],
        )
    schema = edges.selectExpr("src", "dst", "true AS is_settled").schema
    return _map_blocks(
        with_degrees.select("src", "dst", "src_degree", "dst_degree"),
        _find_block_cycles,
        schema,
    )


def local_depths(edges: DataFrame) -> DataFrame:
    """Return one row per block and `vertex` with `depth`, the maximum total `length` of a local path ending there.

    `start` is the vertex where that path's first edge enters the block, and `length` is the path length from there.
    """
    schema = edges.selectExpr(
        "src AS vertex", "length AS depth", "length", "src AS start"
    ).schema
    return _map_blocks(
        edges.select("src", "dst", "length"), _compute_block_depths, schema
    )


def depths_per_group(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `keys`, `vertex` and `depth` for independent graphs identified by `keys`. Each must fit in one block."""
    schema = edges.selectExpr(*keys, "src AS vertex", "length AS depth").schema
    result_type = pa.struct(to_arrow_schema(schema))

    def compute_group_depths(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(rows, lambda row: row[3:]):
            yield from (
                key + result[:2]
                for result in _compute_block_depths(
                    [row[:3] for row in group], is_whole=True
                )
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(compute_group_depths(_iter_rows(batches)), BLOCK_EDGES):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, result_type))

    partitioned = (
        edges.select("src", "dst", "length", *keys)
        .repartition(*keys)
        .sortWithinPartitions(*keys)
    )
    return partitioned.mapInArrow(process_partition, schema)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )


def _map_blocks(
    edges: DataFrame,
    func: Callable[[Sequence[tuple]], Iterable[tuple]],
    schema: StructType,
) -> DataFrame:
    result_type = pa.struct(to_arrow_schema(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in batched(_iter_rows(batches), BLOCK_EDGES):
            yield pa.RecordBatch.from_struct_array(
                pa.array(list(func(block)), result_type)
            )

    return (
        edges.repartitionByRange("dst")
        .sortWithinPartitions("dst")
        .mapInArrow(process_partition, schema)
    )


def _find_block_cycles(block: Sequence[tuple]) -> Iterator[tuple]:
    edges = [edge[:2] for edge in block]
    outgoing = _build_adjacency_list(edges)
    incoming = _build_adjacency_list(edge[::-1] for edge in edges)
    degrees = {
        vertex: degree for edge in block for vertex, degree in (edge[::2], edge[1::2])
    }
    boundary = [
        vertex
        for vertex, degree in degrees.items()
        if degree > len(outgoing[vertex]) + len(incoming[vertex])
    ]
    unresolved = set(_dfs_postorder(boundary, outgoing, set())) & set(
        _dfs_postorder(boundary, incoming, set())
    )
    yield from (
        (src, dst, False)
        for src, dst in edges
        if src in unresolved and dst in unresolved
    )

    # Kosaraju's algorithm: in reverse postorder, each DFS of the transposed graph visits exactly one component.
    assigned: set = set()
    for root in reversed(_dfs_postorder(degrees, outgoing, set())):
        members = _dfs_postorder([root], incoming, assigned)
        if len(members) > 1 and root not in unresolved:
            yield from ((member, root, True) for member in members)


def _compute_block_depths(
    block: Sequence[tuple], is_whole: bool = False
) -> Iterable[tuple]:
    outgoing = _build_adjacency_list((edge[0], edge[1:]) for edge in block)
    in_degree = Counter(edge[1] for edge in block)
    depths = {vertex: 0 for edge in block for vertex in edge[:2]}
    starts = {vertex: vertex for vertex in depths}
    queue = [vertex for vertex in depths if not in_degree[vertex]]
    roots = set(queue)
    for vertex in queue:
        for successor, length in outgoing[vertex]:
            if depths[vertex] + length >= depths[successor]:
                depths[successor] = depths[vertex] + length
                starts[successor] = successor if vertex in roots else starts[vertex]
            in_degree[successor] -= 1
            if not in_degree[successor]:
                queue.append(successor)
    if is_whole and len(queue) < len(depths):
        raise ValueError("the graph has a cycle")
    return [
        (vertex, depth, depth - depths[starts[vertex]], starts[vertex])
        for vertex, depth in depths.items()
    ]


def _build_adjacency_list(edges: Iterable[tuple]) -> AdjacencyList:
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
    return adjacency


def _dfs_postorder(sources: Iterable, neighbours: AdjacencyList, visited: set) -> list:
    """Return the unvisited vertices reachable from `sources` in DFS postorder, adding them to `visited`."""
    postorder, stack = [], [(None, iter(sources))]
    while stack:
        next_vertex = next(
            (vertex for vertex in stack[-1][1] if vertex not in visited), None
        )
        if next_vertex is None:
            postorder.append(stack.pop()[0])
        else:
            visited.add(next_vertex)
            stack.append((next_vertex, iter(neighbours[next_vertex])))
    return postorder[:-1]
