"""Graph algorithms over an edge table with the columns `src` and `dst`.

Each algorithm uses iterative joins that shortcut known paths, so a chain of n vertices takes about log n iterations
instead of n; graphs with many alternative paths take more. Every iteration is checkpointed to shared storage, and
high-degree vertices are salted in every join. Cycle and longest-path searches start from block-local results.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.operators.conform import union_by_name
from tarnhouse.operators.graph_blocks import (
    BLOCK_EDGES,
    local_cycles,
    local_depths,
    depths_per_group,
)
from tarnhouse.operators.skew import skew_join
from tarnhouse.storage.scratch import (
    discard_materialized,
    materialize,
    materialize_and_measure,
)

# A search from given origins advances this many strides before paying to build a jump table with twice the stride.
_STEPS_PER_STRIDE = 6
# Maximum growth factor of the jump table. Above this limit, the search keeps its current stride.
_MAX_GROWTH = 8

# Random vertex orderings evaluated together in cycle detection. More orderings mean fewer but larger iterations.
_ORDERS = 4


def get_vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as `vertex`."""
    return edges.selectExpr("explode(array(src, dst)) AS vertex").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `vertex` with its `component`, identified by its smallest vertex. That vertex has no row of its own.

    Large-star and small-star steps alternate until each component is a star (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014). The number of edges never grows.
    """
    links = materialize(
        edges.filter("src != dst")
        .selectExpr("greatest(src, dst) AS high", "least(src, dst) AS low")
        .distinct()
    )
    while not _is_star_forest(links):
        for step in (_small_star, _large_star):
            links = _checkpoint_iteration(links, step(links).distinct())
    return links.selectExpr("high AS vertex", "low AS component")


def shortest_paths(edges: DataFrame, origins: DataFrame | None = None) -> DataFrame:
    """Return `src`, `dst` and the minimum `hops` for every pair of distinct vertices connected by a path.

    `origins`, with the single column `src`, restricts the search to paths starting at those vertices.
    """
    jumps = materialize(edges.filter("src != dst").select("src", "dst").distinct())
    initial_paths = (
        jumps if origins is None else skew_join(jumps, origins, ["src"], "left_semi")
    )
    distances = materialize(initial_paths.withColumn("hops", F.lit(1)))
    # Invariant: all distances up to `radius` are known, and `jumps` holds walks of `stride` edges.
    radius = stride = 1
    while True:
        frontier = distances.filter(F.col("hops") > radius - stride)
        extended = _extend_paths(frontier, jumps).withColumn(
            "hops", F.col("hops") + stride
        )
        shortest = (
            distances.unionByName(extended)
            .groupBy("src", "dst")
            .agg(F.min("hops").alias("hops"))
        )
        distances, max_hops = _measured_pass(distances, shortest, F.max("hops"))
        radius += stride
        if max_hops != radius:
            return distances
        if origins is None:
            jumps = distances.filter(F.col("hops") == radius).drop("hops")
            stride = radius
        elif radius == _STEPS_PER_STRIDE * stride and _can_double_paths(jumps):
            jumps = _checkpoint_iteration(jumps, _extend_paths(jumps, jumps).distinct())
            stride = 2 * stride


def reachable_vertices(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each `vertex` reachable from `sources`, including the sources themselves.

    Runs one search from a virtual root connected to all sources, which avoids listing each vertex once per source.
    """
    root_sql = "struct(true AS is_root, if(false, vertex, NULL) AS name) AS src"
    root_edges = sources.selectExpr(
        root_sql, "struct(false AS is_root, vertex AS name) AS dst"
    )
    graph_edges = edges.selectExpr(
        *(f"struct(false AS is_root, {end} AS name) AS {end}" for end in ("src", "dst"))
    )
    origin = materialize(root_edges.select("src").distinct())
    return shortest_paths(graph_edges.union(root_edges), origin).selectExpr(
        "dst.name AS vertex"
    )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return `vertex` and `component` (the component's smallest vertex) for at least every vertex on a cycle.

    Each vertex is labelled with its minimum ancestor and descendant under several random orderings. A vertex in both
    label sets is in the same component. Members of a component always share their labels, so edges between vertices
    with different labels are removed and the search repeats on the rest. The transitive closure is never built.
    """
    block_results = materialize(
        local_cycles(
            materialize(edges.filter("src != dst").select("src", "dst").distinct())
        )
    )
    assignments = [
        block_results.filter("is_settled").selectExpr("src AS vertex", "dst AS pivot")
    ]
    remaining_edges, edge_count = _trim_dangling_edges(
        block_results.filter("NOT is_settled").select("src", "dst")
    )
    while edge_count:
        labels = _find_pivots(remaining_edges, seed=len(assignments))
        assignments.append(labels.filter("pivot IS NOT NULL").select("vertex", "pivot"))
        endpoints = remaining_edges.selectExpr(
            "src", "dst", "explode(array(src, dst)) AS vertex"
        )
        unassigned = skew_join(endpoints, labels.filter("pivot IS NULL"), ["vertex"])
        same_label_edges = (
            unassigned.groupBy("src", "dst", "ancestors", "descendants")
            .count()
            .filter("count = 2")
        )
        previous_edges = remaining_edges
        remaining_edges, edge_count = _trim_dangling_edges(
            same_label_edges.select("src", "dst")
        )
        discard_materialized(previous_edges)
    members = union_by_name(assignments)
    component_ids = members.groupBy("pivot").agg(F.min("vertex").alias("component"))
    return skew_join(members, component_ids, ["pivot"]).select("vertex", "component")


def longest_path_depths(
    edges: DataFrame, weight_sql: str = "1", within: Sequence[str] = ()
) -> DataFrame:
    """Return each `vertex` with its `depth`, the length of the longest path ending there. The graph must be acyclic.

    `weight_sql` is a SQL expression for the edge weight, a non-negative integer. The non-null `within` columns identify
    independent graphs and are included in the result. Of those graphs, only the large ones need iterative joins.

    Each vertex is updated from its predecessors and from the start of its `shortcut`, a path back through the deepest
    predecessors that doubles every iteration (pointer jumping). Once all shortcuts reach a root they are reselected.
    """
    if within:
        return _grouped_depths(
            edges.selectExpr(*within, "src", "dst", f"bigint({weight_sql}) AS length"),
            within,
        )
    weighted_edges, total_length = materialize_and_measure(
        edges.selectExpr(
            "src AS via", "dst AS vertex", f"bigint({weight_sql}) AS length"
        ).distinct(),
        F.sum("length"),
    )
    # Of the messages a vertex receives, only the one along its shortcut carries its current depth, in `held`.
    reselect_sql = "max_by(struct(length, via AS start), struct(held IS NULL, depth, changed, via))"
    jump_sql = "max_by(struct(length + shortcut.length AS length, shortcut.start AS start), held)"
    max_depth_sql = "greatest(max(depth + length), max(held))"
    agg_exprs = [
        f"if({max_depth_sql} > {total_length or 0}, raise_error('the graph has a cycle'), {max_depth_sql}) AS depth",
        f"{max_depth_sql} > max(held) AS changed",
        "max_by(shortcut.length, held) = 0 AS at_root",
    ]

    block_depths = local_depths(weighted_edges.toDF("src", "dst", "length")).groupBy(
        "vertex"
    )
    initial_aggs = [
        F.expr("max(depth) AS depth"),
        F.expr("max_by(struct(length, start), depth) AS shortcut"),
    ]
    state = materialize(
        block_depths.agg(*initial_aggs).withColumn("changed", F.lit(True))
    )
    # Shortcuts within blocks are already usable, so the first iteration only selects those that enter a block.
    shortcut_sql = f"if(max_by(via = vertex, held), {reselect_sql}, {jump_sql})"
    while True:
        shortcuts = state.selectExpr(
            "shortcut.start AS via", "vertex", "shortcut.length", "depth AS held"
        )
        links = weighted_edges.unionByName(shortcuts, allowMissingColumns=True)
        messages = skew_join(
            links, state.withColumnRenamed("vertex", "via"), ["via"]
        ).groupBy("vertex")
        next_state = messages.agg(
            *map(F.expr, [*agg_exprs, f"{shortcut_sql} AS shortcut"])
        )
        convergence_flags = F.array(F.bool_or("changed"), F.bool_and("at_root"))
        state, (changed, at_roots) = _measured_pass(
            state, next_state, convergence_flags
        )
        if not changed:
            return state.select("vertex", "depth")
        shortcut_sql = (
            reselect_sql if at_roots and shortcut_sql == jump_sql else jump_sql
        )


def _grouped_depths(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute depths for the independent graphs identified by `keys`.

    A graph that fits in a block is solved by one task. The rest are searched as one graph with composite vertex IDs.
    """
    edges = materialize(edges)
    sizes = edges.groupBy(*keys).count()
    large_keys, large_count = materialize_and_measure(
        sizes.filter(F.col("count") > BLOCK_EDGES).drop("count"), F.count("*")
    )
    if not large_count:
        return depths_per_group(edges, keys)
    small_graphs, large_graphs = (
        skew_join(edges, large_keys, keys, how) for how in ("left_anti", "left_semi")
    )
    encoded_ids = [
        F.to_json(F.struct(*keys, F.col(end).alias("vertex"))).alias(end)
        for end in ("src", "dst")
    ]
    decoded_id = F.from_json(
        "vertex", edges.select(*keys, F.col("src").alias("vertex")).schema
    ).alias("name")
    depths = (
        longest_path_depths(large_graphs.select(*encoded_ids, "length"), "length")
        .select(decoded_id, "depth")
        .select("name.*", "depth")
    )
    return depths_per_group(small_graphs, keys).unionByName(depths)


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every vertex with a smaller neighbour has no other neighbour."""
    endpoints = links.selectExpr(
        "stack(2, high, true, low, false) AS (vertex, is_high)"
    )
    return (
        endpoints.groupBy("vertex")
        .agg(F.expr("bool_or(is_high) AND count(*) > 1 AS busy"))
        .filter("busy")
        .isEmpty()
    )


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each vertex's larger neighbours to the smallest of its neighbours and itself."""
    joined = skew_join(
        links, _min_neighbours(links).withColumnRenamed("high", "low"), ["low"], "left"
    )
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(links: DataFrame) -> DataFrame:
    """Reconnect each vertex's other smaller neighbours to its smallest neighbour."""
    joined = skew_join(links, _min_neighbours(links), ["high"])
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def _extend_paths(paths: DataFrame, jumps: DataFrame) -> DataFrame:
    """Extend each path by every jump from its destination, dropping paths that return to their source."""
    joined = skew_join(
        jumps.withColumnRenamed("src", "via"),
        paths.withColumnRenamed("dst", "via"),
        ["via"],
    )
    return joined.filter("src != dst").drop("via")


def _can_double_paths(jumps: DataFrame) -> bool:
    """Return whether self-joining `jumps` stays within `_MAX_GROWTH`. A hub yields in-degree * out-degree rows."""
    endpoints = jumps.selectExpr("stack(2, src, 1D, dst, 0D) AS (vertex, leaves)")
    degrees = endpoints.groupBy("vertex").agg(
        F.expr("sum(leaves) AS ways_out"), F.expr("sum(1 - leaves) AS ways_in")
    )
    return bool(
        degrees.selectExpr(
            f"sum(ways_in * ways_out) <= {_MAX_GROWTH} * sum(ways_out)"
        ).first()[0]
    )


def _trim_dangling_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Prune edges at sources and sinks, which can't be on a cycle. Return the materialized remainder and its count.

    Pruning eliminates shallow graphs quickly but shortens a chain only one edge per end at a time, so it stops once an
    iteration removes less than a third of the edges.
    """
    edges, edge_count = materialize_and_measure(edges, F.count("*"))
    while edge_count:
        endpoints = edges.selectExpr(
            "stack(2, src, true, dst, false) AS (vertex, leaves)"
        )
        internal = (
            endpoints.groupBy("vertex")
            .agg(F.expr("min(leaves) < max(leaves) AS is_inner"))
            .filter("is_inner")
        )
        remaining_edges = edges
        previous_count = edge_count
        for end in ("src", "dst"):
            remaining_edges = skew_join(
                remaining_edges,
                internal.selectExpr(f"vertex AS {end}"),
                [end],
                "left_semi",
            )
        edges, edge_count = _measured_pass(edges, remaining_edges, F.count("*"))
        if 3 * edge_count > 2 * previous_count:
            break
    return edges, edge_count


def _find_pivots(edges: DataFrame, seed: int) -> DataFrame:
    """Return each `vertex` with its minimum `ancestors` and `descendants` per ordering, and a `pivot` in both, if any.

    A vertex counts as its own ancestor and descendant.
    """
    links = edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (up, via, vertex)"
    )
    vertex_directions = get_vertices(edges).selectExpr(
        "vertex", "explode(array(true, false)) AS up"
    )
    initial_label_sql = (
        f"struct(xxhash64(vertex, order_no, {seed}) AS place, vertex AS name) AS best"
    )
    orderings = vertex_directions.selectExpr(
        "*", f"explode(sequence(1, {_ORDERS})) AS order_no"
    )
    labels = materialize(
        orderings.selectExpr("*", initial_label_sql, "true AS changed")
    )
    changed = True
    while changed:
        # Propagate labels from neighbours that changed and from each vertex's current minimum (pointer jumping).
        sender_labels = labels.withColumnRenamed("vertex", "via")
        jumps = labels.selectExpr(
            "up", "order_no", "best.name AS via", "vertex", "best AS held"
        )
        messages = skew_join(
            jumps, sender_labels, ["up", "order_no", "via"]
        ).unionByName(
            skew_join(links, sender_labels.filter("changed"), ["up", "via"]),
            allowMissingColumns=True,
        )
        agg_exprs = [
            F.expr("min(best) AS best"),
            F.expr("min(best) != min(held) AS changed"),
        ]
        next_labels = messages.groupBy("vertex", "up", "order_no").agg(*agg_exprs)
        labels, changed = _measured_pass(labels, next_labels, F.bool_or("changed"))
    label_sets = labels.groupBy("vertex").agg(
        F.expr("sort_array(collect_set(if(up, best.name, NULL))) AS ancestors"),
        F.expr("sort_array(collect_set(if(up, NULL, best.name))) AS descendants"),
    )
    return _checkpoint_iteration(
        labels,
        label_sets.selectExpr(
            "*", "array_min(array_intersect(ancestors, descendants)) AS pivot"
        ),
    )


def _checkpoint_iteration(earlier: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize an iteration's result and discard the previous checkpoint."""
    return _measured_pass(earlier, rows, F.count("*"))[0]


def _measured_pass(
    earlier: DataFrame, rows: DataFrame, measure: Column
) -> tuple[DataFrame, Any]:
    """Checkpoint like `_checkpoint_iteration`, and compute `measure` during the write for use in convergence checks."""
    checkpoint, metric = materialize_and_measure(rows, measure)
    discard_materialized(earlier)
    return checkpoint, metric
