import random
from functools import cache
from itertools import pairwise

import pytest
from pyspark.errors import SparkRuntimeException

from tarnhouse.operators import graph
from tarnhouse.session import create_local_dataframe
from tests.support import to_multiset


def make_shuffled_chain(length):
    return list(pairwise(random.Random(5).sample(range(length), length)))


def make_random_graph():
    rng = random.Random(11)
    return [(rng.randrange(45), rng.randrange(45)) for _ in range(62)] + [
        (3, 3),
        (50, 51),
        (50, 51),
    ]


def rings_in_a_row():
    cycle_edges = [
        (3 * cycle + offset, 3 * cycle + (offset + 1) % 3)
        for cycle in range(12)
        for offset in range(3)
    ]
    return cycle_edges + [(3 * cycle, 3 * cycle + 4) for cycle in range(11)]


GRAPHS = {
    "none": [],
    "tangle": make_random_graph(),
    "chain": make_shuffled_chain(40),
    "ring": [
        *make_shuffled_chain(30),
        (make_shuffled_chain(30)[-1][1], make_shuffled_chain(30)[0][0]),
    ],
    "rings_in_a_row": rings_in_a_row(),
    "hub": [(99, leaf) for leaf in range(40)] + [(leaf, 99) for leaf in range(35, 50)],
}
parametrize_graph_shapes = pytest.mark.parametrize("shape", GRAPHS)


@pytest.fixture(scope="module")
def in_blocks(spark):
    """Return a session with AQE partition coalescing disabled, so even small graphs span many tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def make_edges_df(spark, edges):
    return create_local_dataframe(spark, edges, "src bigint, dst bigint")


def compute_shortest_distances(edges):
    """Compute all-pairs shortest distances with a breadth-first search from every vertex."""
    distances = {}
    for start in {vertex for edge in edges for vertex in edge}:
        frontier, hops = {start}, 0
        while frontier:
            distances |= {(start, vertex): hops for vertex in frontier}
            frontier, hops = {
                dst
                for src, dst in edges
                if src in frontier and (start, dst) not in distances
            }, hops + 1
    return distances


def compute_component_labels(edges):
    """Label vertices with the minimum vertex of their strongly connected component, omitting that vertex itself."""
    distances = compute_shortest_distances(edges)
    mutually_reachable = sorted(
        (src, dst) for src, dst in distances if dst < src and (dst, src) in distances
    )
    return to_multiset(dict(reversed(mutually_reachable)).items())


def remove_cycle_edges(edges):
    distances = compute_shortest_distances(edges)
    return [(src, dst) for src, dst in edges if (dst, src) not in distances]


@parametrize_graph_shapes
def test_connected_components(spark, ahead, shape):
    actual = ahead(
        lambda shape: to_multiset(
            graph.connected_components(make_edges_df(spark, GRAPHS[shape]))
        )
    )
    assert actual == compute_component_labels(
        GRAPHS[shape] + [edge[::-1] for edge in GRAPHS[shape]]
    )


@parametrize_graph_shapes
@pytest.mark.parametrize("blocks", ["one", "many"])
def test_strongly_connected_components(spark, in_blocks, ahead, shape, blocks):
    def collect_components(shape, blocks):
        edges_df = make_edges_df(spark if blocks == "one" else in_blocks, GRAPHS[shape])
        return to_multiset(
            graph.strongly_connected_components(edges_df).filter("vertex != component")
        )

    actual = ahead(collect_components)
    assert actual == compute_component_labels(GRAPHS[shape])


@parametrize_graph_shapes
@pytest.mark.parametrize("origins", [None, (0, 39, 99)])
def test_shortest_paths(spark, ahead, shape, origins):
    def collect_paths(shape, origins):
        origins_df = origins and create_local_dataframe(
            spark, [[origin] for origin in origins], "src bigint"
        )
        return to_multiset(
            graph.shortest_paths(make_edges_df(spark, GRAPHS[shape]), origins_df)
        )

    paths = [
        (src, dst, hops)
        for (src, dst), hops in compute_shortest_distances(GRAPHS[shape]).items()
        if hops
    ]
    assert ahead(collect_paths) == to_multiset(
        path for path in paths if not origins or path[0] in origins
    )


@parametrize_graph_shapes
def test_reachable_vertices(spark, ahead, shape):
    origins = [0, 0, 37, 777]
    origins_df = create_local_dataframe(
        spark, [[origin] for origin in origins], "vertex bigint"
    )
    actual = ahead(
        lambda shape: to_multiset(
            graph.reachable_vertices(make_edges_df(spark, GRAPHS[shape]), origins_df)
        )
    )
    expected = {
        *origins,
        *(
            dst
            for src, dst in compute_shortest_distances(GRAPHS[shape])
            if src in origins
        ),
    }
    assert actual == to_multiset([vertex] for vertex in expected)


@parametrize_graph_shapes
@pytest.mark.parametrize("blocks", ["one", "many"])
def test_longest_path_depths(spark, in_blocks, ahead, shape, blocks):
    edges = remove_cycle_edges(GRAPHS[shape])

    @cache
    def compute_depth(vertex):
        return max(
            (compute_depth(src) + 1 for src, dst in edges if dst == vertex), default=0
        )

    def collect_depths(shape, blocks):
        return dict(
            graph.longest_path_depths(
                make_edges_df(
                    spark if blocks == "one" else in_blocks,
                    remove_cycle_edges(GRAPHS[shape]),
                )
            ).collect()
        )

    assert ahead(collect_depths) == {
        vertex: compute_depth(vertex) for edge in edges for vertex in edge
    }


def test_longest_path_depths_rejects_cycles(spark):
    with pytest.raises(SparkRuntimeException, match="cycle"):
        graph.longest_path_depths(
            make_edges_df(spark, [(0, 1), (1, 2), (2, 3), (3, 1)])
        )


@pytest.fixture
def passes(monkeypatch):
    """Record the number of rows materialized by each iteration of a graph algorithm."""
    row_counts = []
    original_measured_pass = graph._measured_pass

    def record_pass(*args):
        materialized_df, metrics = original_measured_pass(*args)
        row_counts.append(materialized_df.count())
        return materialized_df, metrics

    monkeypatch.setattr(graph, "_measured_pass", record_pass)
    return row_counts


def test_long_chain_converges_in_few_iterations(in_blocks, passes):
    assert (
        graph.longest_path_depths(make_edges_df(in_blocks, make_shuffled_chain(500)))
        .agg({"depth": "max"})
        .first()[0]
        == 499
    )
    assert len(passes) <= 12


@pytest.mark.parametrize("side_tables", [1, 3])
def test_long_chain_with_shared_dependencies_converges_in_few_iterations(
    in_blocks, passes, side_tables
):
    dependency_edges = [
        (1000 + index % side_tables, vertex)
        for index, (vertex, _) in enumerate(make_shuffled_chain(500))
    ]
    side_edges = [(1003, 1002), (1002, 1001), (1001, 1000), *dependency_edges]
    assert (
        graph.longest_path_depths(
            make_edges_df(in_blocks, make_shuffled_chain(500) + side_edges)
        )
        .agg({"depth": "max"})
        .first()[0]
        == 503
    )
    assert len(passes) <= 18


def test_partitioned_chain_with_skip_edges_converges_in_few_iterations(
    in_blocks, passes
):
    rng = random.Random(3)
    skip_edges = [
        (vertex, min(vertex + rng.randint(2, 9), 499)) for vertex in range(498)
    ]
    depths_df = graph.longest_path_depths(
        make_edges_df(in_blocks, [*pairwise(range(500)), *skip_edges])
    )
    assert to_multiset(depths_df) == to_multiset(
        (vertex, vertex) for vertex in range(500)
    )
    assert len(passes) <= 15


def test_shortest_paths_avoids_join_explosion_at_unreachable_hub(spark, passes):
    hub_edges = [edge for leaf in range(100, 200) for edge in ((leaf, 99), (99, -leaf))]
    origins_df = create_local_dataframe(spark, [[0]], "src bigint")
    paths_df = graph.shortest_paths(
        make_edges_df(spark, [*pairwise(range(9)), *hub_edges]), origins_df
    )
    assert to_multiset(paths_df) == to_multiset((0, hops, hops) for hops in range(1, 9))
    assert max(passes) == 8


@pytest.mark.parametrize("block_edges", [30, 1000])
def test_grouped_graphs_iterate_only_above_block_size(
    in_blocks, passes, monkeypatch, block_edges
):
    monkeypatch.setattr(graph, "BLOCK_EDGES", block_edges)
    chains = {"long": make_shuffled_chain(40), "short": make_shuffled_chain(9)}
    rows = [(name, *edge) for name, chain in chains.items() for edge in chain]
    depths_df = graph.longest_path_depths(
        create_local_dataframe(in_blocks, rows, "name string, src bigint, dst bigint"),
        "2",
        within=["name"],
    )
    ordered_vertices = {
        name: [chain[0][0], *(dst for _, dst in chain)]
        for name, chain in chains.items()
    }
    assert to_multiset(depths_df) == to_multiset(
        (name, vertex, 2 * index)
        for name in ordered_vertices
        for index, vertex in enumerate(ordered_vertices[name])
    )
    assert bool(passes) == (block_edges == 30)
