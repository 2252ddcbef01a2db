"""Validate Hamming distance search against brute-force pairwise comparison, using synthetic fingerprints."""

import random

import numpy as np
import pytest

from tarnhouse.llm import covering
from tarnhouse.llm.covering import (
    ROWS_PER_TASK,
    cluster_by_hamming_distance,
    build_covering_keys,
)
from tarnhouse.storage.scratch import materialize
from tests.llm.corpus import (
    make_documents_df,
    find_connected_components,
    to_signed_int64,
)


def flip_bits(value, bit_positions):
    return value ^ sum(1 << bit for bit in bit_positions)


@pytest.mark.parametrize(
    ("blocks", "max_bits"), [(4, 32), (5, 32), (12, 32), (4, 2), (4, 0)]
)
def test_at_least_one_covering_key_matches_at_max_distance(blocks, max_bits):
    rng = random.Random(1)
    keys = build_covering_keys(3, blocks, max_bits)

    def key_matches(key, diff_mask):
        block = sum(
            (diff_mask >> 64 * i + key.shift & 2**key.width - 1) << i * key.width
            for i in range(3)
        )
        return block & key.mask == 0 and block.bit_count() <= key.radius

    for _ in range(300):
        diff_mask = flip_bits(0, rng.sample(range(192), max_bits))
        assert any(key_matches(key, diff_mask) for key in keys)


@pytest.mark.parametrize(
    ("blocks", "task_rows"), [(4, ROWS_PER_TASK), (4, 250), (32, ROWS_PER_TASK)]
)
def test_clusters_match_brute_force_connected_components(spark, blocks, task_rows):
    rng = random.Random(2)
    fingerprints = [rng.getrandbits(192) & rng.getrandbits(192) for _ in range(300)]
    fingerprints += [
        flip_bits(value, rng.sample(range(192), rng.choice([8, 31, 32, 32, 33])))
        for value in fingerprints
    ]
    fingerprints += [
        flip_bits(
            fingerprints[0], rng.sample(range(192), rng.choice([0, 1, 2, 33, 36]))
        )
        for _ in range(200)
    ]
    rows = [
        (
            vertex,
            *(to_signed_int64(value >> shift & 2**64 - 1) for shift in (0, 64, 128)),
        )
        for vertex, value in enumerate(fingerprints)
    ]
    fingerprints_df = materialize(
        make_documents_df(spark, rows, "vertex long, a long, b long, c long")
    )
    components = find_connected_components(
        range(len(fingerprints)),
        lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 32,
    )
    actual = (
        cluster_by_hamming_distance(
            fingerprints_df, ["a", "b", "c"], blocks, 32, task_rows
        )
        .select("vertex", "bucket")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        (vertex, min(component))
        for vertex, component in components.items()
        if len(component) > 1
    ]


def test_size_filter_prunes_only_pairs_with_dissimilar_sizes(spark):
    rng = random.Random(3)
    sized_fingerprints = [(20 * (i % 40 + 1), rng.getrandbits(192)) for i in range(400)]
    sized_fingerprints += [
        (size * 17 // 20, flip_bits(value, rng.sample(range(192), 32)))
        for size, value in sized_fingerprints
    ]
    sized_fingerprints += [(10, 0), (100_000, 0)]
    rows = [
        (
            vertex,
            size,
            *(to_signed_int64(value >> shift & 2**64 - 1) for shift in (0, 64, 128)),
        )
        for vertex, (size, value) in enumerate(sized_fingerprints)
    ]
    fingerprints_df = materialize(
        make_documents_df(spark, rows, "vertex long, size long, a long, b long, c long")
    )
    actual = (
        cluster_by_hamming_distance(
            fingerprints_df, ["a", "b", "c"], None, 32, 400, "size", 0.85
        )
        .select("vertex", "bucket")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        (vertex, vertex % 400) for vertex in range(800)
    ]


@pytest.mark.parametrize(
    ("blocks", "part_rows"), [(5, 100), (6, 30), (16, 10), (32, 1000)]
)
def test_chunked_search_preserves_connected_components(monkeypatch, blocks, part_rows):
    for name, value in {
        "_PART_ROWS": part_rows,
        "_ROWS_AT_ONCE": 64,
        "_DISTANCES_AT_ONCE": 500,
    }.items():
        monkeypatch.setattr(covering, name, value)
    rng = random.Random(4)
    fingerprints = [rng.getrandbits(192) for _ in range(300)]
    fingerprints += [
        flip_bits(value, rng.sample(range(192), rng.choice([31, 32, 32, 33])))
        for value in fingerprints
    ]
    fingerprints += [
        flip_bits(
            fingerprints[0], rng.sample(range(192), rng.choice([0, 1, 2, 33, 36]))
        )
        for _ in range(200)
    ]
    words = [
        np.array([value >> shift & 2**64 - 1 for value in fingerprints], np.uint64)
        for shift in (0, 64, 128)
    ]
    components = find_connected_components(
        range(len(fingerprints)),
        lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 32,
    )
    labels = covering._label_components(
        words, build_covering_keys(3, blocks, 32), blocks, 32
    )
    assert labels.tolist() == [min(component) for component in components.values()]


def test_compares_all_pairs_within_runs_of_any_size():
    sizes = np.array([*range(2, 70), 1100])
    starts = np.cumsum(sizes) - sizes
    order = np.arange(sizes.sum(), dtype=np.uint32)
    compared = np.eye(len(order), dtype=bool)
    run_ids = np.repeat(starts, sizes)
    for left, right in covering._find_pairs_in_runs(
        order, starts, sizes, np.zeros(len(order), np.uint64), 0
    ):
        compared[left, right] = compared[right, left] = True
    assert compared[run_ids[:, None] == run_ids].all()
