"""Test near-duplicate clustering against a brute-force pairwise comparison, using synthetic texts and typos."""

import random
import re

import pytest
from xxhash import xxh64_intdigest

from tarnhouse.llm import components
from tarnhouse.llm.components import EdgePredicate, cluster_bucket_members
from tarnhouse.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    query_near_duplicates,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    hamming_distance,
    make_documents_df,
    find_connected_components,
    generate_text,
    to_signed_int64,
    with_conflicting_columns,
    add_typos,
)
from tests.support import to_multiset, get_data_folder, fetch_sql_rows


def simhash(text, shingle_size=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + shingle_size]), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def cluster_brute_force(rows, shingle_size=3, max_distance=3):
    fingerprints = {doc_id: simhash(text, shingle_size) for doc_id, text in rows}
    groups = find_connected_components(
        fingerprints,
        lambda first, second: hamming_distance(
            fingerprints[first], fingerprints[second]
        )
        <= max_distance,
    )
    return [(doc_id, fingerprints[doc_id], min(groups[doc_id])) for doc_id, _ in rows]


@pytest.mark.parametrize(
    ("any_size", "length", "distance", "stripe_rows"),
    [("spark", 3, 3, 1024), ("uncoalesced", 3, 3, 8), ("spark", 5, 6, 64)],
    indirect=["any_size"],
)
def test_groups_match_brute_force(any_size, length, distance, stripe_rows):
    texts = [
        add_typos(generate_text(seed % 4, 250), seed % 5, seed) for seed in range(200)
    ] + [generate_text(9, 30)] * 100
    texts += [
        None,
        "",
        " \t\n",
        "One",
        "one  TWO",
        "one two",
        "É",
        "é",
        "a\xa0b\x1cc",
        generate_text(7, 20_000),
    ]
    rows = [(index * 37 % 311 - 5, text) for index, text in enumerate(texts)]
    docs = make_documents_df(any_size, rows)
    expected = [
        (doc_id, to_signed_int64(fingerprint), group_id)
        for doc_id, fingerprint, group_id in cluster_brute_force(rows, length, distance)
    ]
    assert to_multiset(
        find_near_duplicate_groups(docs, length, distance, stripe_rows=stripe_rows)
    ) == to_multiset(expected)


def test_chains_in_skewed_bucket_stay_connected(uncoalesced, monkeypatch):
    monkeypatch.setattr(components, "_LINKS_PER_TASK", 20)
    positions = [pos for pos in range(300) if pos % 100]
    vertex_ids = dict(
        zip(
            positions,
            random.Random(1).sample(range(-500, 500), len(positions)),
            strict=True,
        )
    )
    rows = [(0, vertex_ids[pos], pos) for pos in positions]
    members = make_documents_df(uncoalesced, rows, "bucket long, vertex long, at long")
    adjacency_predicate = EdgePredicate(
        lambda cells, left, right: abs(cells["at"][left] - cells["at"][right]) == 1
    )
    component_ids = {
        pos: min(
            vertex_ids[other_pos]
            for other_pos in positions
            if other_pos // 100 == pos // 100
        )
        for pos in positions
    }
    expected = [
        (vertex_ids[pos], component_ids[pos])
        for pos in positions
        if vertex_ids[pos] != component_ids[pos]
    ]
    assert to_multiset(
        cluster_bucket_members(members, adjacency_predicate, stripe_rows=32)
    ) == to_multiset(expected)


def test_keeps_one_row_per_group_and_preserves_extra_columns(any_size):
    first, second, third, fourth = (generate_text(seed, 40) for seed in range(4))
    rows = [
        (None, first),
        (5, first),
        (3, first.replace(" ", "\n")),
        (3, second),
        (8, None),
        (9, ""),
        (None, fourth),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            make_documents_df(any_size, [*rows, *[(7, third)] * 50])
        )
    )
    assert_conflicting_columns_preserved(deduplicated_df)
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [rows[2], (3, second), (7, third), (8, None), (None, fourth)]
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark):
    folder = get_data_folder("sf0.001")
    expected = cluster_brute_force(
        fetch_sql_rows(folder, "SELECT doc_id, text FROM documents")
    )
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    ]
    assert to_multiset(query_near_duplicates(spark, folder)) == to_multiset(
        expected_hex
    )
