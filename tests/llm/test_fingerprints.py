"""Validate SimHash against a reference implementation and near-match search against brute force, on synthetic data."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tarnhouse.llm.fingerprints import (
    count_near_matches,
    find_near_matches,
    compute_simhash,
    hamming_similarity,
)
from tarnhouse.llm.text import TokenizedTexts
from tests.llm.corpus import (
    hamming_distance,
    make_documents_df,
    generate_text,
    to_signed_int64,
    with_conflicting_columns,
    add_typos,
)
from tests.support import to_multiset


def compute_fingerprints(spark, texts):
    df = with_conflicting_columns(make_documents_df(spark, enumerate(texts))).select(
        "doc_id", compute_simhash("text")
    )
    return [fingerprint for _, fingerprint in sorted(df.collect())]


def generate_clustered_fingerprints(seed, count):
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, 0x1234_5678_9ABC_DEF0]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, 4)))
        for _ in range(count)
    )
    return [to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks]


def make_fingerprints_df(spark, fingerprints):
    return with_conflicting_columns(
        make_documents_df(
            spark, [(value,) for value in fingerprints], "fingerprint long"
        )
    )


def test_simhash_weights_terms_by_log_frequency(spark):
    texts = [
        generate_text(1, 50),
        "on and " * 40 + generate_text(2, 10),
        generate_text(3, 30_000),
        "two words",
    ]
    expected = []
    for text in texts:
        term_counts = Counter(TokenizedTexts([text]).grams((0, 1))[1].tolist())
        weights = {
            term: 1 + int(math.log2(count)) for term, count in term_counts.items()
        }
        bit_sums = [
            sum(
                weight if term >> bit & 1 else -weight
                for term, weight in weights.items()
            )
            for bit in range(64)
        ]
        expected.append(
            to_signed_int64(sum(1 << bit for bit in range(64) if bit_sums[bit] > 0))
        )
    assert compute_fingerprints(spark, texts) == expected


def test_simhash_handles_texts_shorter_than_one_bigram(spark):
    texts = [None, "", " \n", "a", "A ", "b", "?!"]
    null, empty, blank, word, same_word, other_word, punctuation = compute_fingerprints(
        spark, texts
    )
    assert null == empty == blank == 0
    assert word == same_word and len({0, word, other_word, punctuation}) == 4


def test_hamming_similarity_reflects_text_overlap(spark):
    rows = [
        (
            generate_text(seed, 300),
            add_typos(generate_text(seed, 300), 5, seed),
            generate_text(seed + 50, 300),
        )
        for seed in range(50)
    ]
    texts_df = make_documents_df(spark, rows, "own string, edited string, other string")
    similarities_df = texts_df.select(
        *(
            hamming_similarity(compute_simhash("own"), compute_simhash(name))
            for name in texts_df.columns
        )
    )
    assert all(
        identical == 1 and edited > 0.8 > 0.72 > unrelated
        for identical, edited, unrelated in similarities_df.collect()
    )


@pytest.mark.parametrize(
    ("radius", "stripe_rows"), [(0, 1024), (3, 1024), (3, 16), (5, 64)]
)
def test_finds_each_pair_within_radius_exactly_once(uncoalesced, radius, stripe_rows):
    probes = generate_clustered_fingerprints(1, 150)
    candidates = generate_clustered_fingerprints(2, 400)
    matches_df = find_near_matches(
        make_fingerprints_df(uncoalesced, [None, *probes]),
        make_fingerprints_df(uncoalesced, candidates),
        radius,
        stripe_rows,
    )
    pairs = {
        (probe, candidate, hamming_distance(probe, candidate))
        for probe in probes
        for candidate in candidates
    }
    assert to_multiset(matches_df) == to_multiset(
        pair for pair in pairs if pair[2] <= radius
    )


def test_near_match_counts_include_duplicates(any_size):
    fingerprints = generate_clustered_fingerprints(3, 500)
    expected = {
        (value, sum(hamming_distance(value, other) <= 3 for other in fingerprints) - 1)
        for value in fingerprints
    }
    assert to_multiset(
        count_near_matches(
            make_fingerprints_df(any_size, [None, *fingerprints]), stripe_rows=32
        )
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, []).withColumn(
        "fingerprint", compute_simhash(F.col("text"))
    )
    assert (
        count_near_matches(empty_df).collect()
        == find_near_matches(make_fingerprints_df(spark, [1]), empty_df).collect()
        == []
    )
