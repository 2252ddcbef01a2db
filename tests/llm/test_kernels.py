"""Test the executor-side kernels against reference implementations."""

import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tarnhouse.llm import golay
from tarnhouse.llm.buckets import CellBatch
from tarnhouse.llm.components import EdgePredicate
from tarnhouse.llm.edits import are_similar, edit_distance, are_similar_batch
from tarnhouse.llm.text import (
    TokenizedTexts,
    decode_utf8,
    hash_strings,
    iter_text_slices,
)
from tarnhouse.llm.voting import majority_bits
from tests.llm.corpus import levenshtein, generate_text, to_signed_int64, add_typos


def test_text_slices_preserve_content_and_order():
    texts = ["a" * 100, None, "", "é" * 500, "b"] * 7
    slices = list(iter_text_slices(pa.array(texts), 300))
    assert len(slices) > 5
    assert [text for text_slice in slices for text in decode_utf8(text_slice)] == [
        text or "" for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.text("aB3 ,é\n中İ😀"), min_size=1))
def test_tokenization_matches_regex(texts):
    expected = [regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower()) for text in texts]
    tokenized = TokenizedTexts(texts)
    assert tokenized.counts.tolist() == list(map(len, expected))
    assert (
        tokenized.hashes.tolist()
        == hash_strings([word for words in expected for word in words]).tolist()
    )


def test_ngrams_respect_text_boundaries_word_order_and_gaps():
    tokenized = TokenizedTexts(["a b c", "b a", "a x c", ""])
    text_indices, bigrams = tokenized.grams((0, 1))
    assert text_indices.tolist() == [0, 0, 1, 2, 2] and len(set(bigrams)) == 5
    text_indices, skipgrams = tokenized.grams((0, 2))
    assert text_indices.tolist() == [0, 2] and skipgrams[0] == skipgrams[1]
    assert not tokenized.grams((0, 9))[1].size


@pytest.mark.parametrize("counts", [[0], [0, 1, 2, 0, 254, 255, 256, 0, 70_000, 0]])
def test_majority_bits_requires_strict_majority(counts):
    hashes = np.random.default_rng(1).integers(
        0, 2**64, sum(counts), np.uint64
    ) | np.uint64(1)
    expected = [
        to_signed_int64(
            sum(
                1 << bit
                for bit in range(64)
                if 2 * int(((group >> bit) & 1).sum()) > len(group)
            )
        )
        for group in np.split(hashes, np.cumsum(counts)[:-1])
    ]
    assert majority_bits(hashes, np.array(counts)).tolist() == expected


@settings(deadline=None, max_examples=300)
@given(st.text("abé"), st.text("abé"))
def test_edit_distance_matches_reference(first, second):
    assert edit_distance(first, second) == levenshtein(first, second)


@pytest.mark.parametrize("typos", [0, 3, 40, 150])
def test_similarity_threshold_is_exact_for_long_lines(typos):
    first = generate_text(1, 120)
    second = add_typos(first[:200] + "inserted" + first[230:], typos, seed=typos)
    similarity = 1 - levenshtein(first, second) / len(first)
    assert are_similar(first, second, similarity)
    assert not are_similar(first, second, similarity + 0.5 / len(first))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab\0😀"), min_size=1, max_size=6),
    st.sampled_from([0, 25, 50, 85, 100]),
)
def test_batch_similarity_matches_reference(texts, threshold_pct):
    left, right = np.indices((len(texts), len(texts))).reshape(2, -1)
    expected = [
        100 * levenshtein(first, second)
        <= (100 - threshold_pct) * max(len(first), len(second))
        for first, second in product(texts, repeat=2)
    ]
    assert (
        are_similar_batch(texts, left, right, threshold_pct / 100).tolist() == expected
    )


@pytest.mark.parametrize("chars", [20, 400, 2040, 2060])
def test_batch_similarity_finds_alignments_on_outermost_diagonals(chars):
    line = "".join(map(chr, range(0x4E00, 0x4E00 + chars)))
    max_edits = chars * 15 // 100
    edit_counts = [
        (deleted, inserted)
        for deleted in range(max_edits // 2, max_edits + 2, 3)
        for inserted in (max_edits - deleted, max_edits - deleted + 1)
    ]
    variants = [
        line[deleted:] + "x" * inserted for deleted, inserted in edit_counts
    ] + ["x" * inserted + line[:-deleted] for deleted, inserted in edit_counts]
    expected = [
        100 * edit_distance(line, text) <= 15 * max(chars, len(text))
        for text in variants
    ]
    actual = are_similar_batch(
        [*variants, line],
        np.arange(len(variants)),
        np.full(len(variants), len(variants)),
        0.85,
    )
    assert actual.tolist() == expected and len(set(expected)) == 2


def test_large_bucket_with_unmatched_rows_needs_few_verification_batches():
    cells = CellBatch(pa.record_batch({"vertex": np.arange(500)}), np.array([0, 500]))
    batch_sizes = []

    def verify_pairs(cells, left, right):
        batch_sizes.append(np.size(left))
        return (left % 100 > 0) & (right % 100 > 0)

    predicate = EdgePredicate(
        lambda cells, left, right: np.ones(len(left), bool), verify_pairs
    )
    edges = pa.concat_batches(
        list(predicate.spanning_links(cells, cells.pairs(), "vertex"))
    )
    assert {*edges["src"].to_pylist(), *edges["dst"].to_pylist()} == {
        vertex for vertex in range(500) if vertex % 100
    }
    assert len(edges) == 494 and len(batch_sizes) <= 10 and sum(batch_sizes) < 7 * 500


def test_golay_code_is_perfect():
    assert set(
        np.bincount(golay.codeword_indices(np.arange(2**23, dtype=np.int32)))
    ) == {2**11}


@pytest.mark.parametrize("distance", range(9))
def test_key_plans_cover_all_bit_error_distributions(distance):
    for errors in product(range(distance + 1), repeat=3):
        assert sum(errors) > distance or any(
            all(
                max_errors is None or count <= max_errors
                for count, max_errors in zip(errors, plan, strict=True)
            )
            for plan in golay.get_key_plans(distance)
        )


@pytest.mark.parametrize("distance", [1, 2, 3, 5, 8])
def test_fingerprints_within_hamming_distance_share_a_key(distance):
    rng = random.Random(distance)
    sampled_positions = (rng.sample(range(64), distance) for _ in range(5000))
    bit_positions = (
        combinations(range(64), distance) if distance <= 3 else sampled_positions
    )
    flip_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_positions], np.uint64
    ).view(np.int64)
    fingerprints = np.random.default_rng(distance).integers(
        -(2**63), 2**63, len(flip_masks)
    )
    original_keys, flipped_keys = (
        golay.fuzzy_keys(values, golay.get_key_plans(distance)).to_pylist()
        for values in (fingerprints, fingerprints ^ flip_masks)
    )
    assert all(
        set(left) & set(right)
        for left, right in zip(original_keys, flipped_keys, strict=True)
    )


def test_unrelated_fingerprint_keys_collide_less_than_random_32_bit_keys():
    keys = golay.fuzzy_keys(
        np.random.default_rng(0).integers(-(2**63), 2**63, 20_000),
        golay.get_key_plans(3),
    ).values
    assert (
        len(keys) < 50 * 20_000
        and len(keys) - len(keys.unique()) < len(keys) ** 2 / 2 / 2**32
    )


def test_key_plans_reject_unsupported_distance():
    with pytest.raises(ValueError):
        golay.get_key_plans(9)
