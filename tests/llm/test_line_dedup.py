"""Test line deduplication against a brute-force pairwise comparison, using synthetic texts and typos."""

import random
from collections import Counter
from functools import reduce
from itertools import combinations

import pyarrow as pa
import pytest

from tarnhouse.llm import line_dedup
from tarnhouse.llm.edits import edit_distance
from tarnhouse.llm.line_dedup import (
    FINGERPRINT_COLUMNS,
    LineMatchConfig,
    dedup_lines,
    line_prints,
    normalised,
    query_deduplicated_lines,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    hamming_distance,
    make_documents_df,
    find_connected_components,
    generate_text,
    with_conflicting_columns,
    add_typos,
)
from tests.support import to_multiset, get_data_folder, fetch_sql_rows


def deduplicate_lines_brute_force(rows, config):
    lines = sorted(
        {
            normalised(line)
            for _, text in rows
            for line in text.split("\n")
            if line.strip()
        }
    )
    fingerprints = dict(
        zip(
            lines,
            line_prints(pa.array(lines, pa.large_binary())).to_pylist(),
            strict=True,
        )
    )

    def is_near_duplicate(first, second):
        hash_pairs = [
            (fingerprints[first][column], fingerprints[second][column])
            for column in FINGERPRINT_COLUMNS
        ]
        return (
            sum(hamming_distance(*pair) for pair in hash_pairs) <= config.max_bits
            and 1 - edit_distance(first, second) / max(len(first), len(second))
            >= config.min_similarity
        )

    components = find_connected_components(lines, is_near_duplicate)
    seen = set()
    result = []
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            if not line.strip() or components[normalised(line)] not in seen:
                retained_lines.append(line)
                seen.add(components.get(normalised(line)))
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                text.count("\n") + 1 - len(retained_lines),
            )
        )
    return result


@pytest.mark.parametrize(
    ("any_size", "match", "stripe_rows"),
    [
        ("spark", LineMatchConfig(), 1024),
        ("uncoalesced", LineMatchConfig(blocks=12, min_similarity=0.99), 8),
    ],
    indirect=["any_size"],
)
def test_keeps_one_line_per_connected_component(any_size, match, stripe_rows):
    rng = random.Random(3)
    lines = [
        add_typos(generate_text(seed % 9, 50), rng.choice([0, 1, 1, 2, 5]), seed)
        for seed in range(250)
    ]
    lines += [generate_text(seed, 12) for seed in range(100, 200)] + [
        "Home | About",
        "  home |  ABOUT",
        "",
        " ",
    ] * 40
    rng.shuffle(lines)
    rows = [(index * 37 % 101, "\n".join(lines[index::90])) for index in range(90)]
    docs = make_documents_df(any_size, rows)
    assert to_multiset(
        dedup_lines(docs, match, stripe_rows=stripe_rows)
    ) == to_multiset(deduplicate_lines_brute_force(rows, match))


def test_removes_most_single_typo_duplicates_and_keeps_unrelated_lines(spark):
    originals = [generate_text(seed, 45) for seed in range(200)]
    variants = [add_typos(line, 1, seed) for seed, line in enumerate(originals)]
    result = dedup_lines(
        make_documents_df(spark, [(1, "\n".join(originals)), (2, "\n".join(variants))])
    )
    removed_counts = dict(result.select("doc_id", "lines_removed").collect())
    assert removed_counts[1] == 0 and removed_counts[2] >= 160


@pytest.mark.parametrize(
    ("words", "typos"), [(12, 1), (25, 2), (60, 5), (150, 12), (500, 40)]
)
def test_removes_near_duplicates_across_line_lengths(spark, words, typos):
    originals = [generate_text(seed, words) for seed in range(100)]
    variants = [add_typos(line, typos, seed) for seed, line in enumerate(originals)]
    result = dedup_lines(
        make_documents_df(spark, [(1, "\n".join(originals)), (2, "\n".join(variants))])
    )
    removed_counts = dict(result.select("doc_id", "lines_removed").collect())
    assert removed_counts[1] == 0 and removed_counts[2] >= 95


def test_removes_long_duplicates_with_insertion_or_deletion_near_start(spark):
    originals = [generate_text(seed, 400 + 40 * seed) for seed in range(40)]
    with_insertion = [
        f"{line[:30]} {generate_text(1000, 25)}. {line[30:]}" for line in originals[::2]
    ]
    with_deletion = [line[:30] + line[180:] for line in originals[1::2]]
    rows = [
        (doc_id, "\n".join(lines))
        for doc_id, lines in enumerate([originals, with_insertion, with_deletion])
    ]
    result = dedup_lines(make_documents_df(spark, rows))
    assert dict(result.select("doc_id", "lines_removed").collect()) == {
        0: 0,
        1: 20,
        2: 20,
    }


def test_length_bands_use_normalised_line_length(spark):
    line = generate_text(7, 60)[:199] + "."
    padded_prefix = line[:169].replace(" ", "    ") + "."
    fingerprints = line_prints(pa.array([line, padded_prefix], pa.large_binary()))
    assert fingerprints.field("chars").to_pylist() == [200, 170]
    result = dedup_lines(make_documents_df(spark, [(1, line), (2, padded_prefix)]))
    assert dict(result.select("doc_id", "lines_removed").collect()) == {1: 0, 2: 1}


def test_long_unrelated_lines_in_same_language_have_distant_fingerprints():
    fingerprints = line_prints(
        pa.array([generate_text(seed, 30_000) for seed in range(6)], pa.large_binary())
    ).to_pylist()
    distances = [
        sum(
            hamming_distance(left[column], right[column])
            for column in FINGERPRINT_COLUMNS
        )
        for left, right in combinations(fingerprints, 2)
    ]
    assert min(distances) > LineMatchConfig().max_bits


def test_fingerprint_is_independent_of_other_lines_in_batch():
    lines = ["ab" * 40, "x", "ha " * 30, generate_text(1, 3000), "-" * 50]
    expected = [
        line_prints(pa.array([line], pa.large_binary()))[0].as_py() for line in lines
    ]
    assert line_prints(pa.array(lines, pa.large_binary())).to_pylist() == expected


@pytest.mark.parametrize(("count", "key_bytes"), [(4096, 4), (4097, 8)])
def test_ngram_extraction_uses_32_bit_sort_keys_for_small_batches(count, key_bytes):
    def hash_ngram(ngram):
        return (
            reduce(lambda acc, char: (acc + ord(char)) * 0x9E3779B1 % 2**32, ngram, 0)
            >> 12
        )

    def extract_reference_ngrams(line):
        padded, positions, ngrams = (
            "\n" * 3 + line + "\n" * 16,
            range(len(line) + 3),
            set(),
        )
        for length in (4, 8, 16):
            hashes = {pos: hash_ngram(padded[pos : pos + length]) for pos in positions}
            hash_counts = Counter(hashes.values())
            positions, ngrams = [
                pos for pos in positions if hash_counts[hashes[pos]] > 6
            ], ngrams | set(hash_counts)
        return sorted(ngrams)

    lines = [generate_text(seed, 1) for seed in range(count - 5)] + [
        "",
        "é" * 9,
        "é" * 10,
        generate_text(1, 3000),
        "ha " * 30,
    ]
    ngrams, counts = line_dedup._extract_distinct_ngrams(lines)
    expected = list(map(extract_reference_ngrams, lines))
    assert ngrams.tolist() == [
        ngram for line_ngrams in expected for ngram in line_ngrams
    ]
    assert counts.tolist() == list(map(len, expected)) and ngrams.itemsize == key_bytes


def test_duplicate_lines_in_batch_are_fingerprinted_once(monkeypatch):
    lines = pa.array(
        [generate_text(seed % 40, 2000) for seed in range(100)], pa.large_binary()
    )
    batch_sizes = []

    def fingerprint_spy(batch):
        batch_sizes.append(len(batch))
        return line_prints(batch)

    monkeypatch.setattr(line_dedup, "line_prints", fingerprint_spy)
    assert (
        line_dedup._fingerprint_batch(lines).to_pylist()
        == line_prints(lines).to_pylist()
    )
    assert len(batch_sizes) > 1 and sum(batch_sizes) == 40


def test_unrelated_lines_with_repeated_filler_have_distant_fingerprints():
    lines = [generate_text(seed, 60).replace(" ", " #### ") for seed in range(40)]
    fingerprints = line_prints(pa.array(lines, pa.large_binary())).to_pylist()
    distances = [
        sum(
            hamming_distance(left[column], right[column])
            for column in FINGERPRINT_COLUMNS
        )
        for left, right in combinations(fingerprints, 2)
    ]
    assert min(distances) > LineMatchConfig().max_bits


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    long_line = generate_text(5, 60_000)
    many_lines = "\n".join(generate_text(seed, 6) for seed in range(1000, 21_000))
    cases = [
        ((None, "menu\nown"), ("menu\nown", 0)),
        ((1, None), (None, 0)),
        ((2, ""), ("", 0)),
        ((3, "MENU\r"), ("", 1)),
        *[((4, "twice\n\ntwice\n"), ("twice\n\n", 1))] * 2,
        ((4, "another text\nmenu"), ("another text", 1)),
        ((5, long_line), (long_line, 0)),
        ((6, add_typos(long_line, 20, 1) + "\n😀"), ("😀", 1)),
        ((7, many_lines), (many_lines, 0)),
    ]
    result = dedup_lines(
        with_conflicting_columns(make_documents_df(spark, [row for row, _ in cases]))
    )
    assert_conflicting_columns_preserved(result)
    assert to_multiset(result.select("doc_id", "text", "lines_removed")) == to_multiset(
        (row[0], *expected) for row, expected in cases
    )


def test_handles_empty_input(spark):
    assert dedup_lines(make_documents_df(spark, [])).collect() == []


def test_query_keeps_all_documents_and_removes_duplicate_lines(spark):
    folder = get_data_folder("sf0.01")
    result = query_deduplicated_lines(spark, folder).collect()
    lines = [line for row in result for line in row.text.split("\n") if line]
    sql = """SELECT count(DISTINCT doc_id), count(*), count(DISTINCT line)
        FROM documents, unnest(split(text, chr(10))) t(line)"""
    [(doc_count, line_count, distinct_line_count)] = fetch_sql_rows(folder, sql)
    assert (len(result), len(lines) + sum(row.lines_removed for row in result)) == (
        doc_count,
        line_count,
    )
    assert (
        0.95 * distinct_line_count < len(set(lines)) == len(lines) < distinct_line_count
    )
