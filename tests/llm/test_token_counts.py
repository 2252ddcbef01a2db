"""Test token length histogram statistics against aggregates computed directly from the documents."""

import math
import os
import random
from collections import Counter
from fractions import Fraction

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarnhouse.llm.bpe import encoded_length
from tarnhouse.llm.token_counts import (
    length_histogram,
    length_quantiles,
    query_token_counts,
    truncated_totals,
)
from tarnhouse.llm.vocabulary import DEFAULT_FILE, Vocabulary
from tests.llm.corpus import make_documents_df, with_conflicting_columns
from tests.support import to_multiset, get_data_folder, fetch_sql_rows


def test_totals_quantiles_and_truncation(any_size):
    rng = random.Random(1)
    raw_lengths = [
        None,
        0,
        3_000_000_000,
        *[7] * 97,
        *(rng.randint(1, 300) for _ in range(200)),
    ]
    lengths = sorted(length or 0 for length in raw_lengths)
    total = sum(filter(None, raw_lengths))
    histogram = length_histogram(
        make_documents_df(any_size, [(length,) for length in raw_lengths], "size long"),
        F.col("size"),
    )

    def count_retained_tokens(limit):
        return sum(min(length, limit) for length in lengths)

    expected = []
    for limit, count in Counter(lengths).items():
        over_limit = [length for length in lengths if length > limit]
        expected.append(
            (
                limit,
                count,
                len(over_limit),
                sum(over_limit),
                count_retained_tokens(limit),
                (300 - len(over_limit)) / 300,
                300,
                total,
            )
        )
    assert to_multiset(histogram) == to_multiset(expected)

    probabilities = [0.0, 0.01, 0.07, 0.5, 0.999, 1.0]
    indices = [
        max(math.ceil(Fraction(str(probability)) * 300), 1) - 1
        for probability in probabilities
    ]
    assert to_multiset(length_quantiles(histogram, probabilities)) == to_multiset(
        zip(probabilities, (lengths[index] for index in indices), strict=True)
    )

    limits = [0, 7, 8, 128, 4096, 2**40]
    expected_totals = [
        (
            limit,
            sum(length > limit for length in lengths),
            count_retained_tokens(limit),
            total - count_retained_tokens(limit),
        )
        for limit in limits
    ]
    assert to_multiset(truncated_totals(histogram, limits)) == to_multiset(
        expected_totals
    )


def test_handles_edge_case_texts_and_extra_columns(spark):
    docs = make_documents_df(
        spark, [(None, None), (1, ""), (2, "a b"), (2, "a b"), (3, "a " * 300_000)]
    )
    histogram = length_histogram(
        with_conflicting_columns(docs), encoded_length("text", Vocabulary.load())
    )
    assert to_multiset(histogram.select("n_tokens", "n_docs")) == to_multiset(
        [(0, 2), (2, 2), (300_000, 1)]
    )


def test_handles_empty_input(spark):
    histogram = length_histogram(make_documents_df(spark, []), F.length("text"))
    assert histogram.collect() == length_quantiles(histogram, [0.5]).collect() == []
    assert truncated_totals(histogram, [8]).collect() == []


def test_query_matches_hugging_face_token_counts(spark):
    folder = get_data_folder("sf0.001")
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_FILE}")
    texts = [text for (text,) in fetch_sql_rows(folder, "SELECT text FROM documents")]
    length_counts = Counter(
        map(len, tokenizer.encode_batch(texts, add_special_tokens=False))
    )
    assert to_multiset(
        query_token_counts(spark, folder).select("n_tokens", "n_docs")
    ) == to_multiset(length_counts.items())
