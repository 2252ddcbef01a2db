"""Test budget allocation against worked examples, and epoch sampling against a reference implementation."""

import random
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tarnhouse.llm.mixing import (
    DOMAIN_WEIGHTS,
    MixtureLevel,
    allocate_leaf_budgets,
    sample_mixture,
    query_mixture,
    word_count,
)
from tarnhouse.session import create_local_dataframe
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_data_folder

LEVELS = [
    MixtureLevel("domain", {"web": 1, "books": 1, "spam": 0}),
    MixtureLevel("lang", {"en": 3, "de": 1}),
    MixtureLevel("source"),
]
DOCUMENTS_SCHEMA = "doc_id long, domain string, lang string, source string, size long"


def compute_budgets(spark, tokens_by_leaf, budget, max_epochs=1):
    rows = [(list(leaf), tokens) for leaf, tokens in tokens_by_leaf.items()]
    budgets_df = allocate_leaf_budgets(
        create_local_dataframe(spark, rows, "leaf array<string>, tokens long"),
        LEVELS,
        budget,
        max_epochs,
    )
    return {tuple(row.leaf): row.budget for row in budgets_df.collect()}


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        pytest.param([999, 999, 999, 999], [150, 150, 100, 400], id="no shortage"),
        pytest.param(
            [50, 999, 999, 999],
            [50, 250, 100, 400],
            id="the sibling source makes up for it",
        ),
        pytest.param(
            [50, 100, 999, 999], [50, 100, 250, 400], id="then the sibling language"
        ),
        pytest.param(
            [50, 100, 20, 999], [50, 100, 20, 630], id="and only then the other domain"
        ),
        pytest.param([50, 100, 20, 30], [50, 100, 20, 30], id="all is too little"),
    ],
)
def test_redistributes_unused_budget_to_siblings_before_ancestors(
    spark, sizes, expected
):
    leaves = [
        ("web", "en", "a"),
        ("web", "en", None),
        ("web", "de", "a"),
        ("books", "en", "b"),
    ]
    tokens_by_leaf = dict(zip(leaves, sizes, strict=True)) | {
        ("spam", "en", "c"): 999,
        ("books", "de", "b"): 0,
    }
    assert compute_budgets(spark, tokens_by_leaf, 800) == dict(
        zip(leaves, expected, strict=True)
    )


def test_samples_prefix_of_shuffled_epochs_closest_to_each_leaf_budget(any_size):
    rng = random.Random(2)
    leaves = [("web", "en", "hot")] * 30 + [
        ("web", "en", "a"),
        ("web", None, "a"),
        ("books", "de", None),
    ] * 3
    rows = [
        (doc_id, *rng.choice(leaves), rng.choice([1, 5, 40, 900]))
        for doc_id in range(3000)
    ]
    docs = make_documents_df(any_size, rows, DOCUMENTS_SCHEMA)
    sort_keys = docs.select(
        "doc_id",
        F.array(*(F.xxhash64(F.lit(7), F.lit(epoch), "doc_id") for epoch in range(3))),
    )
    sort_keys, rows_by_leaf = dict(sort_keys.collect()), defaultdict(list)
    for row in rows:
        rows_by_leaf[row[1:4]].append(row)

    tokens_by_leaf, expected = {
        leaf: sum(row[4] for row in leaf_rows)
        for leaf, leaf_rows in rows_by_leaf.items()
    }, []
    for leaf, budget in compute_budgets(any_size, tokens_by_leaf, 600_000, 2.5).items():
        candidates = [(*row, epoch) for epoch in range(3) for row in rows_by_leaf[leaf]]
        candidates.sort(key=lambda row: (row[5], sort_keys[row[0]][row[5]]))
        budget_errors = [
            abs(total - budget)
            for total in accumulate((row[4] for row in candidates), initial=0)
        ]
        expected += candidates[
            : min(
                range(len(budget_errors)),
                key=lambda length: (budget_errors[length], -length),
            )
        ]
    assert {row[5] for row in expected} == {0, 1, 2}
    assert to_multiset(
        sample_mixture(docs, LEVELS, F.col("size"), 600_000, 2.5, seed=7)
    ) == to_multiset(expected)


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    rows = [(1, "a", "x y"), (1, "a", "x y"), (None, "a", "x " * 100_000)]
    rows += [(2, "a", None), (3, "b", ""), (4, None, "x")]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows, "doc_id long, source string, text string")
    )
    result = sample_mixture(
        docs, [MixtureLevel("source")], word_count(), budget=10**9, max_epochs=2
    )
    assert_conflicting_columns_preserved(result)
    assert to_multiset(result.select("doc_id", "epoch")) == to_multiset(
        (doc_id, epoch) for doc_id in (1, 1, None, 2, 4) for epoch in (0, 1)
    )


def test_empty_input_or_zero_budget_returns_no_rows(spark):
    assert sample_mixture(
        make_documents_df(spark, [], DOCUMENTS_SCHEMA), LEVELS, F.col("size")
    ).isEmpty()
    assert sample_mixture(
        make_documents_df(spark, [(1, "web", "en", "a", 5)], DOCUMENTS_SCHEMA),
        LEVELS,
        F.col("size"),
        budget=0,
    ).isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixtureLevel("lang", {"en": -1})


def test_query_matches_domain_weights(spark):
    tokens_by_domain = dict(
        query_mixture(spark, get_data_folder("sf0.1"))
        .groupBy("domain")
        .sum("n_tokens")
        .collect()
    )
    shares = {
        domain: count / sum(tokens_by_domain.values())
        for domain, count in tokens_by_domain.items()
    }
    assert shares == pytest.approx(DOMAIN_WEIGHTS, abs=0.01)
