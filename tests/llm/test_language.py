"""Test language identification against a reference implementation on synthetic languages, and on held-out documents."""

import math
import random
from collections import Counter, defaultdict
from statistics import mean

import pytest
import regex

from tarnhouse.llm.language import (
    MAX_GRAM_CHARS,
    PENALTY,
    fit_language_model,
    query_languages,
)
from tests.llm.corpus import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_folder, fetch_sql_rows

LABELLED_SCHEMA = "text string, lang string"
LANGUAGE_SYLLABLES = {
    "north": SYLLABLES[:60],
    "south": SYLLABLES[30:],
    "east": ["жи", "ва", "ко", "ba"],
}
TRAINING_ROWS = [
    (generate_text(seed, 80, syllables), lang)
    for lang, syllables in LANGUAGE_SYLLABLES.items()
    for seed in range(8)
]


def tokenize(text):
    return regex.findall(r"[\p{L}\p{M}]+", text.lower())


def extract_ngrams(word, length):
    padded = word if length == 1 else f" {word} "
    return (
        [padded[start : start + length] for start in range(len(padded) - length + 1)]
        if length
        else [word]
    )


def compute_reference_scores(text):
    counts = defaultdict(Counter)
    for sample, lang in TRAINING_ROWS:
        for length in range(MAX_GRAM_CHARS + 1):
            counts[lang, length].update(
                ngram
                for word in tokenize(sample)
                for ngram in extract_ngrams(word, length)
            )
    costs = dict.fromkeys(LANGUAGE_SYLLABLES, 0.0)
    for word in tokenize(text):
        for length in (0, *range(MAX_GRAM_CHARS, 0, -1)):
            tables = {lang: counts[lang, length] for lang in LANGUAGE_SYLLABLES}
            if known_ngrams := [
                ngram
                for ngram in extract_ngrams(word, length)
                if any(ngram in table for table in tables.values())
            ]:
                for lang, table in tables.items():
                    costs[lang] += mean(
                        (
                            -math.log10(table[ngram] / table.total())
                            if ngram in table
                            else PENALTY
                        )
                        for ngram in known_ngrams
                    )
                break
    odds = {
        lang: 10 ** ((min(costs.values()) - cost) / math.sqrt(len(tokenize(text))))
        for lang, cost in costs.items()
    }
    return {lang: value / sum(odds.values()) for lang, value in odds.items()}


def predict_languages(spark, model, texts):
    rows = (
        make_documents_df(spark, enumerate(texts))
        .select("doc_id", model.predict("text"))
        .collect()
    )
    return [tuple(prediction) for _, prediction in sorted(rows)]


def test_scores_match_reference(any_size):
    training_df = make_documents_df(
        any_size,
        [*TRAINING_ROWS, (None, "west"), ("12", "west"), ("bababa", None)],
        LABELLED_SCHEMA,
    )
    texts = [
        generate_text(seed, seed % 4 + 1, syllables).title()
        for syllables in LANGUAGE_SYLLABLES.values()
        for seed in range(100, 112)
    ]
    texts += ["xbx", "xxzéx, 12 ba!", "qжq"]
    predictions = predict_languages(
        any_size, fit_language_model(with_conflicting_columns(training_df)), texts
    )
    for text, (lang, score) in zip(texts, predictions, strict=True):
        expected = compute_reference_scores(text)
        assert (
            score == pytest.approx(max(expected.values()), abs=1e-4) == expected[lang]
        )


def test_predict_handles_edge_case_texts(spark):
    model = fit_language_model(
        make_documents_df(
            spark, [*TRAINING_ROWS, *[TRAINING_ROWS[8]] * 3], LABELLED_SCHEMA
        )
    )
    mixed_language_text = (
        generate_text(1, 500, LANGUAGE_SYLLABLES["north"])
        + " "
        + generate_text(1, 100_000, LANGUAGE_SYLLABLES["east"])
    )
    assert predict_languages(
        spark,
        model,
        [None, "", "12 ?!", chr(0x301), "中文", mixed_language_text, "жи" * 100_000],
    ) == [
        *[("und", 0.0)] * 4,
        ("south", pytest.approx(1 / 3)),
        *[("east", pytest.approx(1, abs=0.01))] * 2,
    ]


def test_small_model_respects_max_entries_and_predicts_correctly(spark):
    model = fit_language_model(
        make_documents_df(spark, TRAINING_ROWS, LABELLED_SCHEMA), max_entries=900
    )
    assert 0 < sum(len(table.hashes) for table in model.tables) <= 900
    predictions = predict_languages(
        spark,
        model,
        [generate_text(99, 60, syllables) for syllables in LANGUAGE_SYLLABLES.values()],
    )
    assert [lang for lang, _ in predictions] == list(LANGUAGE_SYLLABLES)


@pytest.mark.parametrize(
    ("any_size", "max_entries"),
    [("spark", 0), ("uncoalesced", 900), ("spark", 10**6)],
    indirect=["any_size"],
)
def test_identify_scores_are_independent_of_max_entries(any_size, max_entries):
    model = fit_language_model(
        make_documents_df(any_size, TRAINING_ROWS, LABELLED_SCHEMA),
        max_entries=max_entries,
    )
    texts = [" ".join(sample.split()[:2] * 2) for sample, _ in TRAINING_ROWS]
    texts += [
        generate_text(seed, seed % 4 + 1, syllables).title()
        for syllables in LANGUAGE_SYLLABLES.values()
        for seed in range(100, 112)
    ]
    texts += ["xbx", "xbx", "İ xxzéx, 12 ba!", "qжq", "中文", "жи" * 300]
    rows = [(1, text, text) for text in [*texts, None, "", "12 ?!"]]
    result = model.identify(
        with_conflicting_columns(
            make_documents_df(any_size, rows, "doc_id long, text string, copy string")
        )
    )
    assert_conflicting_columns_preserved(result)
    predictions = result.select("copy", "prediction.*").collect()
    assert Counter(text for text, _, _ in predictions) == Counter(
        text for _, text, _ in rows
    )
    for text, lang, score in predictions:
        expected = compute_reference_scores(text) if text in texts else {"und": 0}
        assert (
            score == pytest.approx(max(expected.values()), abs=1e-4) == expected[lang]
        )


def test_identify_joins_only_words_when_all_ngrams_fit_in_memory(spark, monkeypatch):
    rng = random.Random(1)
    alphabets = {"north": "abc", "south": "bcd"}
    rows = [
        (" ".join("".join(rng.choices(alphabet, k=8)) for _ in range(2000)), lang)
        for lang, alphabet in alphabets.items()
    ]
    full_model, bounded_model = (
        fit_language_model(
            make_documents_df(spark, rows, LABELLED_SCHEMA), max_entries=limit
        )
        for limit in (10**6, 1200)
    )
    assert bounded_model.entries is not None
    assert [len(table.hashes) for table in bounded_model.tables[1:]] == [
        len(table.hashes) for table in full_model.tables[1:]
    ]

    monkeypatch.delattr("tarnhouse.llm.language._gram_savings")
    texts = [
        f"{rows[0][0][start : start + 22]} {rows[1][0][start : start + 22]}"
        for start in range(0, 400, 9)
    ] + ["bxc bxc", "z"]
    actual = sorted(
        bounded_model.identify(make_documents_df(spark, enumerate(texts)))
        .select("doc_id", "prediction")
        .collect()
    )
    expected = [
        (lang, pytest.approx(score, abs=1e-6))
        for lang, score in predict_languages(spark, full_model, texts)
    ]
    assert [tuple(prediction) for _, prediction in actual] == expected


def test_tables_fill_to_near_capacity_despite_tied_counts(spark):
    model = fit_language_model(
        make_documents_df(spark, TRAINING_ROWS, LABELLED_SCHEMA), max_entries=5000
    )
    assert 4950 < sum(len(table.hashes) for table in model.tables) <= 5000


def test_handles_empty_input(spark):
    model = fit_language_model(make_documents_df(spark, [], LABELLED_SCHEMA))
    assert predict_languages(spark, model, ["word"]) == [("und", 0.0)]
    assert predict_languages(spark, model, []) == []


def test_query_is_accurate_on_held_out_documents(spark):
    folder = get_data_folder("sf0.01")
    labels = dict(fetch_sql_rows(folder, "SELECT doc_id, lang FROM documents"))
    result = query_languages(spark, folder).collect()
    assert len(result) == len(labels)
    assert (
        mean(row.lang_pred == labels[row.doc_id] for row in result if row.held_out)
        > 0.97
    )
