"""Test the toxicity classifier on held-out documents. The insults and surrounding text are synthetic."""

import numpy as np
from pyspark.sql import functions as F

from tarnhouse.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    fit_toxicity_model,
    query_toxicity,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_data_folder, fetch_sql_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def make_labelled_documents(spark, phrase_fn, count=900):
    """Return documents with a phrase inserted mid-text and labels for the first two thirds; every third is toxic."""
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 20)} {phrase_fn(doc_id, doc_id % 3 == 0)} {generate_text(-doc_id - 5000, 20)}",
        )
        for doc_id in range(count)
    ]
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(2 * count // 3)]
    return make_documents_df(spark, rows), make_documents_df(
        spark, labels, LABELS_SCHEMA
    )


def insult(key, toxic):
    return ["Grobnik", "zwerch!"][key % 2] if toxic else ""


def test_sparse_model_trained_across_shards_filters_toxic_documents(spark):
    docs, labels = make_labelled_documents(spark, insult)
    model = fit_toxicity_model(
        with_conflicting_columns(docs), labels, shard_examples=200
    )
    non_toxic_df = drop_toxic(with_conflicting_columns(docs), model)
    assert_conflicting_columns_preserved(non_toxic_df)
    assert to_multiset(non_toxic_df.select("doc_id")) == to_multiset(
        (doc_id,) for doc_id in range(900) if doc_id % 3
    )
    assert len(model.weights) < 200


def test_detects_toxic_skipgrams(spark):
    def make_phrase(key, toxic):
        first = ["you", "that"][key % 2]
        last = ["fool", "rat"][(key + toxic) % 2]
        return f"{first} filler{key} {last}"

    docs, labels = make_labelled_documents(spark, make_phrase)
    scores = (
        docs.filter("doc_id >= 600")
        .select("doc_id", fit_toxicity_model(docs, labels).score("text"))
        .collect()
    )
    assert (
        np.mean([(score >= THRESHOLD) == (doc_id % 3 == 0) for doc_id, score in scores])
        > 0.95
    )


def test_edge_case_rows_do_not_affect_weights_or_score_range(spark):
    docs, labels = make_labelled_documents(spark, insult, 300)
    edge_case_docs = make_documents_df(
        spark,
        [
            (None, "grobnik"),
            (1000, None),
            (1001, ""),
            (1002, "?!"),
            (1003, generate_text(1, 200_000)),
        ],
    )
    edge_case_labels = make_documents_df(
        spark, [(None, 1), (1, None), (0, 0), (5000, 1)], LABELS_SCHEMA
    )
    model = fit_toxicity_model(docs, labels)
    refit_model = fit_toxicity_model(
        docs.union(docs).union(edge_case_docs).repartition(5),
        labels.union(labels).union(edge_case_labels),
    )
    weights, refit_weights = (
        dict(zip(fitted.features, fitted.weights, strict=True))
        for fitted in (model, refit_model)
    )
    assert weights == refit_weights
    scores = dict(edge_case_docs.select("doc_id", model.score("text")).collect())
    assert (
        scores[1000]
        == scores[1001]
        == scores[1002]
        < 0.5
        < THRESHOLD
        < scores[None]
        <= 1
    )
    assert 0 <= scores[1003] < 0.5


def test_fit_respects_max_examples(spark):
    docs, labels = make_labelled_documents(spark, lambda key, toxic: f"mark{key} " * 3)
    assert (
        len(
            fit_toxicity_model(
                docs, labels.withColumn("toxic", F.lit(1)), max_examples=1
            ).weights
        )
        < 200
    )


def test_empty_training_set_gives_neutral_scores(spark):
    docs = make_documents_df(spark, [(1, "a"), (2, None)])
    empty_labels = make_documents_df(spark, [], LABELS_SCHEMA)
    model = fit_toxicity_model(docs, empty_labels)
    assert to_multiset(docs.select(model.score("text"))) == to_multiset([(0.5,)] * 2)
    assert (
        drop_toxic(
            make_documents_df(spark, []),
            fit_toxicity_model(make_documents_df(spark, []), empty_labels),
        ).collect()
        == []
    )


def test_query_is_accurate_on_held_out_documents(spark):
    folder = get_data_folder("sf0.1")
    labels = dict(fetch_sql_rows(folder, "SELECT doc_id, toxic FROM labels"))
    result = query_toxicity(spark, folder).collect()
    assert [(len(result),)] == fetch_sql_rows(folder, "SELECT count(*) FROM documents")
    held_out_pairs = np.array(
        [
            (labels[row.doc_id], row.predicted)
            for row in result
            if row.held_out and row.doc_id in labels
        ]
    )
    y_true, y_pred = held_out_pairs.T.astype(bool)
    assert y_pred[y_true].mean() > 0.75 and y_pred[~y_true].mean() < 0.01
