"""End-to-end tests for the corpus pipeline. The edge-case documents and the toxic term in them are synthetic."""

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from tarnhouse.sources.raw import read_table
from tarnhouse.storage.scratch import materialize
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_data_folder, fetch_sql_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, toxic int"


def collect_stage_results(spark, folder):
    docs_df = read_table(spark, folder, "documents")
    results = {}
    for name, stage in STAGES:
        results[name] = materialize(stage(spark, docs_df, folder))
        assert name == "bpe" or results[name].dtypes == docs_df.dtypes
        docs_df = results[name]
    return results


def write_corpus_folder(path, docs_df, labels_df):
    docs_df.write.parquet(f"{path}/documents.parquet")
    labels_df.write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_applies_its_transformation(spark):
    folder = get_data_folder("sf0.01")
    results = collect_stage_results(spark, folder)
    ids = {
        name: [row.doc_id for row in df.select("doc_id").collect()]
        for name, df in results.items()
    }
    labels = fetch_sql_rows(folder, "SELECT doc_id, toxic FROM labels")
    assert sum(
        (doc_id in ids["toxicity"]) == bool(toxic) for doc_id, toxic in labels
    ) <= 0.02 * len(labels)

    lines_df = (
        results["line_dedup"]
        .select(F.explode(F.split("text", "\n")).alias("line"))
        .filter("line != ''")
    )
    assert (
        sorted(ids["line_dedup"]) == sorted(ids["toxicity"])
        and lines_df.count() == lines_df.distinct().count()
    )
    assert results["line_dedup"].filter("n_chars != length(text)").isEmpty()
    assert (
        results["near_dedup"].select("text").distinct().count()
        == len(ids["near_dedup"])
        < len(ids["line_dedup"])
    )
    assert set(ids["mixing"]) < set(ids["near_dedup"]) and len(
        set(ids["mixing"])
    ) < len(ids["mixing"])
    assert sorted(ids["bpe"]) == sorted(ids["mixing"])
    assert to_multiset(run(spark, folder).drop("token_ids")) == to_multiset(
        results["bpe"].drop("token_ids")
    )


def test_pipeline_handles_edge_case_rows_and_preserves_extra_columns(
    as_if_large, tmp_path
):
    rows = [
        (doc_id, generate_text(doc_id, 30) + " grobnik" * (doc_id % 2), "en", "src1", 0)
        for doc_id in range(100)
    ]
    rows += [
        (None, None, None, None, None),
        (100, "", "de", None, 0),
        (101, generate_text(1000, 50_000), None, "src9", None),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(as_if_large, rows * 2, DOCUMENTS_SCHEMA)
    )
    extra_columns = {"epoch": F.lit("own"), "lines_removed": F.lit("own")}
    labels_df = make_documents_df(
        as_if_large,
        [(None, None), *((doc_id, doc_id % 2) for doc_id in range(100))],
        LABELS_SCHEMA,
    )
    results = collect_stage_results(
        as_if_large,
        write_corpus_folder(tmp_path, docs_df.withColumns(extra_columns), labels_df),
    )
    assert to_multiset(results["near_dedup"].select("doc_id")) == to_multiset(
        (doc_id,) for doc_id in [*range(0, 100, 2), 100, 101]
    )
    assert_conflicting_columns_preserved(results["bpe"])
    assert set(to_multiset(results["bpe"].select(*extra_columns))) == {("own", "own")}


def test_empty_input_returns_no_rows(spark, tmp_path):
    folder = write_corpus_folder(
        tmp_path,
        make_documents_df(spark, [], DOCUMENTS_SCHEMA),
        make_documents_df(spark, [], LABELS_SCHEMA),
    )
    assert run(spark, folder).collect() == []
