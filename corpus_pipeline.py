"""Pipeline that turns raw documents into a tokenized training mixture.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. `sf_dir` contains the
`documents` (doc_id, text, lang, source, n_chars) and `labels` (doc_id, toxic) tables. All stages except the last
preserve their input columns. See each operator for how it handles nulls, empty texts, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.names import unique_column_name
from tarnhouse.llm.bpe import with_encoding
from tarnhouse.llm.line_dedup import dedup_lines
from tarnhouse.llm.mixing import default_levels, sample_mixture, word_count
from tarnhouse.llm.near_dedup import drop_near_duplicates
from tarnhouse.llm.toxicity import drop_toxic, fit_toxicity_model
from tarnhouse.llm.vocabulary import Vocabulary
from tarnhouse.sources.raw import read_table
from tarnhouse.storage.scratch import (
    discard_materialized,
    materialize,
    short_lived_shuffles,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop every document it flags. No-op without labels."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near-duplicate lines and recompute `n_chars`. A document's text may become empty."""
    removed_col = unique_column_name(docs.columns, "lines_removed")
    deduped_df = dedup_lines(docs, removed=removed_col).drop(removed_col)
    return deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster. Null and empty texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the default mixture with the input word count as the budget. Documents appear once per sampled epoch."""
    epoch_col = unique_column_name(docs.columns, "epoch")
    return sample_mixture(docs, default_levels(), word_count(), epoch=epoch_col).drop(
        epoch_col
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with token ids, the token count, and digests of the ids and the decoded text."""
    return with_encoding(docs, Vocabulary.load()).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    with short_lived_shuffles(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
            discard_materialized(*previous_outputs)
            previous_outputs = [docs]
    return docs
