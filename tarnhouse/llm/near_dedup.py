"""Detect near-duplicate documents by the SimHash of their word shingles, bucketing candidates by Golay-code keys."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tarnhouse.functions.names import unique_column_name
from tarnhouse.llm.buckets import STRIPE_ROWS, CellBatch
from tarnhouse.llm.columns import document_key, to_hex64
from tarnhouse.llm.components import EdgePredicate, cluster_bucket_members
from tarnhouse.llm.golay import fuzzy_keys, get_key_plans
from tarnhouse.llm.text import map_texts
from tarnhouse.llm.voting import hamming_distances, majority_bits
from tarnhouse.operators.skew import skew_join
from tarnhouse.sources.raw import read_table
from tarnhouse.storage.scratch import (
    materialize,
    materialize_and_measure,
    short_lived_shuffles,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def shingle_simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a bigint SimHash: the bits set in the XXH64 of more than half of the text's shingles, counting repeats.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with too few words forms a single
    shingle. Null texts and texts without words have fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), text, "bigint"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
    stripe_rows: int = STRIPE_ROWS,
) -> DataFrame:
    """Return the id, `fingerprint` and `component_id` of every row, including duplicate rows.

    Fingerprints within Hamming distance `max_distance` match, and `component_id` is the smallest id in the connected
    component. No match is missed. Null and empty texts are matched like any other. Null ids are ignored in the minimum,
    so `component_id` is null only if all ids in the component are null.
    """
    groups = _groups(docs, shingle_words, max_distance, doc_id, text, stripe_rows)
    component_ids = materialize(
        groups.groupBy("component").agg(F.min("document.id").alias("component_id"))
    )
    labelled = skew_join(groups, component_ids, ["component"], spread_by=["document"])
    return labelled.select(
        F.col("document.id").alias(doc_id), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
    stripe_rows: int = STRIPE_ROWS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per `find_near_duplicate_groups` group, choosing the smallest id.

    Ties on id are broken by a hash of the text. Any remaining ties are broken arbitrarily.
    """
    key_col = unique_column_name(docs.columns, "document")
    has_duplicates_col = unique_column_name(docs.columns, "repeated")
    groups = _groups(docs, shingle_words, max_distance, doc_id, text, stripe_rows)
    first_doc = F.min(
        F.struct(F.col("document.id").isNull(), "document", "count")
    ).alias("first")
    first_per_component = (
        groups.groupBy("component", "document")
        .count()
        .groupBy("component")
        .agg(first_doc)
    )
    representatives, any_duplicates = materialize_and_measure(
        first_per_component.select(
            F.col("first.document").alias(key_col),
            (F.col("first.count") > 1).alias(has_duplicates_col),
        ),
        F.bool_or(has_duplicates_col),
    )
    keyed = docs.withColumn(key_col, document_key(doc_id, text))
    deduplicated = keyed.join(
        representatives.filter(~F.col(has_duplicates_col)), key_col, "left_semi"
    )
    if any_duplicates:
        deduplicated = deduplicated.union(
            keyed.join(
                representatives.filter(F.col(has_duplicates_col)), key_col, "left_semi"
            ).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col)


def _groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    doc_id: str,
    text: str,
    stripe_rows: int,
) -> DataFrame:
    """Return each row's `document`, `fingerprint` and `component`. Fingerprints are deduplicated before the search."""
    plans = get_key_plans(max_distance)

    def compute_bucket_keys(fingerprints: pa.Array) -> pa.Array:
        return fuzzy_keys(fingerprints.to_numpy(), plans)

    def is_within_distance(
        cells: CellBatch, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        return (
            hamming_distances(cells["vertex"][left], cells["vertex"][right])
            <= max_distance
        )

    with short_lived_shuffles(docs.sparkSession):
        fingerprint = shingle_simhash(text, shingle_words).alias("vertex")
        doc_fingerprints = materialize(
            docs.select(document_key(doc_id, text).alias("document"), fingerprint)
        )
        distinct_fingerprints = materialize(
            doc_fingerprints.select("vertex").distinct()
        )
        bucket_members = distinct_fingerprints.withColumn(
            "bucket",
            F.explode(F.arrow_udf(compute_bucket_keys, "array<bigint>")("vertex")),
        )
        components = cluster_bucket_members(
            bucket_members, EdgePredicate(is_within_distance), stripe_rows
        )
    return skew_join(
        doc_fingerprints, components, ["vertex"], "left", ["document"]
    ).select(
        "document",
        F.col("vertex").alias("fingerprint"),
        F.coalesce("component", "vertex").alias("component"),
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes = []
    for text in texts.to_pylist():
        words = text.lower().split()
        shifted = (words[start:] for start in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted, strict=False))
        hashes.append(
            np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
        )
    return pa.array(
        majority_bits(np.concatenate(hashes), np.array(list(map(len, hashes))))
    )


def query_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document's id and fingerprint, and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", to_hex64("fingerprint"))
