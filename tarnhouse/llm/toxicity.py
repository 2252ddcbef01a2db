"""Toxicity classifier: logistic regression over hashed unigrams, bigrams and skip-grams, trained with FTRL-Proximal.

The optimizer follows McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013. Per-feature learning rates
let the model learn a rare insult from a few examples, and L1 regularization keeps the weights of uninformative
features at exactly zero. Shards of the training set are fitted in parallel and their weights averaged.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.llm.columns import in_fold
from tarnhouse.llm.text import TokenizedTexts, decode_utf8, map_texts, iter_text_slices
from tarnhouse.sources.raw import read_table
from tarnhouse.storage.scratch import (
    discard_materialized,
    materialize_and_measure,
    short_lived_shuffles,
)

THRESHOLD = 0.7
MAX_EXAMPLES = 60_000
SHARD_EXAMPLES = 12_000
SHARD_BYTES = 48 * 2**20

# Maps each n-gram type's word offsets to its feature value when present.
NGRAM_WEIGHTS = {(0,): 1.0, (0, 1): 0.5, (0, 2): 0.5, (0, 3): 0.5}
# Each n-gram type has its own hash range, so the many word pairs don't collide with unigrams.
_HASH_BITS = 20
BIAS_INDEX = len(NGRAM_WEIGHTS) << _HASH_BITS
_NGRAM_WEIGHT_ARRAY = np.array(list(NGRAM_WEIGHTS.values()))
# Above this word count, feature values scale with the inverse square root of the length.
_LENGTH_NORM_WORDS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero feature weights, shipped to every executor. There are at most BIAS_INDEX + 1, usually a few thousand."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, text_col: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null or empty text is scored on the bias alone."""
        return map_texts(self._scores, text_col, "double")

    @cached_property
    def _dense(self) -> np.ndarray:
        dense = np.zeros(BIAS_INDEX + 1, np.float32)
        dense[self.features] = self.weights
        return dense

    def _scores(self, texts: pa.Array) -> pa.Array:
        tokenized = TokenizedTexts(decode_utf8(texts))
        text_idx, features = _extract_features(tokenized)
        has_weight = self._dense[features] != 0
        text_idx, features = _dedup_features(text_idx[has_weight], features[has_weight])
        sums = np.bincount(
            text_idx,
            self._dense[features] * _NGRAM_WEIGHT_ARRAY[features >> _HASH_BITS],
            len(texts),
        )
        return pa.array(
            _sigmoid(
                sums * _length_norm_factors(tokenized) + float(self._dense[BIAS_INDEX])
            )
        )


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer. A feature's learning rate is alpha / (beta + sqrt(sum of its squared gradients)).

    Each shard is trained for about `updates` steps, capped at `max_epochs` epochs. Toxic examples are the minority
    class, so they are weighted by `toxic_weight`.
    """

    alpha: float = 6.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.001
    toxic_weight: float = 3.0
    updates: int = 50_000
    max_epochs: int = 20
    seed: int = 0

    def learn(
        self, examples: Sequence[tuple[np.ndarray, float]], labels: Sequence[bool]
    ) -> np.ndarray:
        """Train on (distinct feature indices, scale) examples and return the dense weight vector."""
        z = np.zeros(BIAS_INDEX + 1, np.float32)
        grad_norm = np.zeros(BIAS_INDEX + 1, np.float32)
        rng = np.random.default_rng(self.seed)
        for _ in range(min(math.ceil(self.updates / len(examples)), self.max_epochs)):
            for i in rng.permutation(len(examples)):
                ngram_features, scale = examples[i]
                features = np.append(ngram_features, BIAS_INDEX)
                values = np.append(
                    _NGRAM_WEIGHT_ARRAY[ngram_features >> _HASH_BITS] * scale, 1.0
                )
                prev_z = z[features]
                prev_norm = grad_norm[features]
                weights = self._weights(prev_z, prev_norm)
                prediction = _sigmoid((weights * values).sum())
                gradients = values * (
                    self.toxic_weight * (prediction - 1) if labels[i] else prediction
                )
                grad_norm[features] = new_norm = np.sqrt(prev_norm**2 + gradients**2)
                z[features] = (
                    prev_z + gradients - (new_norm - prev_norm) / self.alpha * weights
                )
        return self._weights(z, grad_norm)

    def _weights(self, z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        """Compute the closed-form weights. Each is zero until its adjusted gradient sum `z` satisfies |z| > `l1`."""
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + grad_norm) / self.alpha + self.l2
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    optimizer: Ftrl = Ftrl(),
    max_examples: int = MAX_EXAMPLES,
    shard_examples: int = SHARD_EXAMPLES,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train on the full text of at most `max_examples` labelled documents, sampled by a hash of their id.

    `labels` has `id_col` and a `label_col` that is 1 or true for toxic. Null ids and labels are ignored. An id with
    multiple labels is toxic if any of them is, and an id with multiple texts uses the first in sort order. Null text
    is treated as empty. With no training examples, all weights are zero and every text scores 0.5.
    """
    valid = labels.select(
        F.col(id_col).alias("id"), (F.col(label_col).cast("int") > 0).alias("toxic")
    ).dropna()
    sample = (
        valid.groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(sample), "id"
    )

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            shard = pa.concat_batches(buffered).sort_by("id")
            weights = optimizer.learn(
                list(_iter_examples(shard["text"])), shard["toxic"].to_pylist()
            )
            yield pa.record_batch(
                {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
            )

    with short_lived_shuffles(docs.sparkSession):
        min_shards = F.greatest(
            F.count("*") / shard_examples,
            F.sum(F.octet_length("text")) / SHARD_BYTES,
            F.lit(1),
        )
        examples, num_shards = materialize_and_measure(
            texts.groupBy("id", "toxic").agg(F.min("text").alias("text")),
            F.ceil(min_shards),
        )
        sharded = examples.repartitionById(
            num_shards, F.pmod(F.hash("id", F.lit(optimizer.seed)), F.lit(num_shards))
        )
        shard_weights = sharded.mapInArrow(train_shard, "feature bigint, weight float")
        averaged = (
            shard_weights.groupBy("feature")
            .agg((F.sum("weight") / num_shards).alias("weight"))
            .toArrow()
        )
    discard_materialized(examples)
    return ToxicityModel(
        averaged["feature"].to_numpy(), averaged["weight"].to_numpy().astype(np.float32)
    )


def drop_toxic(
    df: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows with a toxicity score below `threshold`, unchanged."""
    return df.filter(model.score(text_col) < threshold)


def _extract_features(tokenized: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hashed feature index of every n-gram."""
    text_idx, hashes = zip(*map(tokenized.grams, NGRAM_WEIGHTS), strict=True)
    features = [
        (values >> 64 - _HASH_BITS).view(np.int64) + (i << _HASH_BITS)
        for i, values in enumerate(hashes)
    ]
    return np.concatenate(text_idx), np.concatenate(features)


def _dedup_features(
    text_idx: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(text_idx * BIAS_INDEX + features)
    return np.divmod(keys[np.diff(keys, prepend=-1) != 0], BIAS_INDEX)


def _length_norm_factors(tokenized: TokenizedTexts) -> np.ndarray:
    return np.sqrt(
        _LENGTH_NORM_WORDS / np.maximum(tokenized.counts, _LENGTH_NORM_WORDS)
    )


def _iter_examples(texts: pa.Array) -> Iterator[tuple[np.ndarray, float]]:
    for batch in iter_text_slices(texts):
        tokenized = TokenizedTexts(decode_utf8(batch))
        text_idx, features = _dedup_features(*_extract_features(tokenized))
        features_by_text = np.split(
            features.astype(np.int32),
            np.searchsorted(text_idx, np.arange(1, len(batch))),
        )
        yield from zip(features_by_text, _length_norm_factors(tokenized), strict=True)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


def query_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the labels of the `held_out` third."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 1, 3)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
