"""Approximate nearest neighbour search by cosine similarity, using a random projection forest.

The forest is fitted on a bounded sample and shipped to every executor. Each vector is indexed by its leaf in each tree,
each query probes its highest-priority leaves, and the candidates are reranked by exact cosine similarity. The number of
probes is calibrated against brute force, so the search is cheap on clustered vectors and keeps good recall on others.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnhouse.llm.buckets import STRIPE_ROWS, CellBatch, map_cells, assign_tiles
from tarnhouse.llm.forest import Forest
from tarnhouse.session import create_local_dataframe
from tarnhouse.sources.raw import read_table
from tarnhouse.storage.scratch import materialize_and_measure

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
# Rounding in matrix products varies by position, so they are only used to prefilter candidates, with this tolerance.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for approximate nearest neighbour search.

    The forest is fitted on at most `sample_rows` vectors. Leaves hold up to about `leaf_rows` vectors, or more if that
    would leave fewer than eight sampled vectors per leaf. Up to `trial_queries` queries are also run by brute force,
    and all queries probe as many leaves as are needed to reach the target `recall` on that ground truth.
    """

    trees: int = 8
    leaf_rows: int = 256
    sample_rows: int = 32_768
    trial_queries: int = 256
    recall: float = 0.96
    seed: int = 0
    stripe_rows: int = STRIPE_ROWS


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    config: SearchConfig = SearchConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, 1-based `rank`, `vec_id` and exact cosine `score`.

    A query gets fewer results only if there are fewer candidates. Ties are broken by the smaller id, and a query never
    matches its own id. Rows with the same id count as one item with their highest score. A row is ignored if its id is
    null, or if its vector is null, zero, has a null or non-finite component, or differs from the most common dimension.
    """
    if k < 1:
        raise ValueError("at least one neighbour must be asked for")
    query_df, corpus_df = (
        _filter_valid_vectors(df, id_col, vector_col) for df in (queries, vectors)
    )
    modal_dim = (
        corpus_df.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    dim_matches = F.size("vector") == (modal_dim.length if modal_dim else 0)
    query_df, num_queries = materialize_and_measure(
        query_df.filter(dim_matches).distinct(), F.count("*")
    )
    if not num_queries:
        return _select_top_k(
            create_local_dataframe(vectors.sparkSession, [], _MATCH_SCHEMA), k
        )

    # Among duplicates of a vector, only those with the smallest ids can appear in the top k.
    copy_no = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    eligible = (
        corpus_df.filter(dim_matches)
        .distinct()
        .withColumn("copy_no", copy_no)
        .filter(F.col("copy_no") <= k + 1)
    )
    indexed_df, num_rows = materialize_and_measure(
        eligible.drop("copy_no"), F.count("*")
    )

    sample = _l2_normalize(
        _collect_sample(indexed_df, config.sample_rows, config.seed)["vector"]
    )
    num_leaves = max(min(num_rows / config.leaf_rows, len(sample) / 8), 1)
    forest = Forest.fit(
        sample, config.trees, math.ceil(math.log2(num_leaves)), config.seed
    )
    trials = _collect_sample(query_df, config.trial_queries, config.seed)
    num_probes = _estimate_leaf_visits(forest, trials, indexed_df, k, config.recall)

    def assign_leaves(vectors: pa.Array) -> pa.Array:
        return pa.array(
            list(forest.leaves_of(_l2_normalize(vectors))), pa.list_(pa.int64())
        )

    def select_probe_leaves(vectors: pa.Array) -> pa.Array:
        leaf_ids = [
            np.array(forest.leaves_to_search(vec, num_probes, k + 1))
            for vec in _l2_normalize(vectors)
        ]
        return pa.array(leaf_ids, pa.list_(pa.int64()))

    probes, candidates = (
        df.withColumn("vertex", F.xxhash64("id", "vector")).withColumn(
            "bucket", F.explode(F.arrow_udf(leaf_fn, "array<bigint>")("vector"))
        )
        for df, leaf_fn in (
            (query_df, select_probe_leaves),
            (indexed_df, assign_leaves),
        )
    )
    cells = assign_tiles(probes, candidates, config.stripe_rows).drop("vertex")
    return _select_top_k(
        map_cells(cells, lambda batch: _rerank_candidates(batch, k), _MATCH_SCHEMA), k
    )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    projected = df.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    return projected.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda component: component != 0)
    )


def _collect_sample(df: DataFrame, max_rows: int, seed: int) -> pa.RecordBatch:
    sample_df = df.orderBy(F.xxhash64("id", "vector", F.lit(seed))).limit(max_rows)
    return pa.concat_batches(sample_df.toArrow().to_batches())


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to float64 and scale each by a power of two, which is exact, so squaring cannot overflow."""
    matrix = (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: pa.Array) -> np.ndarray:
    matrix = _rescale_vectors(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


class _ExactSearcher:
    """Exact top-k search over a batch with `id` and `vector` columns. Queries and candidates are row indices."""

    def __init__(self, batch: pa.RecordBatch, k: int):
        self._ids = batch["id"].to_numpy()
        self._matrix = _rescale_vectors(batch["vector"])
        self._count = k
        self._norms = np.linalg.norm(self._matrix, axis=1)
        self._pairs = [np.zeros((2, 0), np.int64)]

    def add(self, queries: np.ndarray, candidates: np.ndarray) -> None:
        """Accumulate the candidates that may be in each query's top k."""
        if len(queries) and len(candidates):
            cosines = self._matrix[queries] @ self._matrix[candidates].T
            cosines /= np.outer(self._norms[queries], self._norms[candidates])
            ids_differ = self._ids[queries, None] != self._ids[candidates]
            num_duplicates = len(candidates) - len(np.unique(self._ids[candidates]))
            cutoff_rank = min(self._count + num_duplicates, len(candidates))
            threshold = np.partition(
                np.where(ids_differ, cosines, -2), -cutoff_rank, axis=1
            )[:, -cutoff_rank, None]
            query_idx, match_idx = np.nonzero(
                ids_differ & (cosines >= threshold - _ROUNDING_TOLERANCE)
            )
            self._pairs.append(self._best(queries[query_idx], candidates[match_idx])[0])

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, candidate indices and exact cosine scores for each query's top k accumulated pairs."""
        pairs, scores = self._best(*np.concatenate(self._pairs, axis=1))
        return *pairs, scores

    def _best(
        self, query_idx: np.ndarray, match_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        chunks = np.array_split(
            np.stack([query_idx, match_idx]), len(query_idx) // 2**13 + 1, axis=1
        )
        products = np.concatenate(
            [
                (self._matrix[left] * self._matrix[right]).sum(axis=1)
                for left, right in chunks
            ]
        )
        scores = products / (self._norms[query_idx] * self._norms[match_idx])
        query_ids = self._ids[query_idx]
        match_ids = self._ids[match_idx]
        order = np.lexsort((-scores, match_ids, query_ids))
        is_new_pair = np.ones(len(order), bool)
        is_new_pair[1:] = (np.diff(query_ids[order]) != 0) | (
            np.diff(match_ids[order]) != 0
        )
        order = order[is_new_pair]
        order = order[np.lexsort((-scores[order], query_ids[order]))]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
            < self._count
        ]
        return np.stack([query_idx[top_k], match_idx[top_k]]), scores[top_k]


def _rerank_candidates(cells: CellBatch, k: int) -> Iterator[pa.RecordBatch]:
    searcher = _ExactSearcher(cells.rows, k)
    for start, end in pairwise(cells.bounds):
        is_probe = cells["is_probe"][start:end]
        searcher.add(
            start + np.flatnonzero(is_probe), start + np.flatnonzero(~is_probe)
        )
    query_idx, match_idx, scores = searcher.result()
    yield pa.record_batch(
        {
            "query_id": cells["id"][query_idx],
            "vec_id": cells["id"][match_idx],
            "score": scores,
        }
    )


def _select_top_k(matches: DataFrame, k: int, *extra_cols: str) -> DataFrame:
    deduped = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score"),
        *(F.max_by(name, F.struct("score", name)).alias(name) for name in extra_cols),
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return deduped.select(
        "query_id", rank.alias("rank"), "vec_id", "score", *extra_cols
    ).filter(F.col("rank") <= k)


def _estimate_leaf_visits(
    forest: Forest, trials: pa.RecordBatch, indexed_df: DataFrame, k: int, recall: float
) -> int:
    """Estimate how many leaves to probe for the trial queries to reach the target `recall`."""

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.concat_batches([trials.cast(batch.schema), batch])
            searcher = _ExactSearcher(rows, k)
            for candidates in np.array_split(
                np.arange(len(trials), len(rows)), len(batch) // STRIPE_ROWS + 1
            ):
                searcher.add(np.arange(len(trials)), candidates)
            query_idx, match_idx, scores = searcher.result()
            matches = {
                "query_id": rows["id"].take(query_idx),
                "vec_id": rows["id"].take(match_idx),
                "score": scores,
            }
            yield pa.record_batch(
                {
                    **matches,
                    "trial": query_idx,
                    "vector": rows["vector"].take(match_idx),
                }
            )

    schema = f"{_MATCH_SCHEMA}, trial bigint, vector {indexed_df.schema['vector'].dataType.simpleString()}"
    truth = _select_top_k(
        indexed_df.mapInArrow(search_brute_force, schema), k, "trial", "vector"
    ).toArrow()
    if not len(truth):
        return 1
    trial_ids = truth["trial"].to_numpy()
    leaf_ids = forest.leaves_of(_l2_normalize(truth["vector"].combine_chunks()))
    probes_needed = []
    for i, vec in enumerate(_l2_normalize(trials["vector"])):
        remaining, order = list(map(set, leaf_ids[trial_ids == i].tolist())), enumerate(
            forest.leaves_by_promise(vec)
        )
        while remaining:
            probe_idx, leaf = next(order)
            probes_needed += [probe_idx + 1 for leaves in remaining if leaf in leaves]
            remaining = [leaves for leaves in remaining if leaf not in leaves]
    return max(
        int(np.quantile(probes_needed, recall, method="higher")), len(forest.normals)
    )


def query_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(embeddings.filter("vec_id % 50 = 0"), embeddings)
