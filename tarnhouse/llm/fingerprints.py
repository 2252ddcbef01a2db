"""Weighted SimHash document fingerprints and Hamming radius search.

The search follows Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007. Each fingerprint is split into
radius + 3 blocks, so fingerprints within the radius match exactly on at least three. Each combination of three blocks
has a table with those blocks permuted to the front, and only fingerprints that share a prefix in a table are compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm.buckets import STRIPE_ROWS, CellBatch, map_cells, assign_tiles
from tarnhouse.llm.columns import bit_field
from tarnhouse.llm.text import TokenizedTexts, decode_utf8, map_texts, hash_strings
from tarnhouse.llm.voting import hamming_distances, majority_bits
from tarnhouse.storage.scratch import materialize

BITS = 64
RADIUS = 3
TERM_WORDS = 2
_LEADING_BLOCKS = 3
_MAX_RADIUS = 13
_TABLE_SHIFT = 48


def compute_simhash(text: Column | str, term_words: int = TERM_WORDS) -> Column:
    """Compute a text's SimHash as a bigint. It depends only on that text, so it can be stored and compared later.

    Terms are n-grams of `term_words` lowercased words. Each votes for the set bits of its hash and against the unset
    bits, with weight 1 + floor(log2(term frequency)) so that frequent terms don't dominate. Ties resolve to 0. A text
    shorter than one n-gram is treated as a single term, and null or whitespace-only text has fingerprint zero.
    """
    if term_words < 1:
        raise ValueError("a term needs at least one word")
    return map_texts(
        partial(_compute_fingerprints, term_words=term_words), text, "bigint"
    )


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS


def find_near_matches(
    probe_df: DataFrame,
    reference_df: DataFrame,
    radius: int = RADIUS,
    stripe_rows: int = STRIPE_ROWS,
) -> DataFrame:
    """Return one (`fingerprint`, `near`, `distance`) row per probe and reference fingerprint pair within `radius` bits.

    Both inputs must have a `fingerprint` column. Nulls are ignored and fingerprints are deduplicated.
    """
    tables = BlockTables(radius)

    def emit_matches(cells: CellBatch) -> Iterator[pa.RecordBatch]:
        for probe, neighbor, distance in tables.matches(cells):
            columns = {
                "fingerprint": cells["vertex"][probe],
                "near": cells["vertex"][neighbor],
            }
            yield pa.record_batch({**columns, "distance": distance.astype(np.int32)})

    cells_df = assign_tiles(
        tables.entries(_count_by_fingerprint(probe_df)),
        tables.entries(_count_by_fingerprint(reference_df)),
        stripe_rows,
    )
    return map_cells(
        cells_df.drop("count"),
        emit_matches,
        "fingerprint bigint, near bigint, distance int",
    )


def count_near_matches(
    df: DataFrame, radius: int = RADIUS, stripe_rows: int = STRIPE_ROWS
) -> DataFrame:
    """Return each distinct non-null `fingerprint` with `n_near`, the row count within `radius` minus one self-match.

    Matches are aggregated locally, so the pairs in a large cluster of near-duplicates are never materialized.
    """
    tables = BlockTables(radius)

    def emit_counts(cells: CellBatch) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(cells.rows), np.int64)
        for probe, neighbor, _ in tables.matches(cells):
            totals[probe] += cells["count"][neighbor]
        yield pa.record_batch(
            {"fingerprint": cells["vertex"][totals > 0], "matches": totals[totals > 0]}
        )

    entries_df = tables.entries(_count_by_fingerprint(df))
    partial_counts_df = map_cells(
        assign_tiles(entries_df, entries_df, stripe_rows),
        emit_counts,
        "fingerprint bigint, matches bigint",
    )
    return partial_counts_df.groupBy("fingerprint").agg(
        (F.sum("matches") - 1).alias("n_near")
    )


@dataclass(frozen=True)
class BlockTables:
    """Permuted lookup tables for a Hamming radius. Radius 3 gives 20 tables, each with a prefix of 31 to 33 bits."""

    radius: int

    def __post_init__(self):
        if not 0 <= self.radius <= _MAX_RADIUS:
            raise ValueError(f"the radius must be from 0 to {_MAX_RADIUS}")

    @cached_property
    def leading_blocks(self) -> list[tuple[tuple[int, int], ...]]:
        """The (start, end) bit ranges of the blocks that form each table's prefix."""
        num_blocks = self.radius + _LEADING_BLOCKS
        return list(
            combinations(
                pairwise(BITS * i // num_blocks for i in range(num_blocks + 1)),
                _LEADING_BLOCKS,
            )
        )

    def entries(self, fingerprints_df: DataFrame) -> DataFrame:
        """Replicate each row per table, with a `bucket` key built from the table index and the prefix of `vertex`."""
        buckets = []
        for table_index, blocks in enumerate(self.leading_blocks):
            prefix = F.lit(0).cast("bigint")
            for start, end in blocks:
                prefix = F.shiftleft(prefix, end - start).bitwiseOR(
                    bit_field("vertex", start, end - start)
                )
            buckets.append(prefix.bitwiseOR(F.lit(table_index << _TABLE_SHIFT)))
        return fingerprints_df.withColumn("bucket", F.explode(F.array(*buckets)))

    def matches(
        self, cells: CellBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield probe indices, member indices and distances for pairs within the radius.

        To avoid duplicates, each pair is emitted only for the first table in which it collides.
        """
        masks = np.array(
            [
                sum(2**end - 2**start for start, end in blocks)
                for blocks in self.leading_blocks
            ],
            np.uint64,
        )
        fingerprints = cells["vertex"]
        for probe, member in cells.probe_pairs():
            distance = hamming_distances(fingerprints[probe], fingerprints[member])
            matched = np.flatnonzero(distance <= self.radius)
            diff_bits = (
                fingerprints[probe[matched]] ^ fingerprints[member[matched]]
            ).view(np.uint64)
            first_table = ((diff_bits[:, None] & masks) == 0).argmax(axis=1)
            if (
                deduped := matched[
                    first_table
                    == (cells["bucket"][probe[matched]] >> _TABLE_SHIFT) % len(masks)
                ]
            ).size:
                yield probe[deduped], member[deduped], distance[deduped]


def _count_by_fingerprint(df: DataFrame) -> DataFrame:
    return materialize(
        df.filter("fingerprint IS NOT NULL")
        .groupBy(F.col("fingerprint").alias("vertex"))
        .count()
    )


def _compute_fingerprints(texts: pa.Array, term_words: int) -> pa.Array:
    strings = decode_utf8(texts)
    text_indices, hashes = TokenizedTexts(strings).grams(range(term_words))
    bounds = pairwise(np.searchsorted(text_indices, np.arange(len(strings) + 1)))
    votes = []
    for text, (start, end) in zip(strings, bounds, strict=True):
        terms = (
            hash_strings([text.lower().strip()])
            if start == end and text.strip()
            else hashes[start:end]
        )
        unique_terms, term_counts = np.unique(terms, return_counts=True)
        votes.append(np.repeat(unique_terms, np.frexp(term_counts)[1]))
    return pa.array(
        majority_bits(np.concatenate(votes), np.array(list(map(len, votes))))
    )
