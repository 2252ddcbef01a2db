"""Remove exact and near-duplicate lines, such as menus and notices, across the corpus.

Exact duplicates are merged before any comparison. Each distinct line gets a 192-bit SimHash of its character n-grams.
An exact search finds all pairs of close fingerprints among lines near enough in length to be similar, and assigns each
connected component to one bucket. Text is fetched only for lines with a candidate match, and is compared within each
bucket.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tarnhouse.functions.names import unique_column_name
from tarnhouse.functions.rows import evaluate_once
from tarnhouse.llm.buckets import STRIPE_ROWS, CellBatch
from tarnhouse.llm.columns import document_key
from tarnhouse.llm.components import EdgePredicate, cluster_bucket_members
from tarnhouse.llm.covering import cluster_by_hamming_distance
from tarnhouse.llm.edits import are_similar_batch
from tarnhouse.llm.text import (
    to_code_points,
    decode_utf8,
    map_texts,
    mix64,
    iter_text_slices,
)
from tarnhouse.llm.voting import BitCounter, hamming_distances
from tarnhouse.operators.conform import with_labels, union_by_name
from tarnhouse.sources.raw import read_table
from tarnhouse.storage.scratch import (
    discard_materialized,
    materialize,
    short_lived_shuffles,
)

# The columns that hold a line's fingerprint, 64 bits each.
FINGERPRINT_COLUMNS = ("bits_a", "bits_b", "bits_c")
# Each n-gram counts once regardless of position or frequency, so a few frequent ones can't give unrelated lines the
# same fingerprint. Very long lines share most short n-grams of their language, so when an n-gram occurs more than
# _MAX_REPEATS times in a line, the n-gram of the next size at each of its positions is also included.
_NGRAM_SIZES = (4, 8, 16)
_MAX_REPEATS = 6
_NGRAM_BITS = 20
_NGRAM_HASH_BASE = np.uint32(0x9E3779B1)
_BATCH_BYTES = 2**23
_SLICE_BYTES = 2**18
_MAX_BITS_PER_BLOCK = 11


@dataclass(frozen=True)
class LineMatchConfig:
    """Near-duplicate thresholds. Two distinct lines match if their fingerprints differ in at most `max_bits` bits and
    their edit similarity is at least `min_similarity`.

    The number of `blocks` affects only the cost of the search, never its result. More blocks need fewer but narrower
    keys, on which more unrelated lines collide: 32 bits take 1,276 keys of about 24 bits with 4 blocks, and 507
    keys of about 19 bits with 5. By default it is chosen from the number of lines of similar length.
    """

    blocks: int | None = None
    max_bits: int = 32
    min_similarity: float = 0.85

    def __post_init__(self):
        blocks = 4 if self.blocks is None else self.blocks
        if not 4 <= blocks <= 32:
            raise ValueError("the number of blocks must be from 4 to 32")
        if not 0 <= self.max_bits < _MAX_BITS_PER_BLOCK * blocks:
            raise ValueError(
                f"max_bits must be at least 0 and less than {_MAX_BITS_PER_BLOCK} times the blocks"
            )

    def screen(
        self, cells: CellBatch, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs whose fingerprints are within Hamming distance `max_bits`."""
        return (
            sum(
                hamming_distances(cells[column][left], cells[column][right])
                for column in FINGERPRINT_COLUMNS
            )
            <= self.max_bits
        )

    def confirm(
        self, cells: CellBatch, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs whose edit similarity is at least `min_similarity`."""
        row_indices, inverse = np.unique(
            np.concatenate([left, right]), return_inverse=True
        )
        texts = list(map(normalised, cells.rows["line"].take(row_indices).to_pylist()))
        return are_similar_batch(texts, *inverse.reshape(2, -1), self.min_similarity)


def normalised(line: str) -> str:
    """Normalize a line for comparison: lowercase it, trim it and collapse whitespace to single spaces."""
    line = line.lower().strip()
    return line if line.isprintable() and "  " not in line else " ".join(line.split())


def line_prints(lines: pa.Array) -> pa.StructArray:
    """Compute each normalized line's fingerprint, length (`chars`) and a `digest` to resolve fingerprint collisions."""
    texts = list(map(normalised, decode_utf8(lines)))
    ngrams, counts = _extract_distinct_ngrams(texts)
    columns = {
        "digest": np.array(
            [xxh3_64_intdigest(text.encode()) for text in texts], np.uint64
        ).view(np.int64)
    }
    columns["chars"] = np.array(list(map(len, texts)), np.int64)
    bit_counter = BitCounter(counts)
    # mix64 maps zero to zero, so the counter's zero padding is preserved.
    hashes = bit_counter.laid_out(ngrams)
    for column in FINGERPRINT_COLUMNS:
        hashes = mix64(hashes)
        columns[column] = bit_counter.majority(hashes)
    return pa.record_batch(columns).to_struct_array()


def dedup_lines(
    docs: DataFrame,
    match: LineMatchConfig = LineMatchConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
    removed: str = "lines_removed",
    stripe_rows: int = STRIPE_ROWS,
) -> DataFrame:
    """Return every row with duplicate lines removed from its text and their count in the `removed` column.

    Each connected component of equal or matching lines keeps only its first occurrence, ordered by id (nulls first),
    text hash and line number. Lines are split on line feeds. Blank lines are always kept, a null text stays null, and
    a text may become empty. Rows with the same id and text are treated as one document and get the same result.
    """
    documents = docs.select(
        document_key(doc_id, text).alias("document"), F.col(text).alias("text")
    )
    with short_lived_shuffles(docs.sparkSession):
        lines = materialize(_get_distinct_lines(documents))
        buckets = cluster_by_hamming_distance(
            lines,
            FINGERPRINT_COLUMNS,
            match.blocks,
            match.max_bits,
            size="chars",
            min_ratio=match.min_similarity,
        )
        candidates = materialize(lines.drop("chars").join(buckets, "vertex"))
        candidates_with_text = materialize(_with_line_text(candidates, documents))
        components = cluster_bucket_members(
            candidates_with_text,
            EdgePredicate(match.screen, match.confirm),
            stripe_rows,
        )
        lines_to_keep = materialize(
            _select_lines_to_keep(lines, candidates, components)
        )
    discard_materialized(lines, candidates, candidates_with_text)
    return _filter_document_lines(lines_to_keep, docs, doc_id, text, removed)


def _split_lines(text: str) -> Column:
    return F.split(text, "\n")


def _is_blank(line: Column) -> Column:
    # Fast path: most lines start with a visible ASCII character and need not be decoded for the regex.
    return ~(F.ascii(line).between(ord("!"), ord("~")) | line.rlike(r"(?U)\S"))


def _fingerprint_batch(lines: pa.Array) -> pa.StructArray:
    """Apply `line_prints` slice by slice, fingerprinting each distinct line only once."""
    # Allocate and free a large block so the C allocator reuses memory between slices instead of remapping it.
    np.empty(64 * _SLICE_BYTES, np.uint8)
    encoded = lines.dictionary_encode()
    fingerprints = [
        line_prints(text_slice)
        for text_slice in iter_text_slices(encoded.dictionary, _SLICE_BYTES)
    ]
    return pa.concat_arrays(fingerprints).take(encoded.indices)


def _extract_distinct_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-gram hashes that contribute to each text's SimHash, and their count per text."""
    padding = "\n" * (_NGRAM_SIZES[0] - 1)
    code_points = to_code_points(padding.join(["", *texts, ""]))
    lengths = np.array(list(map(len, texts))) + len(padding)
    # Keys pack the text index into the bits above the n-gram hash. 32-bit keys sort several times faster.
    key_prefixes = (
        np.arange(
            len(texts),
            dtype=np.uint32 if len(texts) <= 2 ** (32 - _NGRAM_BITS) else np.uint64,
        )
        << _NGRAM_BITS
    )
    ends = np.cumsum(lengths)
    hashes = np.zeros(ends[-1], np.uint32)
    for offset in range(_NGRAM_SIZES[0]):
        hashes += code_points[offset : offset + len(hashes)]
        hashes *= _NGRAM_HASH_BASE

    keys = np.repeat(key_prefixes, lengths) | hashes >> 32 - _NGRAM_BITS
    positions = np.arange(len(hashes))
    sorted_runs = [np.sort(keys)]
    for size, next_size in pairwise(_NGRAM_SIZES):
        frequent = _find_frequent_key_indices(keys, sorted_runs[-1])
        if not len(frequent):
            break
        positions = positions[frequent]
        hashes = hashes[frequent]
        text_indices = (keys[frequent] >> _NGRAM_BITS).astype(np.intp)
        line_ends = ends[text_indices]
        for offset in range(size, next_size):
            hashes = (
                hashes + code_points[np.minimum(positions + offset, line_ends)]
            ) * _NGRAM_HASH_BASE
        keys = key_prefixes[text_indices] | hashes >> 32 - _NGRAM_BITS
        sorted_runs.append(np.sort(keys))

    keys = _dedup_sorted(np.sort(np.concatenate(sorted_runs), kind="stable"))
    return keys & 2**_NGRAM_BITS - 1, np.diff(
        np.searchsorted(keys, key_prefixes), append=len(keys)
    )


def _dedup_sorted(sorted_keys: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [sorted_keys[:1], sorted_keys[1:].compress(sorted_keys[1:] != sorted_keys[:-1])]
    )


def _find_frequent_key_indices(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Return the indices of `keys` that occur more than `_MAX_REPEATS` times. `sorted_keys` must be `keys`, sorted."""
    frequent = _dedup_sorted(
        sorted_keys[_MAX_REPEATS:].compress(
            sorted_keys[_MAX_REPEATS:] == sorted_keys[:-_MAX_REPEATS]
        )
    )
    # Prefilter on a 16-bit hash of the keys, so that only a few need a binary search.
    is_candidate = np.zeros(2**16, bool)
    is_candidate[frequent.astype(np.uint16) ^ (frequent >> 16).astype(np.uint16)] = True
    candidates = np.flatnonzero(
        is_candidate.take((keys ^ keys >> 16).astype(np.uint16))
    )
    keys = keys[candidates]
    return candidates[
        frequent.take(np.searchsorted(frequent, keys), mode="clip") == keys
    ]


def _get_distinct_lines(documents: DataFrame) -> DataFrame:
    """Return each distinct line's `vertex` id, fingerprint and `first` occurrence. Materialize for stable ids."""
    occurrences = documents.select(
        "document", F.posexplode(_split_lines("text")).alias("line_no", "line")
    )
    schema = f"struct<{', '.join(f'{name}: bigint' for name in ('digest', 'chars', *FINGERPRINT_COLUMNS))}>"
    fingerprints = map_texts(_fingerprint_batch, "line", schema, _BATCH_BYTES)
    return (
        occurrences.filter(~_is_blank(F.col("line")))
        .select(
            F.struct("document", "line_no").alias("place"), fingerprints.alias("print")
        )
        .select("place", "print.*")
        .groupBy("digest", "chars", *FINGERPRINT_COLUMNS)
        .agg(F.min("place").alias("first"))
        .select(
            F.monotonically_increasing_id().alias("vertex"),
            "first",
            "chars",
            *FINGERPRINT_COLUMNS,
        )
    )


def _with_line_text(candidates: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one row per candidate with its text as `line`, even for duplicate documents. Split each document once."""
    candidates_by_doc = candidates.groupBy("first.document").agg(
        F.collect_list(
            F.struct("first.line_no", "vertex", "bucket", *FINGERPRINT_COLUMNS)
        ).alias("wanted")
    )
    split_docs = documents.join(candidates_by_doc, "document").select(
        "wanted", evaluate_once(_split_lines("text")).alias("lines")
    )
    candidates_with_text = F.transform(
        "wanted",
        lambda entry: entry.withField("line", F.get("lines", entry["line_no"])),
    )
    deduplicated = (
        split_docs.select(F.inline(candidates_with_text))
        .drop("line_no")
        .dropDuplicates(["vertex"])
    )
    return deduplicated.withColumn("line", F.make_valid_utf8("line"))


def _select_lines_to_keep(
    lines: DataFrame, candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the `line_numbers` to keep for each `document` that contains the first occurrence of a component."""
    with_components = candidates.join(components, "vertex", "left").select(
        "first", F.coalesce("component", "vertex").alias("component")
    )
    representatives = with_components.groupBy("component").agg(
        F.min("first").alias("first")
    )
    roles = {"distinct": lines, "listed": candidates, "leading": representatives}
    occurrences = union_by_name(
        with_labels(df.select("first.*"), role=role) for role, df in roles.items()
    )
    distinct_lines, candidate_lines, representative_lines = (
        F.collect_list(F.when(F.col("role") == role, F.col("line_no")))
        for role in roles
    )
    # Drop all near-duplicate candidates, then add back the first line of each component.
    return occurrences.groupBy("document").agg(
        F.concat(
            F.array_except(distinct_lines, candidate_lines), representative_lines
        ).alias("line_numbers")
    )


def _filter_document_lines(
    lines_to_keep: DataFrame, docs: DataFrame, doc_id: str, text: str, removed: str
) -> DataFrame:
    key_col, line_numbers_col, lines_col = (
        unique_column_name(docs.columns, name)
        for name in ("document", "line_numbers", "lines")
    )
    blank_line_numbers = F.array_compact(
        F.transform(lines_col, lambda line, line_no: F.when(_is_blank(line), line_no))
    )
    retained_line_numbers = F.sort_array(
        F.concat(F.coalesce(line_numbers_col, F.array()), blank_line_numbers)
    )
    output_columns = {
        text: F.array_join(
            F.transform(line_numbers_col, lambda line_no: F.get(lines_col, line_no)),
            "\n",
        ),
        removed: F.coalesce(
            F.array_size(lines_col) - F.array_size(line_numbers_col), F.lit(0)
        ),
    }
    return (
        docs.withColumn(key_col, document_key(doc_id, text))
        .join(lines_to_keep.toDF(key_col, line_numbers_col), key_col, "left")
        .withColumn(lines_col, _split_lines(text))
        .withColumn(line_numbers_col, retained_line_numbers)
        .withColumns(output_columns)
        .drop(key_col, line_numbers_col, lines_col)
    )


def query_deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier lines in the corpus removed."""
    return dedup_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "text", "lines_removed"
    )
