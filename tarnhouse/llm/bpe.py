"""BPE encoding and decoding of full texts, matching the output of the `tokenizers` library.

Texts are encoded within their partitions, without a shuffle. Each task reads several megabytes at a time, deduplicates
the words, encodes them with a trie, and reassembles the documents from each word's token ids.
"""

from array import array
from collections.abc import Iterable
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.llm.text import decode_utf8, map_texts
from tarnhouse.llm.trie import TrieEncoder
from tarnhouse.llm.vocabulary import Vocabulary
from tarnhouse.sources.raw import read_table

# Larger slices re-encode fewer words but use more memory: about ten times the slice size.
SLICE_BYTES = 12 * 2**20
# Number of words per trie. Words are sorted first so that adjacent words share the longest prefixes.
_TRIE_WORDS = 4096
# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"


def encode(
    text: Column | str, vocabulary: Vocabulary, slice_bytes: int = SLICE_BYTES
) -> Column:
    """Encode text as token ids, without added tokens, truncation or padding. Null or empty text yields no ids.

    Special tokens in the text map to their own ids. Invalid UTF-8 bytes are read as the replacement character.
    """
    return map_texts(
        partial(encode_texts, vocabulary=vocabulary), text, "array<int>", slice_bytes
    )


def encoded_length(
    text: Column | str, vocabulary: Vocabulary, slice_bytes: int = SLICE_BYTES
) -> Column:
    """Count the tokens that `encode` produces, without returning the ids to Spark."""

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pc.list_value_length(encode_texts(texts, vocabulary)).cast(pa.int64())

    return map_texts(count_tokens, text, "bigint", slice_bytes)


def decode(
    token_ids: Column | str, vocabulary: Vocabulary, readable: bool = False
) -> Column:
    """Decode token ids to text, including special tokens. Null and unknown ids are skipped; a null array returns null.

    If the vocabulary has no decoder, the result is the space-separated token strings. Set `readable` to get the
    decoded text instead, with a space after each word.
    """
    as_text = readable or vocabulary.restores_bytes
    pieces = (
        [vocabulary.bytes_of(token).hex() for token in vocabulary.tokens]
        if as_text
        else vocabulary.tokens
    )
    # Passing Spark one long literal is much faster than one literal per token. No piece contains a space.
    piece_lookup = F.split(F.lit(" ".join(pieces)), " ")
    tokens = F.transform(token_ids, lambda token_id: F.get(piece_lookup, token_id))
    return (
        F.make_valid_utf8(F.unhex(F.array_join(tokens, "")).cast("string"))
        if as_text
        else F.array_join(tokens, " ")
    )


def with_encoding(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add `token_ids`, `n_tokens` and two digests for comparing the output with another tokenizer's.

    `ids_sha256` hashes the space-separated decimal ids, and `decoded_sha256` hashes the output of `decode`.
    """
    summary_cols = {
        "n_tokens": F.array_size("token_ids").cast("bigint"),
        "ids_sha256": F.sha2(
            F.array_join(F.col("token_ids").cast("array<string>"), " "), 256
        ),
        "decoded_sha256": F.sha2(decode("token_ids", vocabulary), 256),
    }
    return docs.withColumn("token_ids", encode(text_col, vocabulary)).withColumns(
        summary_cols
    )


def encode_texts(texts: pa.LargeBinaryArray, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode a slice of texts. Each distinct chunk and word is processed once in Python; the rest runs in Arrow."""
    chunks, chunk_offsets = _split_into_chunks(texts, vocabulary)
    chunk_dict = chunks.dictionary_encode()
    word_to_index: dict[bytes | int, int] = {}
    chunk_words = _to_list_array(
        [
            word_to_index.setdefault(word, len(word_to_index))
            for word in vocabulary.words(chunk)
        ]
        for chunk in decode_utf8(chunk_dict.dictionary)
    )

    special_ids = [word for word in word_to_index if isinstance(word, int)]
    words = sorted(word for word in word_to_index if isinstance(word, bytes))
    encodings = chain.from_iterable(
        map(TrieEncoder(vocabulary).encode, batched(words, _TRIE_WORDS))
    )
    word_token_ids = _to_list_array(
        chain(([special_id] for special_id in special_ids), encodings)
    )
    word_positions = np.argsort(
        np.fromiter(map(word_to_index.get, chain(special_ids, words)), np.int64)
    )

    chunk_token_ids = _concat_lists(
        word_token_ids.take(word_positions).take(chunk_words.values),
        chunk_words.offsets,
    )
    return _concat_lists(chunk_token_ids.take(chunk_dict.indices), chunk_offsets)


def _split_into_chunks(
    texts: pa.LargeBinaryArray, vocabulary: Vocabulary
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that directly precedes a word. Return the chunks and each text's chunk offsets.

    No word spans a split point, so chunks can be encoded independently.
    """
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)[: text_offsets[-1]]
    starts_word = np.ones(256, bool)
    starts_word[
        [
            *_WHITESPACE_LEAD_BYTES,
            *(special.encode()[0] for special in vocabulary.specials),
        ]
    ] = False

    is_split = np.zeros(len(data) + 1, bool)
    space_positions = np.flatnonzero(data[:-1] == ord(" "))
    is_split[space_positions] = starts_word[data[1:][space_positions]]
    is_split[text_offsets] = True
    splits = np.flatnonzero(is_split)
    chunks = pa.Array.from_buffers(
        pa.large_binary(), len(splits) - 1, [None, pa.py_buffer(splits), data_buffer]
    )
    return chunks, np.searchsorted(splits, text_offsets)


def _to_list_array(lists: Iterable[list[int]]) -> pa.ListArray:
    values, offsets = array("i"), array("i", [0])
    for items in lists:
        values.fromlist(items)
        offsets.append(len(values))
    return pa.ListArray.from_arrays(
        np.array(offsets, np.int32), np.array(values, np.int32)
    )


def _concat_lists(
    lists: pa.ListArray, group_offsets: pa.Array | np.ndarray
) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive `group_offsets`."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def query_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    encoded = with_encoding(read_table(spark, folder, "documents"), Vocabulary.load())
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
