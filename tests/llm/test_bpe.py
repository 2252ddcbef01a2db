"""Validate BPE encoding and decoding against the `tokenizers` library."""

import json
import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarnhouse.llm.bpe import (
    decode,
    encode,
    encode_texts,
    query_encodings,
    with_encoding,
)
from tarnhouse.llm.vocabulary import DEFAULT_FILE, Vocabulary
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_data_folder, fetch_sql_rows

BYTE_BPE_FILE = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *(
        "a",
        "aaa",
        "the",
        "ing",
        "The",
        "'s",
        "'LL",
        "'",
        "1",
        "23",
        "!",
        "...",
        "</w>",
        " ",
        " ",
        "  ",
        "\n",
        "\t",
    ),
    *(
        "é",
        "e\u0301",
        "\u0301",
        "İ",
        "ΟΔΟΣ",
        "ß",
        "中文",
        "😀",
        "½",
        "\xa0",
        "\x85",
        "\x1c",
        "\u2003",
        "\u200b",
        "\0",
    ),
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "\u1100\u1161",
        "\u0338",
    ),
]


def path_of(file_name):
    return Path(os.environ["TOKENIZER_DIR"]) / file_name


@pytest.fixture(scope="module", params=[DEFAULT_FILE, BYTE_BPE_FILE])
def both(request):
    return Vocabulary.load(path_of(request.param)), Tokenizer.from_file(
        str(path_of(request.param))
    )


def assert_same_token_ids(vocabulary_and_tokenizer, texts):
    vocabulary, tokenizer = vocabulary_and_tokenizer
    actual = encode_texts(pa.array(texts, pa.large_binary()), vocabulary).to_pylist()
    for text, ids, expected in zip(
        texts,
        actual,
        tokenizer.encode_batch(texts, add_special_tokens=False),
        strict=True,
    ):
        assert ids == expected.ids, ascii(text)


def test_encodes_random_combinations_of_edge_case_fragments(both):
    rng = random.Random(1)
    assert_same_token_ids(
        both,
        [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12)))
            for _ in range(10_000)
        ],
    )


def test_encodes_shared_prefixes_and_repeated_characters(both):
    rng = random.Random(2)
    stems = [token.removesuffix("</w>") for token in both[0].tokens if token.isascii()]
    words = ["".join(rng.choices(stems, k=3)) for _ in range(3000)]
    words += [chars * 70 for chars in ("a", "!", "ha", "-")]
    assert_same_token_ids(
        both, [word[:end] for word in words for end in range(len(word) + 1)]
    )


def test_encodes_characters_across_unicode_planes(both):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 37),
        *range(0xE000, 0x20000, 7),
        0x10FFFF,
    ]
    assert_same_token_ids(
        both, [f"A{chr(cp)}b {chr(cp)} !{chr(cp)}1" for cp in code_points]
    )


def test_encodes_and_decodes_edge_case_rows_in_spark(spark, both):
    vocabulary, tokenizer = both
    texts = [
        None,
        "",
        " \n",
        "Same",
        "Same",
        "a<|endoftext|>B 中",
        generate_text(1, 100_000),
        "x" * 50_000,
        " ".join(TEXT_FRAGMENTS),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts])
    )
    assert_conflicting_columns_preserved(with_encoding(docs_df, vocabulary))
    encoded_df = docs_df.select(
        "text", encode("text", vocabulary, slice_bytes=40).alias("ids")
    )
    rows = encoded_df.withColumn("decoded", decode("ids", vocabulary)).collect()
    assert to_multiset((row.text,) for row in rows) == to_multiset(
        (text,) for text in texts
    )
    for text, ids, decoded in rows:
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids
        assert decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_round_trip_is_lossless_except_for_normalization(spark, both):
    vocabulary = both[0]
    text = "Größe  中文\n😀 <|endoftext|>"
    [(decoded,)] = (
        make_documents_df(spark, [(1, text)])
        .select(decode(encode("text", vocabulary), vocabulary, True))
        .collect()
    )
    assert decoded == ("größe 中文 😀 <|endoftext|> " if vocabulary.folds else text)


def test_skips_unknown_ids_and_replaces_invalid_utf8(spark, both):
    vocabulary, tokenizer = both
    ids_df = make_documents_df(
        spark, [([320, None, -1, 10**6, 160],), (None,)], "ids array<int>"
    )
    assert to_multiset(ids_df.select(decode("ids", vocabulary))) == to_multiset(
        [(tokenizer.decode([320, 160]),), (None,)]
    )
    invalid_utf8_df = spark.range(1).select(
        encode(F.lit(b"a\xffb").cast("string"), vocabulary)
    )
    assert (
        invalid_utf8_df.first()[0]
        == tokenizer.encode("a\ufffdb", add_special_tokens=False).ids
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        with_encoding(make_documents_df(spark, []), Vocabulary.load()).collect() == []
    )


@pytest.mark.parametrize(
    "change",
    [
        lambda config: config["model"]["merges"].reverse(),
        lambda config: config["model"].update(dropout=0.1),
        lambda config: config.update(normalizer={"type": "NFKC"}),
        lambda config: config["added_tokens"][0].update(lstrip=True),
    ],
)
def test_rejects_unsupported_tokenizer_config(tmp_path, change):
    config = json.loads(path_of(DEFAULT_FILE).read_text())
    change(config)
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError):
        Vocabulary.load(tmp_path / "changed.json")


def test_query_encodings_matches_reference_on_sample_data(spark):
    folder = get_data_folder("sf0.01")
    tokenizer = Tokenizer.from_file(str(path_of(DEFAULT_FILE)))
    expected = []
    for doc_id, text in fetch_sql_rows(folder, "SELECT doc_id, text FROM documents"):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = (
            " ".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert to_multiset(query_encodings(spark, folder)) == to_multiset(expected)
