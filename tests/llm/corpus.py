"""Synthetic test data and single-node reference implementations of logic shared by several operators."""

import random
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.session import create_local_dataframe

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouäé"]

# Names that operators use for intermediate columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = [
    *(
        "address",
        "decision",
        "key",
        "stack",
        "leaf",
        "plan",
        "copies",
        "tokens",
        "document",
        "Lines",
        "line_numbers",
    ),
    *(
        "vertex",
        "bucket",
        "tile",
        "component",
        "count",
        "repeated",
        "id",
        "toxic",
        "feature",
        "vector",
        "_salt",
        "a.b",
    ),
]


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = tuple(SYLLABLES)
) -> str:
    """Generate synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def add_typos(text: str, num_typos: int, seed: int) -> str:
    """Return the text with `num_typos` randomly chosen characters overwritten."""
    rng, characters = random.Random(seed), list(text)
    for index in rng.sample(range(len(text)), num_typos):
        characters[index] = rng.choice("qwxyj")
    return "".join(characters)


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame with the rows spread across three partitions."""
    return create_local_dataframe(spark, rows, schema).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add passthrough columns that operators must preserve. They are maps, which Spark cannot hash or compare."""
    return df.select(
        "*",
        *(
            F.create_map(F.lit(name), F.lit(1)).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
        )
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    """Assert that each column from `with_conflicting_columns` appears once and is unchanged in every row."""
    assert len(set(df.columns)) == len(df.columns)
    rows = df.collect()
    assert rows and all(
        row[name] == {name: 1} for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def find_connected_components(
    vertices: Iterable[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict[Hashable, frozenset]:
    """Map each vertex to its connected component using brute-force pairwise comparison."""
    components = {vertex: frozenset([vertex]) for vertex in vertices}
    for left, right in combinations(components, 2):
        if right not in components[left] and has_edge(left, right):
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components


def to_signed_int64(value: int) -> int:
    """Convert an unsigned 64-bit integer to Spark's signed representation."""
    return value - 2**64 * (value >> 63)


def hamming_distance(left: int, right: int) -> int:
    """Return the Hamming distance between two signed or unsigned 64-bit integers."""
    return ((left ^ right) % 2**64).bit_count()


def levenshtein(left: str, right: str) -> int:
    """Compute the edit distance with the standard dynamic programming algorithm."""
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]
