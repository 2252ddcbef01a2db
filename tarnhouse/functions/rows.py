"""Row-level column expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnhouse.functions.names import quoted


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash of the columns. Unlike Spark's built-in hash, it distinguishes (null, 1) from (1, null)."""
    hash_args = ", ".join(f"{quoted(name)}, {quoted(name)} IS NULL" for name in columns)
    return F.expr(f"xxhash64({int(seed)}L, {hash_args})")


def hash_bucket(key: str, num_buckets: int) -> Column:
    """Return the zero-based hash bucket for a key."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets))


def count_null_columns(columns: Sequence[str]) -> Column:
    """Count how many of the given columns are null in each row."""
    return F.expr(" + ".join(f"bigint({quoted(name)} IS NULL)" for name in columns))


def evaluate_once(expr: Column | str) -> Column:
    """Wrap an expensive `withColumn` expression so that Spark doesn't inline it into every filter on that column."""
    return F.explode(F.array(expr))
