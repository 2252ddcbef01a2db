"""Null-safe comparison of two tables as multisets of rows, ignoring row and column order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.names import quoted
from tarnhouse.functions.rows import row_hash

_IN_FIRST = "_in_first"


def diff_rows(first_df: DataFrame, second_df: DataFrame) -> DataFrame:
    """Return the rows whose counts differ between the two DataFrames, with `first_count` and `second_count`."""
    in_first = F.col(_IN_FIRST)
    return (
        _union_with_source_flag(first_df, second_df)
        .groupBy(*map(quoted, first_df.columns))
        .agg(
            F.count_if(in_first).alias("first_count"),
            F.count_if(~in_first).alias("second_count"),
        )
        .filter(F.col("first_count") != F.col("second_count"))
    )


def checksums_match(first_df: DataFrame, second_df: DataFrame) -> bool:
    """Return whether the row counts and row hash sums match. Scans each input once without shuffling its rows."""
    sign = F.when(F.col(_IN_FIRST), 1).otherwise(-1)
    signed_hash = sign * row_hash(first_df.columns).cast("decimal(20,0)")
    count_diff, hash_diff = (
        _union_with_source_flag(first_df, second_df)
        .agg(F.sum(sign), F.sum(signed_hash))
        .first()
    )
    return not count_diff and not hash_diff


def _union_with_source_flag(first_df: DataFrame, second_df: DataFrame) -> DataFrame:
    schema_diff = set(first_df.dtypes) ^ set(second_df.dtypes)
    if schema_diff:
        raise ValueError(f"the tables' columns differ: {sorted(schema_diff)}")
    return first_df.withColumn(_IN_FIRST, F.lit(True)).unionByName(
        second_df.withColumn(_IN_FIRST, F.lit(False))
    )
