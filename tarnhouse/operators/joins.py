"""Deduplication of incoming rows against existing data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.names import quoted
from tarnhouse.functions.rows import row_hash
from tarnhouse.operators.skew import fits_broadcast


def distinct_anti_join(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row for each key in `df` that is not in `existing_df`, using null-safe equality.

    A single aggregation performs both the deduplication and the anti join, and combines duplicates before the shuffle.
    If `df` is small and `existing_df` is large, a semi join on key hashes filters it first to avoid a full shuffle.
    """
    if not fits_broadcast(existing_df):
        key_hashes = df.select(row_hash(keys).alias("_hash"))
        if fits_broadcast(key_hashes):
            existing_df = existing_df.join(
                key_hashes, row_hash(keys) == F.col("_hash"), "left_semi"
            )

    key_columns = list(map(quoted, keys))
    value_aggs = [
        F.expr(f"first({quoted(name)}) AS {quoted(name)}")
        for name in df.columns
        if name not in keys
    ]
    return (
        df.selectExpr("*", "false AS _seen")
        .unionByName(
            existing_df.selectExpr(*key_columns, "true AS _seen"),
            allowMissingColumns=True,
        )
        .groupBy(*key_columns)
        .agg(F.expr("bool_or(_seen) AS _seen"), *value_aggs)
        .filter("NOT _seen")
        .selectExpr(*map(quoted, df.columns))
    )
