"""Operators for conforming tables to a common schema and grain."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tarnhouse.functions.names import quoted, snake_case
from tarnhouse.functions.parsing import read_whole_number

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}


def standardize_column_names(df: DataFrame) -> DataFrame:
    """Convert all column names to snake case."""
    names = [snake_case(name) for name in df.columns]
    if len(set(names)) < len(names):
        raise ValueError(f"two of the columns {df.columns} differ only in spelling")
    return df if names == df.columns else df.toDF(*names)


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> None:
    """Raise a ValueError listing any required columns missing from `table`."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"{table} lacks the columns {missing}")


def safe_cast(value: Column, source_type: str, target_type: str) -> Column:
    """Cast `value` from `source_type` to `target_type`, returning null if the cast fails.

    Whole numbers are normalized across types: the string '2.0' casts to the integer 2, and the double 2.0 to '2'.
    """
    if source_type == "string" and target_type in _INTEGER_TYPES:
        return read_whole_number(value, target_type)
    if source_type in ("float", "double") and target_type == "string":
        int_value = value.try_cast("bigint")
        return F.when(int_value == value, int_value.cast("string")).otherwise(
            value.cast("string")
        )
    return value.try_cast(target_type)


def cast_columns(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast columns whose type differs from `target_types`. Values that can't be cast become null."""
    mismatched = {
        name: dtype
        for name, dtype in df.dtypes
        if target_types.get(name, dtype) != dtype
    }
    casts = {
        name: safe_cast(F.col(quoted(name)), dtype, target_types[name])
        for name, dtype in mismatched.items()
    }
    return df.withColumns(casts) if casts else df


def decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double.

    Use this as the last step of a report: money is summed as decimals so that totals don't depend on row order.
    """
    return cast_columns(
        df,
        {
            field.name: "double"
            for field in df.schema
            if isinstance(field.dataType, DecimalType)
        },
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. A missing column raises an error."""
    return reduce(DataFrame.unionByName, dfs)


def align_types(dfs: Sequence[DataFrame]) -> list[DataFrame]:
    """Losslessly widen conflicting column types across DataFrames: bigint for mixed integers, otherwise string.

    Without this, a union in ANSI mode would coerce strings to numbers or dates and fail on the first malformed value.
    """
    column_types = defaultdict(set)
    for df in dfs:
        for name, dtype in df.dtypes:
            column_types[name].add(dtype)
    widened = {
        name: "bigint" if types <= _INTEGER_TYPES else "string"
        for name, types in column_types.items()
        if len(types) > 1
    }
    return [cast_columns(df, widened) for df in dfs]


def with_labels(df: DataFrame, **labels: str | int) -> DataFrame:
    """Prepend literal columns that identify each input of a union."""
    return df.select(*(F.lit(value).alias(name) for name, value in labels.items()), "*")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by `order_by`, treating nulls as earliest.

    Uses an aggregate rather than a window, so each task shuffles only one row per key, even for hot keys.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("last")
    return df.groupBy(*keys).agg(latest).select(*keys, "last.*")


def sum_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns per key, preserving their names and types."""
    measures = [field for field in df.schema if field.name not in keys]
    return df.groupBy(*keys).agg(
        *(
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in measures
        )
    )
