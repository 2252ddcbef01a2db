"""Running totals and lag/lead values over ordered groups of any size.

A window function processes each group in a single task. Here only non-skewed groups use a plain window. Hot-key
groups, and the single group of a global ordering, are range-partitioned into normal-sized slices. Each slice is
processed independently and then combined with a one-row aggregate of the preceding slices.

In all functions `order` must uniquely identify the rows within a group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tarnhouse.operators.skew import is_hot_key, find_hot_keys
from tarnhouse.storage.scratch import materialize

_VALUE = "_value"
_SLICE = "_slice"


def with_preceding_sums(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **values: Column
) -> DataFrame:
    """Add a column per named value with its sum over the group's preceding rows; 0 for the first row."""

    def preceding_sums(struct_col: Column, window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.struct(
            *(
                F.coalesce(F.sum(struct_col[name]).over(frame), F.lit(0)).alias(name)
                for name in values
            )
        )

    def combine_sums(left: Column, right: Column) -> Column:
        return F.struct(
            *(
                (left[name] + F.coalesce(right[name], F.lit(0))).alias(name)
                for name in values
            )
        )

    packed_df = df.withColumn(
        _VALUE, F.struct(*(value.alias(name) for name, value in values.items()))
    )
    return _aggregate_preceding_rows(
        packed_df, keys, order, "_totals", preceding_sums, combine_sums
    ).select(*df.columns, "_totals.*")


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the maximum non-null `value` over the group's preceding rows. The basis of an as-of join."""

    def preceding_max(value_col: Column, window: WindowSpec) -> Column:
        return F.max(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return _aggregate_preceding_rows(
        df.withColumn(_VALUE, value), keys, order, output_col, preceding_max, F.greatest
    )


def with_preceding_maxima(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **values: Column
) -> DataFrame:
    """Like `with_preceding_max`, but add a column for each named value in a single pass."""

    def preceding_maxima(struct_col: Column, window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.struct(
            *(F.max(struct_col[name]).over(frame).alias(name) for name in values)
        )

    def combine_maxima(left: Column, right: Column) -> Column:
        return F.struct(
            *(F.greatest(left[name], right[name]).alias(name) for name in values)
        )

    packed_df = df.withColumn(
        _VALUE, F.struct(*(value.alias(name) for name, value in values.items()))
    )
    return _aggregate_preceding_rows(
        packed_df, keys, order, "_maxima", preceding_maxima, combine_maxima
    ).select(*df.columns, "_maxima.*")


def with_preceding_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_col: str,
    count: int,
    descending: bool = False,
) -> DataFrame:
    """Add `output_col`, an array of `value` from up to `count` immediately preceding rows, earliest first."""

    def tail(array_col: Column) -> Column:
        return F.reverse(F.slice(F.reverse(array_col), 1, count))

    def collect_preceding(array_col: Column, window: WindowSpec) -> Column:
        lags = (F.lag(array_col, offset).over(window) for offset in range(count, 0, -1))
        return tail(F.concat(*(F.coalesce(lag, F.array()) for lag in lags)))

    packed_df = df.withColumn(_VALUE, F.array(value))
    return _aggregate_preceding_rows(
        packed_df,
        keys,
        order,
        output_col,
        collect_preceding,
        lambda a, b: tail(F.concat(a, b)),
        descending,
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the previous row's `value`; null for the group's first row."""
    return with_preceding_values(df, keys, order, value, output_col, 1).withColumn(
        output_col, F.get(output_col, 0)
    )


def with_lead(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the next row's `value`; null for the group's last row."""
    return with_preceding_values(
        df, keys, order, value, output_col, 1, descending=True
    ).withColumn(output_col, F.get(output_col, 0))


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    window_agg: Callable[[Column, WindowSpec], Column],
    combine: Callable[[Column, Column], Column],
    descending: bool = False,
) -> DataFrame:
    """Aggregate each row's preceding values. `combine` must be associative; `window_agg` applies it over a window."""
    sort_cols = [F.desc(column) if descending else F.asc(column) for column in order]

    def apply_window(subset_df: DataFrame, *partition_cols: str) -> DataFrame:
        return subset_df.withColumn(
            output_col,
            window_agg(
                F.col(_VALUE), Window.partitionBy(*partition_cols).orderBy(*sort_cols)
            ),
        )

    def apply_sliced_window(subset_df: DataFrame) -> DataFrame:
        # Range boundaries are sampled, so materialize the slices to keep them identical for both uses below.
        slice_id = F.struct(F.spark_partition_id().alias("_number"), *keys)
        sliced_df = apply_window(
            materialize(
                subset_df.repartitionByRange(*keys, *sort_cols).withColumn(
                    _SLICE, slice_id
                )
            ),
            _SLICE,
        )
        last_by = F.min_by if descending else F.max_by
        slice_agg = last_by(combine(F.col(output_col), F.col(_VALUE)), F.struct(*order))
        partition_cols = [f"{_SLICE}.{key}" for key in keys]
        prefix_agg = window_agg(
            F.col("summary"),
            Window.partitionBy(*partition_cols).orderBy(f"{_SLICE}._number"),
        )
        prefix_df = (
            sliced_df.groupBy(_SLICE)
            .agg(slice_agg.alias("summary"))
            .select(_SLICE, prefix_agg.alias("_carried"))
        )
        combined_df = sliced_df.join(prefix_df, _SLICE).withColumn(
            output_col, combine(F.col("_carried"), F.col(output_col))
        )
        return combined_df.select(*subset_df.columns, output_col)

    if not keys:
        return apply_sliced_window(df).drop(_VALUE)
    hot_keys = find_hot_keys(df, keys, order)
    if not hot_keys:
        return apply_window(df, *keys).drop(_VALUE)
    is_hot = is_hot_key(keys, hot_keys)
    return (
        apply_window(df.filter(~is_hot), *keys)
        .unionByName(apply_sliced_window(df.filter(is_hot)))
        .drop(_VALUE)
    )
