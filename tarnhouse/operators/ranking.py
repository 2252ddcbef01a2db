"""Exact order statistics over tables of any size, computed from value histograms instead of sorted rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tarnhouse.operators.sequences import with_preceding_sums


def with_quantile_scores(
    df: DataFrame, score_columns: Mapping[str, str], num_quantiles: int
) -> DataFrame:
    """Score non-null numbers or dates from 1 to `num_quantiles` by the fraction of rows with a strictly smaller value.

    `score_columns` maps each output column to its input column. Only each quantile's lower bound is collected,
    and scores are assigned by comparing against those bounds. `df` is read three times, so it should be materialized.
    """

    def to_decimal(name: str) -> Column:
        value = (
            F.unix_date(name)
            if isinstance(df.schema[name].dataType, DateType)
            else F.col(name)
        )
        return value.cast("decimal(38,6)")

    values = [to_decimal(name) for name in score_columns.values()]
    unpivoted = df.select(F.posexplode(F.array(*values)).alias("measure", "value"))
    histogram = unpivoted.groupBy("measure", "value").count()
    lower_bounds = (
        with_preceding_sums(histogram, ["measure"], ["value"], smaller=F.col("count"))
        .groupBy(
            "measure",
            F.expr(
                f"int(1 + {num_quantiles} * smaller DIV {max(df.count(), 1)})"
            ).alias("level"),
        )
        .agg(F.min("value").alias("start"))
        .collect()
    )
    score_exprs = dict.fromkeys(score_columns, F.lit(1))
    for measure_index, quantile, lower_bound in sorted(lower_bounds):
        name = list(score_columns)[measure_index]
        score_exprs[name] = F.when(
            values[measure_index] >= lower_bound, quantile
        ).otherwise(score_exprs[name])
    return df.withColumns(score_exprs)


def with_weighted_median(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Add each group's exact median of `value_col`, where a row represents `weight_col` observations.

    A group has one row per distinct value, regardless of its number of observations.
    """
    group_window = Window.partitionBy(*keys)
    twice_cumulative_weight = 2 * F.sum(weight_col).over(
        group_window.orderBy(value_col)
    )
    total_weight = F.sum(weight_col).over(group_window)
    value = F.col(value_col).cast("double")
    median_candidates = {
        "_from_lower": F.when(twice_cumulative_weight >= total_weight, value),
        "_from_upper": F.when(twice_cumulative_weight > total_weight, value),
    }
    median = (
        F.min("_from_lower").over(group_window)
        + F.min("_from_upper").over(group_window)
    ) / 2
    return (
        histogram.withColumns(median_candidates)
        .withColumn(output_col, median)
        .drop(*median_candidates)
    )
