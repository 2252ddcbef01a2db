"""Demand forecasting: daily order line counts per territory."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.plans.gold import territory_lookup
from tarnhouse.plans.silver import SilverView
from tarnhouse.storage.scratch import materialize

BACKTEST_START = date(2022, 10, 1)

# All windows are whole weeks to keep weekdays aligned.
_YEAR_DAYS = 364
_LEVEL_DAYS = 56
_SEASON_DAYS = 28


def forecast_demand(
    sales: DataFrame, territory: DataFrame, start: date, days: int = 28
) -> DataFrame:
    """Return daily `predicted_lines` and any known `actual_lines` per territory for `days` days from `start`.

    A prediction is the product of the recent overall daily level, a day-of-week factor, a seasonal factor from
    the same weeks a year earlier, and the territory's share of the trailing year. Factors are pooled across
    territories to keep them stable for small ones. Only data before `start` is used for fitting.
    """
    daily = materialize(
        sales.groupBy("territory_key", "order_date").agg(F.count("*").alias("lines"))
    )
    territories = territory_lookup(territory).select("territory_key")
    history = daily.join(territories, "territory_key").withColumn(
        "age", F.datediff(F.lit(start), "order_date")
    )
    history = history.filter("age > 0")
    horizon = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead")

    age = F.col("age")
    lag = F.col("age") + F.col("ahead")
    year_total = _sum_lines_where(age <= _YEAR_DAYS)
    level = _sum_lines_where(age <= _LEVEL_DAYS) / F.least(
        F.max(age), F.lit(_LEVEL_DAYS)
    )
    weekday_factor = F.try_divide(
        7 * _sum_lines_where((age <= _YEAR_DAYS) & (lag % 7 == 0)), year_total
    )
    prior_level = (
        _sum_lines_where((age - _YEAR_DAYS).between(1, _LEVEL_DAYS)) / _LEVEL_DAYS
    )
    prior_demand = (
        _sum_lines_where(
            (lag - _YEAR_DAYS + _SEASON_DAYS // 2).between(1, _SEASON_DAYS)
        )
        / _SEASON_DAYS
    )
    seasonality = F.when(
        (F.max(age) >= _YEAR_DAYS + _LEVEL_DAYS) & (prior_level > 0),
        prior_demand / prior_level,
    ).otherwise(1.0)
    rates = history.select("age", "lines", horizon).groupBy("ahead")
    rates = rates.agg(
        F.try_divide(level * weekday_factor * seasonality, year_total).alias(
            "per_line_of_last_year"
        )
    )

    return (
        territories.join(
            history.groupBy("territory_key").agg(year_total.alias("last_year")),
            "territory_key",
            "left",
        )
        .select("territory_key", "last_year", horizon)
        .join(rates, "ahead", "left")
        .withColumn("order_date", F.date_add(F.lit(start), "ahead"))
        .join(daily, ["territory_key", "order_date"], "left")
        .selectExpr(
            "territory_key",
            "order_date AS forecast_date",
            "coalesce(lines, 0) AS actual_lines",
            "coalesce(last_year * per_line_of_last_year, 0) AS predicted_lines",
        )
    )


def query_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest a four-week forecast on a data folder, so the error can be measured against actuals."""
    silver = SilverView(spark, folder)
    return forecast_demand(
        silver.read("sales"), silver.read("territory"), BACKTEST_START
    )


def _sum_lines_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("lines")).otherwise(0))
