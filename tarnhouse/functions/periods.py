"""Calendar arithmetic on DATE and TIMESTAMP_NTZ columns, independent of the session time zone."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnhouse.functions.names import quoted


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(date_col, "month")


def month_name(date_col: Column | str) -> Column:
    """Return the full English month name."""
    return F.date_format(date_col, "MMMM")


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def week_index(ts_col: str) -> Column:
    """Return the number of whole weeks since 1970-01-01."""
    return F.floor(F.unix_date(F.col(ts_col).cast("date")) / 7)


def hour_start(ts_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.col(ts_col).cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(ts_col)
    )


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to a later `end`, truncated to whole seconds."""
    return (end - start).cast("bigint")


def date_in_filter(date_col: str, dates: Collection[date | None]) -> Column:
    """Build an IN predicate on a date column that supports data skipping. None in `dates` matches null dates."""
    literals = ",".join(f"DATE'{day.isoformat()}'" for day in dates if day is not None)
    predicate = (
        F.expr(f"{quoted(date_col)} IN ({literals})") if literals else F.lit(False)
    )
    return predicate | F.col(quoted(date_col)).isNull() if None in dates else predicate
