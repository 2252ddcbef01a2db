from datetime import date, datetime

from pyspark.sql import functions as F

from tarnhouse.functions.periods import (
    hour_start,
    date_in_filter,
    whole_seconds_between,
)
from tarnhouse.session import create_local_dataframe
from tests.support import to_multiset


def test_timestamp_functions_ignore_dst_gap(as_if_large):
    timestamps = [
        (datetime(2023, 3, 12, 1, 30), datetime(2023, 3, 12, 2, 30, 0, 999999))
    ]
    df = create_local_dataframe(
        as_if_large, timestamps, "start timestamp_ntz, end timestamp_ntz"
    )
    result_df = df.select(
        hour_start("end"), whole_seconds_between(F.col("start"), F.col("end"))
    )
    assert to_multiset(result_df) == to_multiset([(datetime(2023, 3, 12, 2), 3600)])


def test_date_in_filter_supports_null_dates(spark):
    first_day = date(2021, 1, 1)
    second_day = date(2021, 1, 2)
    df = create_local_dataframe(spark, [[first_day], [second_day], [None]], "day date")
    assert to_multiset(
        df.filter(date_in_filter("day", [first_day, None]))
    ) == to_multiset([(first_day,), (None,)])
    assert to_multiset(df.filter(date_in_filter("day", [second_day]))) == to_multiset(
        [(second_day,)]
    )
    assert df.filter(date_in_filter("day", [])).isEmpty()
