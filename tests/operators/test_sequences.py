import random

import pytest
from pyspark.sql import functions as F

from tarnhouse.operators.sequences import (
    with_preceding_max,
    with_preceding_maxima,
    with_lead,
    with_preceding_values,
    with_lag,
    with_preceding_sums,
)
from tarnhouse.session import create_local_dataframe


def generate_skewed_events():
    """Generate two hot keys (one null) and many small groups. Values are sparse, so some slices are all null."""
    rng = random.Random(3)
    keys = ["hot"] * 12 + [None] * 6 + list("abcdefghijkl")
    return [
        (rng.choice(keys), position, rng.choice([None] * 9 + [position % 17 - 5]))
        for position in range(400)
    ]


def make_events_df(spark):
    return create_local_dataframe(
        spark, generate_skewed_events()[::-1], "key string, place int, value int"
    )


def get_preceding_values(grouped=True):
    rows = generate_skewed_events()
    return {
        position: [v for k, _, v in rows[:position] if k == key or not grouped]
        for key, position, _ in rows
    }


def collect_results(df):
    return dict(df.select("place", "found").collect())


@pytest.mark.parametrize("keys", [["key"], []])
def test_preceding_sums(any_size, keys):
    sums_df = with_preceding_sums(
        make_events_df(any_size), keys, ["place"], found=F.col("value")
    )
    assert collect_results(sums_df) == {
        position: sum(filter(None, values))
        for position, values in get_preceding_values(bool(keys)).items()
    }


def test_preceding_maxima_without_partition_keys(uncoalesced):
    maxima_df = with_preceding_maxima(
        make_events_df(uncoalesced),
        [],
        ["place"],
        most=F.col("value"),
        negated=-F.col("value"),
    )
    non_null_values = {
        position: [value for value in values if value is not None]
        for position, values in get_preceding_values(False).items()
    }
    assert collect_results(
        maxima_df.withColumn("found", F.array("most", -F.col("negated")))
    ) == {
        position: [max(values, default=None), min(values, default=None)]
        for position, values in non_null_values.items()
    }


def test_preceding_max(any_size):
    max_df = with_preceding_max(
        make_events_df(any_size), ["key"], ["place"], F.col("value"), "found"
    )
    assert collect_results(max_df) == {
        position: max((value for value in values if value is not None), default=None)
        for position, values in get_preceding_values().items()
    }


def test_preceding_values_span_multiple_slices(any_size):
    preceding_df = with_preceding_values(
        make_events_df(any_size), ["key"], ["place"], F.col("value"), "found", 70
    )
    assert collect_results(preceding_df) == {
        position: values[-70:] for position, values in get_preceding_values().items()
    }


def test_lag_and_lead_are_symmetric(any_size):
    expected_lag, last_seen = {}, {}
    for key, position, _ in generate_skewed_events():
        expected_lag[position], last_seen[key] = last_seen.get(key), position
    expected_lead = dict.fromkeys(expected_lag) | {
        previous: position
        for position, previous in expected_lag.items()
        if previous is not None
    }

    args = make_events_df(any_size), ["key"], ["place"], F.col("place"), "found"
    assert collect_results(with_lag(*args)) == expected_lag
    assert collect_results(with_lead(*args)) == expected_lead
