from tarnhouse.operators.profile import (
    approximate_profile,
    column_profile,
    null_profile,
    table_profile,
)
from tarnhouse.session import create_local_dataframe
from tests.support import to_multiset


def table(spark):
    rows = [
        ("a", ["x, y"]),
        ("a", ["x, y"]),
        ("A", ["x", "y"]),
        ("", None),
        (None, None),
        (None, None),
    ]
    return create_local_dataframe(spark, rows, "`odd.name` string, count array<string>")


def test_distinct_row_count_includes_rows_with_nulls(spark):
    assert to_multiset(table_profile(table(spark))) == to_multiset([(6, 2, 4, 5)])
    assert to_multiset(table_profile(table(spark).limit(0))) == to_multiset(
        [(0, 0, 0, 0)]
    )


def test_null_profile(spark):
    expected = [("odd.name", 1, 6, 2, "string"), ("count", 2, 6, 3, "array<string>")]
    assert to_multiset(null_profile(table(spark))) == to_multiset(expected)


def test_column_profile_distinguishes_values_with_same_string_representation(spark):
    expected = [("t", "odd.name", 1, 6, 2, 3, 2), ("t", "count", 2, 6, 3, 2, 2)]
    assert to_multiset(column_profile({"t": table(spark)})) == to_multiset(expected)


def test_approximate_profile_is_exact_at_low_cardinality(spark):
    assert to_multiset(approximate_profile(table(spark))) == to_multiset(
        [("odd.name", 6, 2, 3), ("count", 6, 3, 2), ("*", 6, 5, 4)]
    )
