import pytest

from tarnhouse.operators.compare import diff_rows, checksums_match
from tarnhouse.session import create_local_dataframe
from tests.support import to_multiset

SCHEMA = "a int, b int"
ROWS = [(1, None), (2, 2), (2, 2)]


def test_comparison_ignores_row_and_column_order(spark):
    left_df = create_local_dataframe(spark, ROWS, SCHEMA)
    right_df = create_local_dataframe(spark, ROWS[::-1], SCHEMA).select("b", "a")
    assert checksums_match(left_df, right_df)
    assert diff_rows(left_df, right_df).isEmpty()


@pytest.mark.parametrize(
    ("rows", "differences"),
    [
        ([(None, 1), (2, 2), (2, 2)], [(1, None, 1, 0), (None, 1, 0, 1)]),
        ([(1, None), (1, None), (2, 2)], [(1, None, 1, 2), (2, 2, 2, 1)]),
        ([], [(1, None, 1, 0), (2, 2, 2, 0)]),
    ],
)
def test_comparison_detects_different_null_positions_and_duplicate_counts(
    spark, rows, differences
):
    left_df = create_local_dataframe(spark, ROWS, SCHEMA)
    right_df = create_local_dataframe(spark, rows, SCHEMA)
    assert not checksums_match(left_df, right_df)
    assert to_multiset(diff_rows(left_df, right_df)) == to_multiset(differences)


def test_diff_rows_rejects_mismatched_types(spark):
    with pytest.raises(ValueError, match="columns differ"):
        diff_rows(
            create_local_dataframe(spark, ROWS, SCHEMA),
            create_local_dataframe(spark, ROWS, "a int, b bigint"),
        )
