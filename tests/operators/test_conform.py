from datetime import date

import pytest

from tarnhouse.operators.conform import (
    align_types,
    latest_per_key,
    standardize_column_names,
    union_by_name,
)
from tarnhouse.operators.joins import distinct_anti_join
from tarnhouse.session import create_local_dataframe
from tests.support import to_multiset, get_physical_plan


def test_union_after_type_alignment_preserves_values(spark):
    date_df = create_local_dataframe(
        spark, [(1, date(2020, 1, 2))], "key int, day date"
    )
    string_df = create_local_dataframe(
        spark, [("bad", 2**40)], "day string, key bigint"
    )
    assert to_multiset(union_by_name(align_types([date_df, string_df]))) == to_multiset(
        [(1, "2020-01-02"), (2**40, "bad")]
    )


def test_align_types_formats_numbers_consistently_across_source_types(spark):
    dfs = [
        spark.sql(f"SELECT {value} AS key")
        for value in ("1", "1.0D", "'1'", "12345678.0D", "2.5D")
    ]
    assert to_multiset(union_by_name(align_types(dfs))) == {
        ("1",): 3,
        ("12345678",): 1,
        ("2.5",): 1,
    }


def test_standardize_column_names_rejects_collisions(spark):
    with pytest.raises(ValueError, match="spelling"):
        standardize_column_names(spark.sql("SELECT 1 AS OrderDate, 2 AS order_date"))


def test_latest_per_key_keeps_entire_row_and_treats_null_as_earliest(spark):
    rows = [
        ("a", None, 9, "old"),
        ("a", 1, 1, "older"),
        ("a", 1, 2, None),
        (None, None, 1, "only"),
    ]
    versions_df = create_local_dataframe(
        spark, rows, "key string, time int, id int, value string"
    )
    assert to_multiset(
        latest_per_key(versions_df, ["key"], ["time", "id"])
    ) == to_multiset(rows[2:])


def test_distinct_anti_join_is_null_safe(any_size):
    incoming_df = create_local_dataframe(
        any_size,
        [(1, None, "x"), (None, 1, "y"), (None, 1, "y")],
        "a int, b int, value string",
    )
    existing_df = create_local_dataframe(any_size, [(1, None), (5, 5)], "a int, b int")
    assert to_multiset(
        distinct_anti_join(incoming_df, existing_df, ["a", "b"])
    ) == to_multiset([(None, 1, "y")])


def test_distinct_anti_join_broadcasts_small_batch_to_prefilter_history(spark):
    batch_df = create_local_dataframe(spark, [[5], [-5], [None]], "id bigint")
    unmatched_df = distinct_anti_join(batch_df, spark.range(3_000_000), ["id"])
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(unmatched_df)
    assert to_multiset(unmatched_df) == to_multiset([(-5,), (None,)])
