import pytest
from pyspark.sql import functions as F

from tarnhouse.operators.skew import is_hot_key, find_hot_keys, skew_join
from tarnhouse.session import create_local_dataframe
from tests.support import to_multiset, get_physical_plan


def make_skewed_join_inputs(spark):
    """Return facts skewed on keys 7 and null (a third each) and a dimension whose only odd key, 7, appears twice."""
    fact_df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )
    dimension_rows = [(key, "even") for key in range(0, 3000, 2)] + [
        (7, "one"),
        (7, "other"),
        (None, "none"),
    ]
    return fact_df, create_local_dataframe(
        spark, dimension_rows, "key int, label string"
    )


def test_find_hot_keys_returns_only_dominant_keys(uncoalesced):
    fact_df, _ = make_skewed_join_inputs(uncoalesced)
    hot_df = fact_df.filter(
        is_hot_key(["key"], find_hot_keys(fact_df, ["key"], ["id"]))
    )
    assert set(to_multiset(hot_df.select("key"))) == {(7,), (None,)}


def test_find_hot_keys_samples_large_table(spark):
    df = spark.range(3_000_000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    hot_key_hash = spark.sql("SELECT xxhash64(-1L)").first()[0]
    assert find_hot_keys(df, ["key"], ["id"]) == {
        hot_key_hash: pytest.approx(1 / 3, 0.05)
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(uncoalesced, how):
    fact_df, dimension_df = make_skewed_join_inputs(uncoalesced)
    assert to_multiset(skew_join(fact_df, dimension_df, ["key"], how)) == to_multiset(
        fact_df.join(dimension_df, "key", how)
    )


def test_skew_join_distributes_hot_keys_across_partitions(uncoalesced):
    joined_df = skew_join(*make_skewed_join_inputs(uncoalesced), ["key"], "left")
    key_partition_counts = to_multiset(joined_df.select("key", F.spark_partition_id()))
    for hot_key in (7, None):
        rows_per_partition = [
            row_count
            for (key, _), row_count in key_partition_counts.items()
            if key == hot_key
        ]
        assert max(rows_per_partition) < sum(rows_per_partition) / 3


def test_skew_join_distributes_duplicate_rows_across_partitions(uncoalesced):
    fact_df = uncoalesced.range(900_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 7, id + 10) AS key"
    )
    joined_df = skew_join(fact_df, uncoalesced.range(8).toDF("key"), ["key"])
    rows_per_partition = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == 300_000
    assert max(rows_per_partition) < sum(rows_per_partition) / 3


def test_skew_join_broadcasts_small_dimension_without_salting(spark):
    plan = get_physical_plan(skew_join(*make_skewed_join_inputs(spark), ["key"]))
    assert "BroadcastHashJoin" in plan and "salt" not in plan
