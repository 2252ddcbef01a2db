from tarnhouse.operators.sampling import stratified_sample
from tests.support import to_multiset


def make_population_df(spark):
    stratum_expr = "CASE WHEN id < 1 THEN 'one' WHEN id < 11 THEN 'ten' WHEN id < 22 THEN NULL ELSE 'hot' END AS stratum"
    return spark.range(20_022).selectExpr(stratum_expr, "id")


def test_stratum_sample_sizes_are_proportional_and_rounded_up(any_size):
    sample = stratified_sample(
        make_population_df(any_size), ["stratum"], 10, seed=1
    ).collect()
    sample_sizes = to_multiset((row.stratum, row.stratum_rows) for row in sample)
    assert sample_sizes == {
        ("one", 1): 1,
        ("ten", 10): 1,
        (None, 11): 2,
        ("hot", 20_000): 2000,
    }
    assert len({row.id for row in sample}) == len(sample)
    assert 900 < sum(row.id > 10_022 for row in sample) < 1100


def test_sample_depends_on_seed_but_not_partitioning(spark):
    population_df = make_population_df(spark)
    baseline_sample = to_multiset(
        stratified_sample(population_df, ["stratum"], 100, seed=1)
    )
    assert (
        to_multiset(
            stratified_sample(population_df.repartition(5), ["stratum"], 100, seed=1)
        )
        == baseline_sample
    )
    assert (
        to_multiset(stratified_sample(population_df, ["stratum"], 100, seed=2))
        != baseline_sample
    )


def test_sample_ignores_duplicate_rows(spark):
    population_df = make_population_df(spark)
    duplicated_df = population_df.union(population_df.filter("id < 5000"))
    assert to_multiset(
        stratified_sample(duplicated_df, ["stratum"], 100, 1)
    ) == to_multiset(stratified_sample(population_df, ["stratum"], 100, 1))
