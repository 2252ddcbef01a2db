import random
import statistics
from datetime import date, timedelta

from tarnhouse.operators.ranking import with_weighted_median, with_quantile_scores
from tarnhouse.session import create_local_dataframe


def test_quantile_scores_use_fraction_of_strictly_smaller_values(any_size):
    rng = random.Random(2)
    amounts = [rng.choice([0, 0, 0, rng.randrange(-9, 90)]) for _ in range(203)]
    days = [date(2021, 1, 1) + timedelta(rng.randrange(60)) for _ in amounts]
    df = create_local_dataframe(any_size, zip(amounts, days), "amount int, day date")

    scored_rows = with_quantile_scores(
        df, {"amount_score": "amount", "day_score": "day"}, 5
    ).collect()
    assert len(scored_rows) == 203
    for row in scored_rows:
        assert (
            row.amount_score
            == 1 + 5 * sum(other < row.amount for other in amounts) // 203
        )
        assert row.day_score == 1 + 5 * sum(other < row.day for other in days) // 203


def test_weighted_median_matches_median_of_expanded_values(spark):
    groups = {
        "odd": {1: 2, 5: 1},
        "even": {1: 2, 4: 1, 9: 1},
        "single": {-3: 4},
        None: {2**31 - 2: 1, 2**31 - 1: 1},
    }
    rows = [
        (group, *bucket)
        for group, counts in groups.items()
        for bucket in counts.items()
    ]
    histogram_df = create_local_dataframe(
        spark, rows, "group string, value int, weight bigint"
    )

    medians_df = with_weighted_median(
        histogram_df, ["group"], "value", "weight", "median"
    ).select("group", "median")
    assert dict(medians_df.collect()) == {
        group: statistics.median(
            value for value, weight in counts.items() for _ in range(weight)
        )
        for group, counts in groups.items()
    }
