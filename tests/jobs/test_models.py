"""Evaluate the models on held-out data and check that they return valid predictions for edge cases."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tarnhouse.models import categories, demand, repurchase, segments
from tarnhouse.plans.silver import PRODUCT_CTE, SALES_CTE, SilverView
from tarnhouse.session import create_local_dataframe
from tests.support import to_multiset, get_data_folder, fetch_sql_rows

CUTOFF = date(2022, 7, 1)
DATED_SALES_SQL = f"WITH {SALES_CTE} SELECT * FROM sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL"


def get_purchases(folder, date_filter):
    sql = f"""SELECT customer_key, product_key FROM ({DATED_SALES_SQL}) SEMI JOIN raw_product USING (product_key)
        WHERE {date_filter}"""
    products_by_customer = defaultdict(set)
    for customer, product in fetch_sql_rows(folder, sql):
        products_by_customer[customer].add(product)
    return products_by_customer


def compute_roc_auc(scores, labels):
    score_diffs = scores[labels][:, None] - scores[~labels]
    return np.mean(score_diffs > 0) + np.mean(score_diffs == 0) / 2


@pytest.mark.parametrize(
    "query",
    [
        demand.query_demand_forecast,
        segments.query_segments,
        repurchase.query_repurchase_propensity,
        categories.query_category_suggestions,
    ],
)
def test_empty_input_returns_no_predictions(spark, empty_folder, ahead, query):
    assert ahead(lambda query: query(spark, empty_folder).collect()) == []


def test_forecast_beats_seasonal_naive_baseline(spark):
    folder = get_data_folder("sf0.01")
    line_counts = to_multiset(
        fetch_sql_rows(
            folder, f"WITH {SALES_CTE} SELECT territory_key, order_date FROM sales"
        )
    )
    forecast = demand.query_demand_forecast(spark, folder).collect()
    assert len(forecast) == 13 * 28

    error = naive_error = 0
    for territory, day, actual, predicted in forecast:
        assert actual == line_counts[territory, day] and predicted >= 0
        lag_weeks = 1 + (day - demand.BACKTEST_START).days // 7
        naive_error += abs(
            line_counts[territory, day - timedelta(weeks=lag_weeks)] - actual
        )
        error += abs(predicted - actual)
    assert error <= 0.95 * naive_error
    actual_total = sum(row.actual_lines for row in forecast)
    assert sum(row.predicted_lines for row in forecast) == pytest.approx(
        actual_total, 0.35
    )


def test_forecast_captures_weekly_seasonality_without_leakage(spark):
    start = date(2022, 10, 1)
    saturday_rows = [(1, start - timedelta(weeks=weeks)) for weeks in range(1, 70)] * 3
    ignored_rows = [(1, start + timedelta(1))] * 50 + [
        (1, None),
        (None, start - timedelta(1)),
        (99, start - timedelta(1)),
    ]
    sales_df = create_local_dataframe(
        spark, saturday_rows + ignored_rows, "territory_key bigint, order_date date"
    )
    territory_df = spark.range(1, 3).selectExpr(
        "id AS sales_territory_key", "'' AS region", "'' AS country", "'' AS continent"
    )

    forecast = demand.forecast_demand(sales_df, territory_df, start, days=7).collect()
    assert len(forecast) == 14
    assert {
        row[:2]: row.predicted_lines for row in forecast if row.predicted_lines
    } == {(1, start): pytest.approx(3)}


def test_segmentation_converges_to_compact_clusters(spark):
    pdf = segments.query_segments(spark, get_data_folder("sf0.01")).toPandas()
    features = np.column_stack(
        [pdf.recency_days, np.log(pdf.order_days), np.log1p(pdf.product_count)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.segment_no) == set(range(5))

    centroids = np.array(
        [features[pdf.segment_no == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == pdf.segment_no) >= 0.95
    assert (
        squared_distances[np.arange(len(pdf)), pdf.segment_no].sum()
        <= 0.3 * (features**2).sum()
    )
    assert centroids[:, 1].argmax() == 0


def test_every_customer_has_features_and_segment(spark, awkward_folder):
    sql = f"""SELECT customer_key, max(max(order_date)) OVER () - max(order_date), count(DISTINCT order_date),
        count(DISTINCT product_key) FROM ({DATED_SALES_SQL}) GROUP BY customer_key"""
    segments_df = segments.query_segments(spark, awkward_folder).where(
        "segment_no BETWEEN 0 AND 4"
    )
    assert to_multiset(segments_df.drop("segment_no")) == to_multiset(
        fetch_sql_rows(awkward_folder, sql)
    )


def test_customers_with_identical_features_share_segment_and_probability(spark):
    sales_df = spark.range(3).selectExpr(
        "id AS customer_key",
        "DATE'2021-01-05' AS order_date",
        "bigint(NULL) AS product_key",
    )
    assert to_multiset(segments.segment_customers(sales_df).drop("customer_key")) == {
        (0, 1, 0, 0): 3
    }
    assert to_multiset(
        repurchase.predict_repurchase_propensity(sales_df, CUTOFF).select("probability")
    ) == {(0,): 3}


def test_one_segment_per_distinct_feature_vector_when_fewer_than_k(spark):
    sales_df = spark.range(9).selectExpr(
        "id AS customer_key",
        "date_add('2021-01-05', int(id % 3)) AS order_date",
        "1L AS product_key",
    )
    segment_counts = to_multiset(
        segments.segment_customers(sales_df).select("recency_days", "segment_no")
    )
    assert sorted(segment_counts.values()) == [3, 3, 3]
    assert {segment_no for _, segment_no in segment_counts} == {0, 1, 2}


def test_repurchase_model_meets_auc_and_brier_score_thresholds(spark):
    pdf = repurchase.query_repurchase_propensity(
        spark, get_data_folder("sf0.01")
    ).toPandas()
    labels = pdf.bought_again.to_numpy()
    probabilities = pdf.probability.to_numpy()
    recency_auc = compute_roc_auc(-pdf.recency_days.to_numpy(), labels)
    assert compute_roc_auc(probabilities, labels) >= recency_auc - 0.03
    assert np.mean((probabilities - labels) ** 2) <= 0.8 * labels.var()


def test_post_cutoff_orders_set_label_without_leaking_into_probability(
    spark, awkward_folder
):
    sql = f"""SELECT customer_key, DATE '{CUTOFF}' - max(order_date) FILTER (order_date < '{CUTOFF}') AS recency,
        bool_or(order_date BETWEEN '{CUTOFF}' AND '2022-12-31')
        FROM ({DATED_SALES_SQL}) GROUP BY customer_key HAVING recency IS NOT NULL"""
    sales_df = SilverView(spark, awkward_folder).read("sales")
    scores_df = repurchase.predict_repurchase_propensity(sales_df, CUTOFF)
    assert to_multiset(
        scores_df.where("probability BETWEEN 0 AND 1").drop("probability")
    ) == to_multiset(fetch_sql_rows(awkward_folder, sql))

    pre_cutoff_scores_df = repurchase.predict_repurchase_propensity(
        sales_df.where(sales_df.order_date < CUTOFF), CUTOFF
    )
    with_future, without_future = (
        dict(df.select("customer_key", "probability").collect())
        for df in (scores_df, pre_cutoff_scores_df)
    )
    assert with_future == pytest.approx(without_future)


def test_category_suggestion_uses_text_from_all_rows_per_product(spark):
    rows = [
        (key, *(("tent", None, "Camping") if key % 4 else ("saddle", None, "Cycling")))
        for key in range(40)
    ]
    rows += [(99, "saddle", None, None), (99, "1234567890 1234567890", "-", None)]
    schema = "product_key bigint, product_name string, product_description string, category_name string"
    suggestions_df = categories.suggest_categories(
        create_local_dataframe(spark, rows, schema)
    )
    assert (
        suggestions_df.where("product_key = 99").first().suggested_category == "Cycling"
    )


def test_category_suggestions_meet_holdout_accuracy_threshold(spark):
    pdf = categories.query_category_suggestions(
        spark, get_data_folder("sf0.01")
    ).toPandas()
    holdout_pdf = pdf[pdf.held_out]
    assert 0.1 <= len(holdout_pdf) / pdf.known_category.count() <= 0.3
    assert np.mean(holdout_pdf.suggested_category == holdout_pdf.known_category) >= 0.6


def test_every_product_gets_category_from_training_set(spark, awkward_folder):
    sql = f"WITH {PRODUCT_CTE} SELECT product_key, min(product_category) FROM product GROUP BY 1"
    known_categories = fetch_sql_rows(awkward_folder, sql)
    suggestions = categories.query_category_suggestions(spark, awkward_folder).collect()
    assert to_multiset(row[:2] for row in suggestions) == to_multiset(known_categories)
    training_categories = {
        row.known_category
        for row in suggestions
        if row.known_category and not row.held_out
    }
    assert {row.suggested_category for row in suggestions} <= training_categories
