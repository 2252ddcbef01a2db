"""Validate sketch estimates and samples against exact results from DuckDB."""

import math
from collections import Counter

import pytest

from tarnhouse.plans.gold import ENRICHED_CTE
from tarnhouse.plans.silver import EXPORTS_CTE, SALES_CTE
from tarnhouse.quality import anomalies, profiles
from tarnhouse.reports import customers
from tests.support import to_multiset, get_data_folder, fetch_sql_rows


@pytest.fixture(params=["awkward", "sf0.01"])
def folder(request, awkward_folder):
    return (
        awkward_folder if request.param == "awkward" else get_data_folder(request.param)
    )


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_approximate_profile_is_within_tolerance(spark, folder):
    column_profile_sql = (
        f"SELECT * EXCLUDE (top_count) FROM ({profiles.COLUMN_PROFILE_SQL})"
    )
    table_counts_sql = f"""SELECT 'raw_' || table_name, '*', row_count, null_value_count, distinct_count
        FROM ({profiles.TABLE_COUNTS_SQL}) WHERE layer_name = 'Bronze'"""
    exact = {
        row[:2]: row[2:]
        for row in fetch_sql_rows(
            folder, f"{column_profile_sql} UNION ALL {table_counts_sql}"
        )
    }

    estimates = profiles.query_approximate_profile(spark, folder).collect()
    assert len(estimates) == 52
    for table, column, row_count, null_count, estimate in estimates:
        assert (row_count, null_count) == exact[table, column][:2]
        assert is_within_tolerance(estimate, exact[table, column][2])


def test_reports_all_heavy_hitters_and_no_infrequent_keys(spark, folder):
    key_columns = ["product_key", "customer_key", "territory_key"]
    rows = fetch_sql_rows(
        folder, f"WITH {EXPORTS_CTE} SELECT {', '.join(key_columns)} FROM exports"
    )
    exact = Counter(
        item for row in rows for item in zip(key_columns, row) if item[1] is not None
    )

    reported = {
        (column, key): count
        for column, key, count in profiles.query_heavy_keys(spark, folder).collect()
    }
    assert {
        item for item, count in exact.items() if count >= 0.005 * len(rows)
    } <= reported.keys()
    for item, estimate in reported.items():
        assert exact[item] >= 0.0025 * len(rows)
        assert abs(estimate - exact[item]) <= 0.001 * len(rows) + 1


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(400_000).selectExpr(
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 3 > 0 THEN id END AS key"
    )
    [(_, key, estimate)] = profiles.find_heavy_hitters(df, ["key"]).collect()
    assert key == -1 and abs(estimate - 2000) <= 400


def test_order_value_quantile_rank_error_is_within_half_percent(spark, folder):
    sql = f"""WITH {ENRICHED_CTE}
        SELECT territory_key, order_year, list(worth ORDER BY worth) FROM (
            SELECT territory_key, year(order_date) AS order_year, order_number, sum(revenue)::DOUBLE AS worth
            FROM enriched WHERE order_number IS NOT NULL AND order_date IS NOT NULL AND revenue IS NOT NULL GROUP BY ALL
        ) GROUP BY ALL"""
    exact = {
        (territory, year): values
        for territory, year, values in fetch_sql_rows(folder, sql)
    }

    estimates = customers.query_order_value_quantiles(spark, folder).collect()
    assert {row[:2]: row.order_count for row in estimates} == {
        key: len(values) for key, values in exact.items()
    }
    for row in estimates:
        values, count = exact[row[:2]], row.order_count
        for name, quantile in customers.ORDER_VALUE_QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]


def test_customer_reach_approximates_distinct_count_at_every_grain(spark, folder):
    sql = f"""WITH {SALES_CTE}
        SELECT territory_key, date_trunc('month', order_date)::DATE AS order_month, count(DISTINCT customer_key)
        FROM sales WHERE customer_key IS NOT NULL AND territory_key IS NOT NULL AND order_date IS NOT NULL
        GROUP BY CUBE (territory_key, order_month)"""
    exact = {
        (territory, month): count
        for territory, month, count in fetch_sql_rows(folder, sql)
    }
    grains = {
        (True, True): "territory_month",
        (True, False): "territory",
        (False, True): "month",
        (False, False): "total",
    }

    estimates = customers.query_customer_reach(spark, folder).collect()
    assert len(estimates) == len(exact)
    for grain, territory, month, estimate in estimates:
        assert grain == grains[territory is not None, month is not None]
        assert is_within_tolerance(estimate, exact[territory, month])


def test_sketches_deduplicate_customers_across_loads(spark, tmp_path):
    reach = customers.CustomerReach(spark, str(tmp_path))
    for start_id in (0, 50, 50):
        ids_df = spark.range(start_id, start_id + 100)
        reach.add(
            ids_df.selectExpr(
                "id AS customer_key",
                "1L AS territory_key",
                "DATE'2021-01-05' AS order_date",
            )
        )
    assert to_multiset(reach.estimates().select("approx_customers")) == {(150,): 4}


def test_audit_sample_contains_one_percent_of_each_stratum(spark, folder):
    sql = f"""WITH {SALES_CTE}
        SELECT *, year(order_date) AS order_year, count(*) OVER (PARTITION BY order_year, territory_key) FROM sales"""
    order_lines = fetch_sql_rows(folder, sql)

    sample = anomalies.query_audit_sample(spark, folder).collect()
    assert to_multiset(sample) <= to_multiset(order_lines)
    expected_sizes = {
        (year, territory): math.ceil(count / 100)
        for *_, territory, _, year, count in order_lines
    }
    assert (
        Counter((row.order_year, row.territory_key) for row in sample) == expected_sizes
    )
