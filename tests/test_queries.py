"""Compare every query that has a SQL equivalent against the result of running that SQL in DuckDB."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tarnhouse.incremental import corrections, deliveries, prices, sales
from tarnhouse.lineage import figures, impact, registry, staleness, usage
from tarnhouse.operations import (
    critical_path,
    erasure,
    failures,
    loads,
    restatements,
    retention,
    runs,
)
from tarnhouse.plans import bronze, gold, identity, live, reload, silver, star
from tarnhouse.quality import (
    anomalies,
    completeness,
    keys,
    master_data,
    profiles,
    quarantine,
    returns,
    timeliness,
)
from tarnhouse.reports import customers, past_prices, products, trends
from tarnhouse.streaming import bronze as live_bronze
from tarnhouse.streaming import gold as live_gold
from tarnhouse.streaming import monitors
from tarnhouse.streaming import silver as live_silver
from tests.support import assert_same_table, get_data_folder, get_physical_plan, run_sql

EXPECTED = {
    bronze.query_return_messages: bronze.RETURN_MESSAGES_SQL,
    silver.query_silver_refresh: silver.SILVER_COUNTS_SQL,
    silver.query_silver_product: silver.SILVER_PRODUCT_SQL,
    silver.query_silver_sales: silver.SILVER_SALES_SQL,
    identity.query_identity_clusters: identity.IDENTITY_CLUSTERS_SQL,
    gold.query_gold_refresh: gold.GOLD_TOTALS_SQL,
    gold.query_product_performance: gold.PRODUCT_PERFORMANCE_SQL,
    gold.query_territory_performance: gold.TERRITORY_PERFORMANCE_SQL,
    gold.query_monthly_performance: gold.MONTHLY_PERFORMANCE_SQL,
    gold.query_returns_performance: gold.RETURNS_PERFORMANCE_SQL,
    gold.query_sales_enriched: gold.SALES_ENRICHED_SQL,
    live.query_live_run: live.LIVE_GOLD_SQL,
    star.query_star_schema: star.STAR_SCHEMA_SQL,
    reload.query_catalog_loads: reload.CATALOG_LOADS_SQL,
    deliveries.query_append_history: deliveries.APPEND_HISTORY_SQL,
    deliveries.query_schema_evolution: deliveries.SCHEMA_EVOLUTION_SQL,
    corrections.query_merged_sales: corrections.MERGED_SALES_SQL,
    prices.query_upserted_prices: prices.UPSERTED_PRICES_SQL,
    prices.query_price_history: prices.PRICE_HISTORY_SQL,
    sales.query_incremental_refresh: sales.INCREMENTAL_REFRESH_SQL,
    sales.query_late_backfill: sales.LATE_BACKFILL_SQL,
    live_bronze.query_bronze_feed: live_bronze.BRONZE_FEED_SQL,
    live_silver.query_streamed_sales: live_silver.STREAMED_SALES_SQL,
    live_silver.query_latest_prices: live_silver.LATEST_PRICES_SQL,
    live_silver.query_matched_returns: live_silver.MATCHED_RETURNS_SQL,
    live_gold.query_live_product_performance: live_gold.LIVE_PRODUCT_PERFORMANCE_SQL,
    live_gold.query_batch_handover: gold.TERRITORY_PERFORMANCE_SQL,
    monitors.query_sales_windows: monitors.SALES_WINDOWS_SQL,
    monitors.query_feed_quality: monitors.FEED_QUALITY_SQL,
    figures.query_figure_trace: figures.METRIC_LINEAGE_SQL,
    registry.query_edge_registry: registry.EDGE_REGISTRY_SQL,
    impact.query_impact: impact.IMPACT_SQL,
    impact.query_rebuild_order: impact.REBUILD_ORDER_SQL,
    impact.query_failure_spread: impact.FAILURE_PROPAGATION_SQL,
    staleness.query_stale_reads: staleness.STALE_READS_SQL,
    usage.query_unused_tables: usage.UNUSED_TABLES_SQL,
    erasure.query_erasure: erasure.ERASURE_COUNTS_SQL,
    restatements.query_restatements: restatements.RESTATEMENTS_SQL,
    runs.query_table_freshness: runs.TABLE_FRESHNESS_SQL,
    runs.query_run_outcomes: runs.RUN_OUTCOMES_SQL,
    critical_path.query_critical_paths: critical_path.CRITICAL_PATHS_SQL,
    retention.query_feed_archive: retention.FEED_ARCHIVE_SQL,
    failures.query_failure_causes: failures.FAILURE_CAUSES_SQL,
    loads.query_volume_anomalies: loads.VOLUME_ANOMALIES_SQL,
    loads.query_schema_drift: loads.SCHEMA_DRIFT_SQL,
    loads.query_quality_incidents: loads.QUALITY_INCIDENTS_SQL,
    profiles.query_data_quality: profiles.DATA_QUALITY_SQL,
    profiles.query_column_profile: profiles.COLUMN_PROFILE_SQL,
    quarantine.query_feed_quarantine: quarantine.FEED_QUARANTINE_SQL,
    quarantine.query_sales_quarantine: quarantine.SALES_QUARANTINE_SQL,
    completeness.query_offset_gaps: completeness.OFFSET_GAPS_SQL,
    completeness.query_layer_reconciliation: completeness.LAYER_RECONCILIATION_SQL,
    completeness.query_cast_losses: completeness.CAST_LOSSES_SQL,
    completeness.query_missing_days: completeness.MISSING_DAYS_SQL,
    keys.query_duplicate_keys: keys.DUPLICATE_KEYS_SQL,
    keys.query_orphan_keys: keys.ORPHAN_KEYS_SQL,
    master_data.query_product_defects: master_data.PRODUCT_DEFECTS_SQL,
    anomalies.query_distribution_drift: anomalies.DISTRIBUTION_DRIFT_SQL,
    anomalies.query_quantity_outliers: anomalies.QUANTITY_OUTLIERS_SQL,
    returns.query_excess_returns: returns.EXCESS_RETURNS_SQL,
    timeliness.query_arrival_delays: timeliness.ARRIVAL_DELAYS_SQL,
    past_prices.query_snapshot_diff: past_prices.SNAPSHOT_DIFF_SQL,
    past_prices.query_historic_revenue: past_prices.HISTORIC_REVENUE_SQL,
    products.query_return_rates: products.RETURN_RATES_SQL,
    products.query_top_products: products.TOP_PRODUCTS_SQL,
    products.query_abc_classes: products.ABC_CLASSES_SQL,
    products.query_basket_pairs: products.BASKET_PAIRS_SQL,
    trends.query_margin_rollup: trends.MARGIN_ROLLUP_SQL,
    trends.query_monthly_growth: trends.MONTHLY_GROWTH_SQL,
    trends.query_daily_trend: trends.DAILY_TREND_SQL,
    customers.query_value_summary: customers.VALUE_SUMMARY_SQL,
    customers.query_cohort_retention: customers.COHORT_RETENTION_SQL,
}

UNSCALABLE_OPERATOR_PATTERN = re.compile("CartesianProduct|NestedLoopJoin|EvalPython")

parametrize_queries = pytest.mark.parametrize("query", EXPECTED)


@pytest.fixture(scope="module")
def checked_writes():
    """Fail a query if the physical plan of any intermediate write contains an unscalable operator."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        assert not UNSCALABLE_OPERATOR_PATTERN.search(
            df._jdf.queryExecution().sparkPlan().toString()
        )
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        yield


@parametrize_queries
def test_matches_duckdb_on_sample_data(spark, checked_writes, ahead, query):
    folder = get_data_folder("sf0.001")

    def run_query(query):
        df = query(spark, folder)
        return get_physical_plan(df), df.toArrow()

    plan, result = ahead(run_query)
    assert_same_table(result, run_sql(folder, EXPECTED[query]))
    assert not UNSCALABLE_OPERATOR_PATTERN.search(plan)


@parametrize_queries
def test_matches_duckdb_on_edge_cases_with_hot_keys_split(
    as_if_large, awkward_folder, ahead, query
):
    result = ahead(lambda query: query(as_if_large, awkward_folder).toArrow())
    assert result.num_rows
    assert_same_table(result, run_sql(awkward_folder, EXPECTED[query]))


@parametrize_queries
def test_matches_duckdb_on_empty_tables(spark, empty_folder, ahead, query):
    result = ahead(lambda query: query(spark, empty_folder).toArrow())
    assert_same_table(result, run_sql(empty_folder, EXPECTED[query]))
