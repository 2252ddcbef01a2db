"""Reports job: build business reports, quality checks and predictions from a lake and publish them to its Reports layer.

Reports on the feed or the execution log require the Bronze table `feed_messages` or `job_log`, respectively.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import DataFrame

from tarnhouse.incremental.corrections import read_corrected_silver
from tarnhouse.lineage import figures, impact, staleness, usage
from tarnhouse.models import categories, demand, recommendations, repurchase, segments
from tarnhouse.operations import failures, loads, runs
from tarnhouse.plans.gold import enrich_sales
from tarnhouse.plans.identity import identity_clusters
from tarnhouse.plans.silver import (
    join_product_categories,
    union_sales_exports,
    read_sales_exports,
)
from tarnhouse.quality import (
    anomalies,
    completeness,
    keys,
    master_data,
    profiles,
    returns,
    timeliness,
)
from tarnhouse.reports import customers, past_prices, products, trends
from tarnhouse.session import run_in_parallel
from tarnhouse.sources.feed import parse_price_changes
from tarnhouse.storage.lake import TableBuild, Lake, Release, TableReader, derive


@dataclass(frozen=True)
class ReportInputs:
    """The tables available to a report, and the as-of date for model predictions."""

    bronze: TableReader
    silver: TableReader
    today: date

    @property
    def sales(self) -> DataFrame:
        """The Silver order lines."""
        return self.silver.read("sales")

    @property
    def product(self) -> DataFrame:
        """The Silver products."""
        return self.silver.read("product")

    @property
    def territory(self) -> DataFrame:
        """The Silver territories."""
        return self.silver.read("territory")

    @property
    def feed(self) -> DataFrame:
        """The archived feed messages."""
        return self.bronze.read("feed_messages")

    @property
    def log(self) -> DataFrame:
        """The execution log of all workflows."""
        return self.bronze.read("job_log")


REPORTS: dict[str, Callable[[ReportInputs], DataFrame]] = {
    "sales_enriched": lambda inputs: enrich_sales(inputs.sales, inputs.product),
    "return_rates": lambda inputs: products.return_rates(inputs.silver),
    "top_products": lambda inputs: products.top_products(inputs.silver),
    "abc_classes": lambda inputs: products.abc_classes(inputs.silver),
    "basket_pairs": lambda inputs: products.basket_pairs(inputs.sales),
    "margin_rollup": lambda inputs: trends.margin_rollup(inputs.silver),
    "monthly_growth": lambda inputs: trends.monthly_growth(inputs.silver),
    "daily_trend": lambda inputs: trends.daily_trend(inputs.silver),
    "customer_identities": lambda inputs: identity_clusters(
        inputs.silver.read("customer")
    ),
    "customer_value": lambda inputs: customers.value_summary(inputs.silver),
    "cohort_retention": lambda inputs: customers.cohort_retention(inputs.sales),
    "order_value_quantiles": lambda inputs: customers.order_value_quantiles(
        inputs.silver
    ),
    "historic_revenue": lambda inputs: past_prices.historic_revenue(
        inputs.sales, inputs.product, parse_price_changes(inputs.feed)
    ),
    "price_changes_this_year": lambda inputs: past_prices.snapshot_diff(
        parse_price_changes(inputs.feed),
        datetime(inputs.today.year, 1, 1),
        datetime.combine(inputs.today, time()),
    ),
    "demand_forecast": lambda inputs: demand.forecast_demand(
        inputs.sales, inputs.territory, inputs.today
    ),
    "customer_segments": lambda inputs: segments.segment_customers(inputs.sales),
    "repurchase_propensity": lambda inputs: repurchase.predict_repurchase_propensity(
        inputs.sales, inputs.today
    ),
    "recommendations": lambda inputs: recommendations.recommend(
        inputs.sales, inputs.product, inputs.today
    ),
    "category_suggestions": lambda inputs: categories.suggest_categories(
        join_product_categories(inputs.bronze)
    ),
    "layer_reconciliation": lambda inputs: completeness.reconcile_layers(
        union_sales_exports(inputs.bronze), inputs.product, inputs.territory
    ),
    "missing_days": lambda inputs: completeness.find_missing_days(
        inputs.sales, inputs.territory, inputs.silver.read("calendar")
    ),
    "cast_losses": lambda inputs: completeness.cast_losses(
        read_sales_exports(inputs.bronze)
    ),
    "duplicate_keys": lambda inputs: keys.duplicate_business_keys(inputs.bronze),
    "orphan_keys": lambda inputs: keys.count_orphan_keys(
        keys.select_foreign_keys(inputs.bronze), inputs.bronze
    ),
    "product_defects": lambda inputs: master_data.product_defects(
        inputs.product, inputs.sales
    ),
    "heavy_keys": lambda inputs: profiles.find_heavy_hitters(
        inputs.sales, keys.SALES_FOREIGN_KEYS
    ),
    "distribution_drift": lambda inputs: anomalies.distribution_drift(inputs.sales),
    "quantity_outliers": lambda inputs: anomalies.quantity_outliers(inputs.sales),
    "excess_returns": lambda inputs: returns.excess_returns(
        inputs.sales, inputs.silver.read("returns")
    ),
    "audit_sample": lambda inputs: anomalies.audit_sample(
        union_sales_exports(inputs.bronze)
    ),
    "figure_trace": lambda inputs: figures.trace_metrics_to_source(
        read_sales_exports(inputs.bronze), inputs.product
    ),
    "offset_gaps": lambda inputs: completeness.offset_gaps(inputs.feed),
    "arrival_delays": lambda inputs: timeliness.arrival_delays(inputs.feed),
    "table_freshness": lambda inputs: runs.compute_table_freshness(inputs.log),
    "run_outcomes": lambda inputs: runs.summarize_run_outcomes(inputs.log),
    "failure_causes": lambda inputs: failures.summarize_failure_causes(inputs.log),
    "volume_anomalies": lambda inputs: loads.detect_volume_anomalies(inputs.log),
    "schema_drift": lambda inputs: loads.detect_schema_drift(inputs.log),
    "quality_incidents": lambda inputs: loads.detect_quality_incidents(inputs.log),
    "impact": lambda inputs: impact.find_downstream_tables(inputs.log),
    "failure_spread": lambda inputs: impact.propagate_failures(inputs.log),
    "rebuild_order": lambda inputs: impact.compute_rebuild_order(inputs.log),
    "stale_reads": lambda inputs: staleness.find_stale_reads(inputs.log),
    "unused_tables": lambda inputs: usage.find_unused_tables(inputs.log),
}


def refresh_reports(lake: Lake, names: Iterable[str], today: date) -> Release:
    """Rebuild the named reports and publish them in one release, with the usual audit, quality and lineage tracking."""
    releases = lake.bronze.current(), read_corrected_silver(lake)

    def build_report(name: str) -> tuple[str, TableBuild]:
        return name, derive(
            lambda bronze, silver: REPORTS[name](ReportInputs(bronze, silver, today)),
            *releases
        )

    return lake.reports.publish(dict(run_in_parallel(lake.spark, build_report, names)))
