"""Restatement tracking: changes that a Gold refresh makes to previously published metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.operators.conform import with_labels, union_by_name
from tarnhouse.plans.bronze import create_scratch_lake
from tarnhouse.plans.gold import (
    TABLE_BUILDERS,
    SILVER_SOURCES,
    STACKED_GOLD_SQL,
    refresh_gold,
    to_stacked_schema,
)
from tarnhouse.plans.silver import refresh_silver, sales_export_names
from tarnhouse.sources.raw import RawTables
from tarnhouse.storage.formats import PATH_ONLY
from tarnhouse.storage.lake import Lake, TableReader

RESTATEMENTS_TABLE = "gold_restatements"

_GROUP_KEYS = ("table_name", "group_1", "group_2", "group_3")
_METRIC_COLUMNS = ("revenue", "units", "counted")


def find_restatements(old: TableReader, new: TableReader) -> DataFrame:
    """Return the Gold rows 'added', 'removed' or 'restated' between two releases, with their old and new metrics."""
    releases = {"old": old, "new": new}
    stacked = union_by_name(
        with_labels(to_stacked_schema(table, release.read(table)), side=side)
        for side, release in releases.items()
        for table in TABLE_BUILDERS.keys() & release.names()
    )
    metrics = {
        f"{side}_{name}": f"max(if(side = '{side}', {name}, NULL))"
        for name in _METRIC_COLUMNS
        for side in releases
    }
    change_type = "CASE WHEN old_counted IS NULL THEN 'added' WHEN new_counted IS NULL THEN 'removed' ELSE 'restated' END"
    return (
        stacked.groupBy(*_GROUP_KEYS)
        .agg(*(F.expr(expr).alias(name) for name, expr in metrics.items()))
        .filter(
            " OR ".join(
                f"old_{name} IS DISTINCT FROM new_{name}" for name in _METRIC_COLUMNS
            )
        )
        .selectExpr(*_GROUP_KEYS, f"{change_type} AS change_type", *metrics)
    )


def refresh_gold_with_restatements(lake: Lake) -> DataFrame:
    """Refresh Gold, append the resulting changes to the restatements table, and return them."""
    changes = find_restatements(
        lake.gold.current(), refresh_gold(lake, keep_previous=True)
    )
    stored_changes = lake.operations(RESTATEMENTS_TABLE).append(changes)
    lake.gold.clear_standby(TABLE_BUILDERS)
    return stored_changes


def query_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Build Gold without a data folder's latest sales export, then load that export and return the restatements."""
    raw = RawTables(spark, folder)
    lake = create_scratch_lake(spark, formats=PATH_ONLY)
    locations = {table: delivery.path for table, delivery in raw.deliveries.items()}
    latest_export = sales_export_names(raw)[-1]
    lake.bronze.attach(
        {table: path for table, path in locations.items() if table != latest_export}
    )
    refresh_silver(lake, SILVER_SOURCES)
    refresh_gold(lake)
    lake.bronze.attach({latest_export: locations[latest_export]})
    refresh_silver(lake, ["sales"])
    return refresh_gold_with_restatements(lake)


RESTATEMENTS_SQL = f"""
WITH earlier AS (
    WITH raw_sales_2022 AS (SELECT * FROM main.raw_sales_2022 WHERE false) SELECT * FROM ({STACKED_GOLD_SQL})
)
SELECT {", ".join(f"coalesce(a.{name}, b.{name}) AS {name}" for name in _GROUP_KEYS)},
    CASE WHEN a.table_name IS NULL THEN 'added' WHEN b.table_name IS NULL THEN 'removed' ELSE 'restated' END
        AS change_type,
    {", ".join(f"a.{name} AS old_{name}, b.{name} AS new_{name}" for name in _METRIC_COLUMNS)}
FROM earlier a FULL JOIN ({STACKED_GOLD_SQL}) b
    ON {" AND ".join(f"a.{name} IS NOT DISTINCT FROM b.{name}" for name in _GROUP_KEYS)}
WHERE {" OR ".join(f"a.{name} IS DISTINCT FROM b.{name}" for name in _METRIC_COLUMNS)}"""
