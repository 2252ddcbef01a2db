"""Verify that incremental loads produce the same tables as a single uninterrupted load."""

from functools import partial

import pytest

from tarnhouse.incremental.corrections import MERGED_SALES_SQL
from tarnhouse.incremental.prices import PRICE_HISTORY_SQL, UPSERTED_PRICES_SQL
from tarnhouse.lineage.registry import EDGE_REGISTRY_SQL
from tarnhouse.plans.bronze import create_scratch_lake
from tarnhouse.plans.gold import MONTHLY_PERFORMANCE_SQL
from tarnhouse.plans.silver import union_sales_exports, refresh_silver
from tarnhouse.plans.updates import MERGES
from tarnhouse.sources.feed import read_feed
from tarnhouse.sources.job_log import read_job_log
from tarnhouse.sources.raw import RawTables
from tarnhouse.storage.formats import PATH_ONLY
from tests.faults import split_into_overlapping_loads, count_restarts
from tests.support import assert_same_table, run_sql

# Whether a row is inserted or updated depends on batch boundaries, so merge_action is excluded from the comparison.
CASES = {
    "corrections": (
        read_feed,
        f"SELECT * EXCLUDE (merge_action) FROM ({MERGED_SALES_SQL})",
    ),
    "prices": (read_feed, UPSERTED_PRICES_SQL),
    "price_history": (read_feed, PRICE_HISTORY_SQL),
    "sales_export": (
        lambda spark, folder: union_sales_exports(RawTables(spark, folder)),
        MONTHLY_PERFORMANCE_SQL,
    ),
    "lineage": (read_job_log, EDGE_REGISTRY_SQL),
}


@pytest.mark.parametrize("table", MERGES)
def test_handles_overlapping_replayed_and_interrupted_loads(
    spark, awkward_folder, unreliable_storage, ahead, table
):
    def load_with_faults(table):
        lake = create_scratch_lake(spark, awkward_folder, PATH_ONLY)
        refresh_silver(lake, ["sales", "product"])
        batches = split_into_overlapping_loads(CASES[table][0](spark, awkward_folder))
        restarts = sum(
            count_restarts(partial(MERGES[table], lake, batch_df))
            for batch_df in batches
        )
        return restarts, MERGES[table](lake, batches[0]).drop("merge_action").toArrow()

    restarts, result = ahead(load_with_faults)
    assert restarts
    assert_same_table(result, run_sql(awkward_folder, CASES[table][1]))
