import re

import pytest

from tarnhouse.plans import gold
from tarnhouse.plans.bronze import create_scratch_lake
from tarnhouse.plans.silver import SilverView, refresh_silver
from tarnhouse.quality.quarantine import (
    QUARANTINE_TABLE,
    VALIDATED_TABLE,
    validate_sales,
)
from tarnhouse.storage.formats import PATH_ONLY
from tarnhouse.storage.lake import TableBuild
from tests.support import to_multiset, get_physical_plan, run_sql


def test_silver_refresh_fails_on_missing_sales_column(spark, awkward_folder):
    lake = create_scratch_lake(spark, awkward_folder, PATH_ONLY)
    lake.bronze.publish(
        {"sales_2023": TableBuild(lake.bronze.read("sales_2022").drop("territory_key"))}
    )
    with pytest.raises(
        ValueError, match=r"sales_2023 lacks the columns \['territory_key'\]"
    ):
        refresh_silver(lake)
    assert lake.silver.names() == []


def test_every_sales_row_is_validated_or_quarantined(spark, awkward_folder):
    lake = create_scratch_lake(spark, awkward_folder, PATH_ONLY)
    refresh_silver(lake)
    silver = validate_sales(lake)
    valid_rows = to_multiset(silver.read(VALIDATED_TABLE))
    quarantined_rows = to_multiset(silver.read(QUARANTINE_TABLE).drop("reasons"))
    assert valid_rows and quarantined_rows
    assert valid_rows + quarantined_rows == to_multiset(silver.read("sales"))


def test_monthly_performance_is_sorted_by_year_and_month_name(spark, awkward_folder):
    actual = gold.query_monthly_performance(spark, awkward_folder).toArrow()
    expected = run_sql(awkward_folder, gold.MONTHLY_PERFORMANCE_SQL)
    assert (
        actual.select(gold.MONTH_NAMES).to_pylist()
        == expected.select(gold.MONTH_NAMES).to_pylist()
    )


def test_product_dimension_prunes_description_column(spark, awkward_folder):
    assert "product_description" not in get_physical_plan(
        SilverView(spark, awkward_folder).read("product")
    )


def test_product_performance_prunes_sales_columns_and_aggregates_before_join(
    spark, awkward_folder
):
    silver = refresh_silver(
        create_scratch_lake(spark, awkward_folder, PATH_ONLY), ["sales", "product"]
    )
    plan = get_physical_plan(gold.product_performance(silver))
    assert (
        "ReadSchema: struct<order_number:string,product_key:bigint,order_quantity:int>"
        in plan
    )
    assert (
        plan.index("partial_sum(order_quantity")
        < re.search(r"\(\d+\) \w+Join", plan).start()
    )
