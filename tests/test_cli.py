"""End-to-end tests that run jobs through the CLI, as a scheduler would."""

from datetime import datetime

import pytest

from tarnhouse import Formats, Lake
from tarnhouse.cli import main
from tarnhouse.plans.reports import REPORTS
from tarnhouse.plans.silver import EXPORT_SCHEMA
from tarnhouse.plans.updates import live_job, merge_sales_export
from tarnhouse.session import create_local_dataframe
from tarnhouse.sources.feed import FEED_SCHEMA, read_feed
from tarnhouse.storage.formats import PATH_ONLY
from tests import shop
from tests.support import to_multiset, list_data_files, read_stored_rows


def run(lake, *args):
    format_args = [
        "--path-format",
        lake.formats.path,
        "--catalog-format",
        lake.formats.catalog or "none",
    ]
    main(["--lake", lake.root, *format_args, *args])


@pytest.fixture
def exports(tmp_path):
    return shop.write_exports(tmp_path / "exports")


def test_daily_job_produces_expected_gold_tables_on_every_run(
    spark, lake, exports, tmp_path
):
    for _ in range(2):
        run(lake, "daily", exports, "--prefix", shop.PREFIX, "--retry-delay", "0")
        for table, rows in shop.GOLD.items():
            assert (
                to_multiset(lake.gold.read(table))
                == to_multiset(spark.table(lake.gold.catalog_name(table)))
                == to_multiset(rows)
            )

    assert len(read_stored_rows(tmp_path / "lake/gold")) == 2 * sum(
        map(len, shop.GOLD.values())
    )
    catalog_tables = {
        table.name
        for table in spark.catalog.listTables(lake.gold.database)
        if not table.isTemporary
    }
    assert catalog_tables == {
        table + suffix for table in shop.GOLD for suffix in ("", "_green")
    }
    assert [
        len(layer.current().copies()) for layer in (lake.bronze, lake.silver, lake.gold)
    ] == [20, 12, 8]
    rows_per_run = {
        "pipeline_execution_log": 20,
        "data_quality_metrics": 20,
        "table_lineage": 29,
        "step_attempts": 6,
    }
    assert {
        table: lake.operations(table).read().count() / 2 for table in rows_per_run
    } == rows_per_run


def test_pipeline_steps_can_run_individually(spark, exports, tmp_path, capsys):
    lake = Lake(spark, str(tmp_path / "lake"), PATH_ONLY)
    run(lake, "bronze", exports, "--prefix", shop.PREFIX)
    for job in ("silver", "restate", "erase", "gold"):
        run(lake, job)
    assert "added" in capsys.readouterr().out
    assert lake.silver.read("customer").count() == 1
    assert to_multiset(lake.gold.read("product_performance")) == to_multiset(
        shop.GOLD["product_performance"]
    )

    run(lake, "gold", "--keep-previous")
    assert len(read_stored_rows(tmp_path / "lake/gold")) == 2 * sum(
        map(len, shop.GOLD.values())
    )

    for year in (2020, 2021):
        run(
            lake,
            "merge",
            "sales_export",
            f"{exports}/{shop.PREFIX}Sales Data {year}.csv",
            "--file-format",
            "csv",
        )
    monthly_df = merge_sales_export(lake, lake.bronze.read("sales_data_2022"))
    assert to_multiset(monthly_df) == to_multiset(
        shop.GOLD["monthly_finance_performance"]
    )


def test_streams_and_merges_resume_from_batch_run_despite_inconsistent_number_format(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path / "lake"), PATH_ONLY)
    exports = shop.write_exports(
        tmp_path / "exports", {"Sales Data 2021": ["2021-05-01,S,404,1.0,1,1,1"]}
    )
    run(lake, "bronze", exports, "--prefix", shop.PREFIX)
    for job in ("silver", "gold"):
        run(lake, job)
    assert to_multiset(lake.gold.read("product_performance")) == to_multiset(
        shop.GOLD["product_performance"]
    )

    duplicate_and_new_rows = [
        ("A", 1, "2020-01-31", 1, 1, 1, "2"),
        ("N", 1, "2023-01-01", 1, 1, 1, "1"),
    ]
    create_local_dataframe(spark, duplicate_and_new_rows, EXPORT_SCHEMA).write.parquet(
        str(tmp_path / "inbox")
    )
    for _ in range(2):
        run(lake, "stream", "territory_performance", str(tmp_path / "inbox"))
    assert to_multiset(live_job(lake, "territory_performance").read()) == to_multiset(
        [("North", "Arland", "East", 70.8, 10, 6)]
    )

    timestamp = datetime(2023, 1, 1)
    correction = (1, "sales", 0, 0, timestamp, timestamp, 1, "2020-01-31,A,1,1,1,100")
    create_local_dataframe(spark, [correction], FEED_SCHEMA).write.parquet(
        str(tmp_path / "feed")
    )
    run(lake, "merge", "corrections", str(tmp_path / "feed"))
    for job in ("gold", "silver", "gold"):
        run(lake, job)
        assert (
            lake.gold.read("product_performance")
            .filter("product_key = 1")
            .first()
            .units_sold
            == 100
        )


def test_all_reports_are_published_with_lineage(spark, awkward_folder, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"), PATH_ONLY)
    run(lake, "bronze", awkward_folder, "--prefix", "raw_", "--file-formats", "parquet")
    run(lake, "silver")
    run(lake, "reports", *REPORTS, "--today", "2022-07-01")

    reports = lake.reports.current()
    assert reports.names() == sorted(REPORTS)
    assert [name for name in REPORTS if reports.read(name).isEmpty()] == []
    expected_sources = (
        ("Bronze", "feed_messages"),
        ("Silver", "product"),
        ("Silver", "sales"),
    )
    assert reports.sources("historic_revenue") == expected_sources


def test_stream_uses_configured_formats_and_stops_when_caught_up(
    spark, awkward_folder, tmp_path
):
    lake = Lake(spark, str(tmp_path), Formats("orc", None))
    run(lake, "stream", "bronze_feed", f"{awkward_folder}/feed_*")
    assert (
        live_job(lake, "bronze_feed").read().count()
        == read_feed(spark, awkward_folder).count()
    )
    run(lake, "merge", "price_history", f"{awkward_folder}/feed_*")
    assert {path.suffix for path in list_data_files(tmp_path)} == {".orc"}
    with pytest.raises(ValueError, match="delta"):
        live_job(Lake(spark, str(tmp_path), Formats("delta")), "bronze_feed")


def test_job_with_missing_input_table_raises(lake):
    with pytest.raises(LookupError, match="Silver has no table"):
        run(lake, "gold")
