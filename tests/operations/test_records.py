"""Tests for operational metadata: audit logs, quality metrics, lineage and parity between table copies."""

import pytest

from tarnhouse.lineage.tables import LINEAGE_TABLE, query_table_lineage, run_lineage
from tarnhouse.operations.audit import AUDIT_TABLE, query_audit, run_audit
from tarnhouse.quality.parity import (
    check_copies,
    diff_copies,
    query_copy_check,
    require_equal_copies,
)
from tarnhouse.quality.profiles import (
    PROFILE_TABLE,
    QUALITY_TABLE,
    TABLE_COUNTS_SQL,
    run_column_profile,
    run_quality,
)
from tarnhouse.storage.lake import TableBuild
from tests.support import assert_same_table, to_multiset, run_sql, list_data_files

SILVER_SOURCES = {
    "product": ["product", "product_subcategories", "product_categories"],
    "sales": ["sales_2020", "sales_2021", "sales_2022"],
    **{table: [table] for table in ("customer", "territory", "returns", "calendar")},
}
GOLD_SOURCES = {
    "product_performance": ["sales", "product"],
    "territory_performance": ["sales", "product", "territory"],
    "monthly_finance_performance": ["sales", "product"],
    "returns_performance": ["returns", "product"],
}


def test_audit_reports_counts_for_all_tables(spark, awkward_folder):
    audit_df = query_audit(spark, awkward_folder)
    columns = ["layer_name", "table_name", "row_count", "column_count"]
    assert_same_table(
        audit_df.select(*columns).toArrow(),
        run_sql(awkward_folder, TABLE_COUNTS_SQL).select(columns),
    )
    assert (
        audit_df.filter(
            "processing_status = 'SUCCESS' AND execution_ts IS NOT NULL"
        ).count()
        == 20
    )


def test_audit_logs_unreadable_table_as_failed(spark, lake, tmp_path):
    lake.bronze.publish(
        {"good": TableBuild(spark.range(2)), "broken": TableBuild(spark.range(2))}
    )
    for path in list_data_files(tmp_path / "lake/bronze/path/broken"):
        path.write_text("Corrupted on purpose.")
    expected = [
        ("Bronze", "good", 2, 1, "id:bigint", "SUCCESS"),
        ("Bronze", "broken", None, None, None, "FAILED"),
    ]
    assert to_multiset(run_audit(lake).drop("execution_ts")) == to_multiset(expected)


def test_audit_detects_corrupt_data_pages_and_logs_file_schema(spark, lake, tmp_path):
    df = spark.range(50_000).coalesce(1)
    lake.bronze.publish({"damaged": TableBuild(df), "swapped": TableBuild(df)})
    # Deliberately corrupt the data pages while leaving the Parquet footer intact.
    for path in list_data_files(tmp_path / "lake/bronze/path/damaged"):
        path.write_bytes(
            path.read_bytes()[:4] + b"\xff" * 5000 + path.read_bytes()[5004:]
        )
        path.with_name(f".{path.name}.crc").unlink()
    spark.sql("SELECT 'a' AS other").write.parquet(
        lake.bronze.path_of("swapped", "blue"), "overwrite"
    )

    assert lake.bronze.read("damaged").count() == 50_000
    audit_df = run_audit(lake).select(
        "table_name", "schema_definition", "processing_status"
    )
    assert to_multiset(audit_df) == to_multiset(
        [("damaged", None, "FAILED"), ("swapped", "other:string", "SUCCESS")]
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (run_audit, AUDIT_TABLE),
        (run_quality, QUALITY_TABLE),
        (run_lineage, LINEAGE_TABLE),
        (run_column_profile, PROFILE_TABLE),
    ],
)
def test_run_history_is_preserved(spark, lake, job, table):
    lake.bronze.publish({"a": TableBuild(spark.range(2), (("Source", "a"),))})
    assert [job(lake).count() for _ in range(2)] == [1, 1]
    assert to_multiset(
        lake.operations(table).read().select("ingest_batch")
    ) == to_multiset([(1,), (2,)])


def test_lineage_records_inputs_when_sources_are_empty(spark, empty_folder):
    expected = [
        ("Silver", source, "Gold", table)
        for table, sources in GOLD_SOURCES.items()
        for source in sources
    ]
    for table, sources in SILVER_SOURCES.items():
        expected += [
            ("Source", f"raw_{source}", "Bronze", source) for source in sources
        ]
        expected += [("Bronze", source, "Silver", table) for source in sources]
    assert len(expected) == 29
    assert to_multiset(
        query_table_lineage(spark, empty_folder).dropna().drop("created_ts")
    ) == to_multiset(expected)


def test_jobs_write_matching_copies(spark, awkward_folder):
    assert to_multiset(
        query_copy_check(spark, awkward_folder).select("copies_agree")
    ) == {(True,): 10}


def test_parity_check_detects_modified_copy(spark, lake):
    release = lake.silver.publish(
        {"a": TableBuild(spark.range(2)), "b": TableBuild(spark.range(2))}
    )
    spark.sql(f"INSERT INTO {lake.silver.catalog_name('b')} VALUES (1)")
    assert to_multiset(check_copies(lake)) == to_multiset(
        [("Silver", "a", True), ("Silver", "b", False)]
    )
    assert to_multiset(diff_copies(release, "b")) == to_multiset([(1, 1, 2)])
    with pytest.raises(ValueError, match="copies of b"):
        require_equal_copies(release)
