"""Parity checks between each table's path copy and catalog copy."""

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.operators.compare import diff_rows, checksums_match
from tarnhouse.plans.gold import build_scratch_lake
from tarnhouse.session import run_in_parallel, create_local_dataframe
from tarnhouse.storage.lake import Lake, Release


def diff_copies(release: Release, table: str) -> DataFrame:
    """Return the rows that differ between a table's path copy (`first_count`) and catalog copy (`second_count`)."""
    return diff_rows(release.read(table), release.read_catalog(table))


def copies_agree(release: Release, table: str) -> bool:
    """Return whether a table's path and catalog copies have the same checksum."""
    return checksums_match(release.read(table), release.read_catalog(table))


def require_equal_copies(release: Release) -> None:
    """Raise ValueError if any table's copies differ. Use as the `approve` step to block publishing on a mismatch."""
    tables = list(filter(release.has_catalog_copy, release.names()))
    matches = run_in_parallel(
        release.layer.spark, lambda table: copies_agree(release, table), tables
    )
    if not all(matches):
        raise ValueError(
            f"the two copies of {tables[matches.index(False)]} hold different rows"
        )


def check_copies(lake: Lake) -> DataFrame:
    """Check whether the path and catalog copies match for every table that has both.

    This compares checksums and is cheap enough for every run. Use `diff_copies` to inspect a mismatch.
    """

    def check_table(entry: tuple[Release, str]) -> tuple[str, str, bool]:
        release, table = entry
        return release.layer.name, table, copies_agree(release, table)

    catalog_tables = [
        (release, table)
        for release, table in lake.tables()
        if release.has_catalog_copy(table)
    ]
    results = run_in_parallel(lake.spark, check_table, catalog_tables)
    return create_local_dataframe(
        lake.spark,
        results,
        "layer_name string, table_name string, copies_agree boolean",
    )


def query_copy_check(spark: SparkSession, folder: str) -> DataFrame:
    """Build Silver and Gold from a data folder and compare the two copies of each table."""
    return check_copies(build_scratch_lake(spark, folder))
