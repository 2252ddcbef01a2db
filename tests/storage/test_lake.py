from concurrent.futures import ThreadPoolExecutor

import pytest

from tarnhouse import Formats, Lake
from tarnhouse.storage.lake import TableBuild, derive
from tarnhouse.storage.state import StateFile
from tests.support import (
    to_multiset,
    with_injected_failure,
    list_data_files,
    read_stored_rows,
)


def make_table_builds(spark, **row_counts):
    return {
        table: TableBuild(spark.range(count).coalesce(1))
        for table, count in row_counts.items()
    }


def get_visible_row_counts(layer):
    """Return each table's row count when read by path and by catalog name."""
    read_by_name = layer.spark.table
    return {
        table: (
            layer.read(table).count(),
            read_by_name(layer.catalog_name(table)).count(),
        )
        for table in layer.names()
    }


@pytest.fixture(params=["silver", "gold"])
def layer(request, lake):
    return getattr(lake, request.param)


def test_publish_replaces_both_copies_without_accumulating_files(
    spark, layer, tmp_path
):
    file_counts = []
    for count in (1, 2, 3):
        layer.publish(make_table_builds(spark, a=count))
        assert get_visible_row_counts(layer) == {"a": (count, count)}
        file_counts.append(len(list_data_files(tmp_path)))
    assert file_counts[2] == file_counts[1]
    assert {path.suffix for path in list_data_files(tmp_path)} == {".parquet", ".orc"}


def test_republish_succeeds_when_databases_are_missing(spark, lake, layer):
    layer.publish(make_table_builds(spark, a=1))
    reopened_layer = getattr(
        Lake(spark, lake.root, namespace=f"{lake.namespace}_later"), layer.name.lower()
    )
    reopened_layer.publish(make_table_builds(spark, a=2))
    assert get_visible_row_counts(reopened_layer) == {"a": (2, 2)}


def test_failed_table_build_leaves_all_tables_unchanged(spark, layer):
    layer.publish(make_table_builds(spark, a=1, b=1))
    with pytest.raises(Exception, match="made-up fault"):
        layer.publish(
            make_table_builds(spark, a=2)
            | {"b": TableBuild(with_injected_failure(spark.range(2)))}
        )
    assert get_visible_row_counts(layer) == {"a": (1, 1), "b": (1, 1)}


def test_table_can_be_rebuilt_from_itself_with_new_schema(spark, layer):
    release = layer.publish(make_table_builds(spark, a=2, unused=1))
    evolved_build = derive(
        lambda tables: tables.read("a").selectExpr("-id AS negative", "id"), release
    )
    release = layer.publish({"a": evolved_build}, exclusive=True)

    assert release.names() == ["a"]
    assert not spark.catalog.tableExists(layer.catalog_name("unused"))
    assert release.sources("a") == ((layer.name, "a"),)
    assert (
        to_multiset(release.read("a"))
        == to_multiset(spark.table(layer.catalog_name("a")))
        == to_multiset([(0, 0), (-1, 1)])
    )


def test_exclusive_publish_purges_data_of_dropped_tables(spark, lake, tmp_path):
    for _ in range(2):
        lake.gold.publish(make_table_builds(spark, retired=5))
    lake.gold.publish(make_table_builds(spark, a=1), exclusive=True)
    assert read_stored_rows(tmp_path) == [{"id": 0}] * 2


def test_release_is_not_visible_until_approved(spark, lake):
    def inspect_and_reject(candidate):
        assert candidate.read("a").count() == candidate.read_catalog("a").count() == 2
        raise PermissionError

    lake.gold.publish(make_table_builds(spark, a=1))
    with pytest.raises(PermissionError):
        lake.gold.publish(make_table_builds(spark, a=2), approve=inspect_and_reject)
    assert get_visible_row_counts(lake.gold) == {"a": (1, 1)}


def refuse(candidate):
    raise PermissionError


def inject_catalog_failure(monkeypatch, layer, should_fail):
    """Make repointing a catalog name fail whenever `should_fail(table, slot)` is true."""
    original_point_name_to = layer._point_name_to

    def patched_point_name_to(table, entry):
        if should_fail(table, entry["slot"]):
            raise ConnectionError("made-up fault")
        original_point_name_to(table, entry)

    monkeypatch.setattr(layer, "_point_name_to", patched_point_name_to)


@pytest.mark.parametrize("broken", ["a", "b", "state"])
def test_failed_cutover_and_rejected_retry_preserve_previous_release(
    spark, layer, monkeypatch, broken
):
    def failing_save(*args, **kwargs):
        raise ConnectionError("made-up fault")

    layer.publish(make_table_builds(spark, a=1, b=1))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_catalog_failure(
            patch, layer, lambda table, slot: (table, slot) == (broken, "green")
        )
        patch.setattr(StateFile, "save", failing_save)
        layer.publish(make_table_builds(spark, a=2, b=2, new=2))
    assert get_visible_row_counts(layer) == {"a": (1, 1), "b": (1, 1)}
    assert not spark.catalog.tableExists(layer.catalog_name("new"))

    with pytest.raises(PermissionError):
        layer.publish(make_table_builds(spark, a=3, b=3), approve=refuse)
    assert get_visible_row_counts(layer) == {"a": (1, 1), "b": (1, 1)}


def test_failed_catalog_rollback_does_not_expose_rejected_release(
    spark, layer, monkeypatch
):
    requested_slots = set()

    def should_fail(table, slot):
        requested_slots.add(slot)
        return "green" in requested_slots and (table, slot) != ("a", "green")

    layer.publish(make_table_builds(spark, a=1, b=1))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_catalog_failure(patch, layer, should_fail)
        layer.publish(make_table_builds(spark, a=2, b=2))
    with pytest.raises(PermissionError):
        layer.publish(make_table_builds(spark, a=3, b=3), approve=refuse)
    assert get_visible_row_counts(layer) == {"a": (1, 1), "b": (1, 1)}


def test_gold_readers_see_consistent_release_during_publish(spark, lake):
    previous_release = lake.gold.publish(make_table_builds(spark, a=1, b=1))
    with ThreadPoolExecutor(1) as pool:
        publish_future = pool.submit(
            lake.gold.publish, make_table_builds(spark, a=2, b=2)
        )
        while not publish_future.done():
            release = lake.gold.current()
            assert release.read("a").count() == release.read("b").count()
            assert spark.table(lake.gold.catalog_name("a")).count() in (1, 2)
    assert publish_future.result().read("a").count() == 2
    assert previous_release.read("a").count() == 1


def test_register_restores_missing_catalog_tables_from_lake_root(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), Formats("orc", "parquet"), namespace="forgotten")
    for layer in (lake.silver, lake.gold):
        for count in (1, 2):
            layer.publish(make_table_builds(spark, a=count))
        with pytest.raises(PermissionError):
            layer.publish(make_table_builds(spark, a=3), approve=refuse)
    Lake(spark, lake.root, Formats(catalog=None), "forgotten").bronze.publish(
        make_table_builds(spark, a=2)
    )
    for drop_target in (
        "TABLE forgotten_silver.a",
        "VIEW forgotten_gold.a",
        "TABLE forgotten_gold.a_green",
    ):
        spark.sql(f"DROP {drop_target}")

    files_before = list_data_files(tmp_path)
    for _ in range(2):
        assert len(Lake(spark, str(tmp_path)).register()) == 3
        assert [
            spark.table(f"forgotten_{name}.a").count()
            for name in ("bronze", "silver", "gold")
        ] == [2, 2, 2]
    assert list_data_files(tmp_path) == files_before


def test_catalog_table_overwrite_matches_columns_by_name(spark, lake):
    lake.bronze.create_database()
    table = lake.bronze.catalog_table("pairs")
    assert table.create_if_absent(spark.sql("SELECT 1 AS a, 2 AS b"))
    assert not table.create_if_absent(spark.sql("SELECT 0 AS c"))
    table.overwrite(spark.sql("SELECT 4 AS b, 3 AS a"))
    with pytest.raises(ValueError, match="columns"):
        table.overwrite(spark.sql("SELECT 5 AS a, 6 AS c"))
    assert to_multiset(table.read()) == to_multiset([(3, 4)])


def test_session_settings_configure_only_table_formats_in_use(spark, tmp_path):
    formats = Formats("delta", "iceberg")
    settings = formats.session_settings("/lake")
    catalog = (
        Lake(spark, str(tmp_path), formats, "shop").gold.catalog_name("a").split(".")[0]
    )
    assert settings[f"spark.sql.catalog.{catalog}.warehouse"].startswith("/lake/")
    assert len(settings["spark.sql.extensions"].split(",")) == 2
    assert Formats().session_settings("/lake") == {}
