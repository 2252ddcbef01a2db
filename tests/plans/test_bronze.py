import pytest
from pyspark.sql.types import StructType

from tarnhouse.plans.bronze import (
    ingest_csv_with_schema,
    ingest_folder,
    ingest_mixed_folder,
)
from tarnhouse.sources.deliveries import Delivery
from tests.support import to_multiset


@pytest.fixture
def drop(tmp_path):
    (tmp_path / "drop").mkdir()
    return tmp_path / "drop"


def test_ingest_creates_one_table_per_export_and_is_idempotent(lake, drop):
    (drop / "Shop_Sales 2020.CSV").write_text('key,note\n1," a\nb"\n1," a\nb"\n2,\n')
    (drop / "notes.txt").write_text("Not an export.")
    for _ in range(2):
        copies = ingest_folder(lake, str(drop), "Shop_").copies()
        assert [(table, storage) for table, storage, _ in copies] == [
            ("sales_2020", "path"),
            ("sales_2020", "catalog"),
        ]
        assert all(
            to_multiset(df) == to_multiset([(1, " a\nb"), (1, " a\nb"), (2, None)])
            for *_, df in copies
        )


def test_ingest_rejects_table_name_collision_before_writing(lake, drop):
    for filename in ("Shop_Sales.csv", "sales.csv", "other.csv"):
        (drop / filename).write_text("key\n1\n")
    with pytest.raises(ValueError, match="both become the table sales"):
        ingest_folder(lake, str(drop), "Shop_")
    assert lake.bronze.names() == []


def test_ingest_raises_when_folder_has_no_exports(lake, drop):
    with pytest.raises(FileNotFoundError):
        ingest_folder(lake, str(drop))


def test_malformed_records_are_flagged_and_copied_to_error_table(lake, drop):
    (drop / "a.csv").write_text("key,age\n1,30\n2,old\n")
    delivery = Delivery("a", str(drop / "a.csv"), "csv")
    schema = StructType.fromDDL("key int, age int")
    ingested_df = ingest_csv_with_schema(lake, delivery, "people", schema)
    assert to_multiset(ingested_df.select("key", "age", "is_malformed")) == to_multiset(
        [(1, 30, False), (2, None, True)]
    )
    assert to_multiset(
        lake.bronze.read("people_malformed").select("raw_record")
    ) == to_multiset([("2,old",)])


def test_ingest_selects_reader_by_file_extension(spark, lake, drop):
    (drop / "a.csv").write_text("note,key\n x ,1\n")
    (drop / "b.JSON").write_text('{"key": 2, "note": ""}\n')
    spark.sql("SELECT 5 AS note, 3 AS key").write.parquet(str(drop / "c.parquet"))
    ingested_df = ingest_mixed_folder(
        lake, str(drop), "all", StructType.fromDDL("key bigint, note string")
    )
    assert to_multiset(ingested_df) == to_multiset(
        [("csv", 1, " x "), ("json", 2, ""), ("parquet", 3, "5")]
    )
