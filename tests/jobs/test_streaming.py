"""Verify that streaming tables recover from failures between any two writes and handle duplicates across batches."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tarnhouse.plans.bronze import create_scratch_lake
from tarnhouse.plans.gold import TERRITORY_PERFORMANCE_SQL
from tarnhouse.plans.silver import union_sales_exports, refresh_silver
from tarnhouse.plans.updates import LIVE_TABLES, live_job
from tarnhouse.session import create_local_dataframe
from tarnhouse.sources.feed import FEED_SCHEMA, read_feed
from tarnhouse.storage.formats import PATH_ONLY
from tarnhouse.storage.lake import TableBuild
from tarnhouse.streaming import bronze, gold, monitors, silver
from tarnhouse.streaming.job import read_file_stream
from tests.faults import count_restarts
from tests.support import assert_same_table, to_multiset, run_sql

pytestmark = pytest.mark.usefixtures("unreliable_storage")

EXPECTED = {
    "bronze_feed": bronze.BRONZE_FEED_SQL,
    "sales": silver.STREAMED_SALES_SQL,
    "prices": silver.LATEST_PRICES_SQL,
    "matched_returns": silver.MATCHED_RETURNS_SQL,
    "product_performance": gold.LIVE_PRODUCT_PERFORMANCE_SQL,
    "territory_performance": TERRITORY_PERFORMANCE_SQL,
    "sales_windows": monitors.SALES_WINDOWS_SQL,
    "feed_quality": monitors.FEED_QUALITY_SQL,
}


def run_stream_with_restart(lake, table, input_dir):
    """Stream one file per micro-batch, injecting one extra failure between processing a batch and committing it."""
    pending_failures = [InterruptedError("made-up stop")]

    def start_job():
        job = live_job(lake, table)
        original_apply = job.apply

        def apply_and_fail_once(batch_df, batch_id):
            original_apply(batch_df, batch_id)
            if batch_id == 1 and pending_failures:
                raise pending_failures.pop()

        job.apply, job.compact_every = apply_and_fail_once, 2
        job.catch_up(
            read_file_stream(
                lake.spark, str(input_dir), LIVE_TABLES[table].schema, files_per_batch=1
            )
        )

    assert count_restarts(start_job) >= 2
    return live_job(lake, table)


@pytest.mark.parametrize("table", EXPECTED)
def test_restarted_stream_matches_uninterrupted_run(
    spark, awkward_folder, tmp_path, ahead, table
):
    def stream_with_faults(table):
        lake = create_scratch_lake(spark, awkward_folder, PATH_ONLY)
        refresh_silver(lake, LIVE_TABLES[table].dimensions)
        reads_feed = LIVE_TABLES[table].schema == FEED_SCHEMA
        rows = (
            read_feed(spark, awkward_folder)
            if reads_feed
            else union_sales_exports(lake.bronze)
        ).toArrow()
        if not reads_feed:
            empty_builds = {
                name: TableBuild(lake.bronze.read(name).limit(0))
                for name in ("sales_2021", "sales_2022")
            }
            count_restarts(lambda: lake.bronze.publish(empty_builds))
        (tmp_path / table).mkdir()
        for part in range(3):
            pq.write_table(
                rows.take(list(range(part, len(rows), 3))),
                tmp_path / table / f"{part}.parquet",
            )
        return run_stream_with_restart(lake, table, tmp_path / table).read().toArrow()

    assert_same_table(
        ahead(stream_with_faults), run_sql(awkward_folder, EXPECTED[table])
    )


def test_file_notifications_load_each_file_once_including_late_arrivals(
    spark, lake, tmp_path
):
    def write_notifications(*file_names):
        notifications = [[name and str(tmp_path / name)] for name in file_names]
        create_local_dataframe(
            spark, notifications, bronze.FILE_NOTIFICATION_SCHEMA
        ).write.parquet(str(tmp_path / "inbox"), "append")

    header = "order_quantity,order_number,order_line_item,order_date,product_key,customer_key,territory_key\n"
    (tmp_path / "early.csv").write_text(header + " 2,A,1,,1,1,1\n" * 2)
    write_notifications("late.csv", None)
    write_notifications("early.csv", "early.csv")
    write_notifications("early.csv")
    job = run_stream_with_restart(lake, "announced_sales", tmp_path / "inbox")
    assert to_multiset(job.read()) == to_multiset(
        [("early", 3, "LOADED", 2, 2), ("late", 1, "MISSING", 0, 0)]
    )

    (tmp_path / "late.csv").write_text(header + "3,B,1,,1,1,1\n")
    write_notifications("late.csv")
    job.catch_up(
        read_file_stream(
            spark, str(tmp_path / "inbox"), bronze.FILE_NOTIFICATION_SCHEMA
        )
    )
    loaded_df = job.table.read().select(
        "delivery_name", "order_number", "order_quantity"
    )
    assert to_multiset(loaded_df) == {("early", "A", " 2"): 2, ("late", "B", "3"): 1}


def test_many_files_with_same_name_load_once_in_few_spark_jobs(spark, tmp_path):
    paths = [tmp_path / f"day {i}" / "sales.csv" for i in range(1000)]
    for i, path in enumerate(paths):
        path.parent.mkdir()
        path.write_text(f"key,note\n{i},x\n" if i % 2 else f"note,key\nx,{i}\n")
    notifications = [[str(path)] for path in paths] + [
        [f"file://{paths[0].parent}//sales.csv"]
    ]
    job = bronze.AnnouncedFiles(spark, str(tmp_path / "bronze"), PATH_ONLY, ["key"])

    spark.sparkContext.setJobGroup(tmp_path.name, "many notices")
    job.apply(
        create_local_dataframe(spark, notifications, bronze.FILE_NOTIFICATION_SCHEMA), 0
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(tmp_path.name)) < 25
    loaded_df = job.table.read().select("delivery_path", "key")
    assert to_multiset(loaded_df) == to_multiset(
        (f"file:{path}", str(i)) for i, path in enumerate(paths)
    )


def test_ingests_rows_and_files_from_raw_broker_records_exactly_once(
    spark, lake, tmp_path
):
    (tmp_path / "2020").mkdir()
    header = "order_quantity,order_number,order_line_item,order_date,product_key,customer_key,territory_key"
    (tmp_path / "2020/sales.csv").write_text(f"{header}\n" + " 2,A,1,,5,1,1\n" * 2)
    sales_record = ("sales", 0, 1, b"7", b"someday,B,1,,3,x,web")
    path = str(tmp_path / "2020/sales.csv").encode()
    invalid_records = [
        ("sales", 0, 2, None, None),
        ("sales", 0, 2**20, b"7", b"cut,off"),
    ]
    batches = [
        [
            sales_record,
            sales_record,
            ("paths", 0, 0, None, path),
            ("other", 0, 0, None, b"1,2,3,4,5,6"),
        ],
        [
            *invalid_records,
            ("paths", 0, 1, None, path),
            ("paths", 0, 2, None, b"/nowhere.csv"),
        ],
        [sales_record, *invalid_records, ("sales", 0, 1, None, b",,,,,")],
    ]
    for records in batches:
        create_local_dataframe(spark, records, bronze.RECORD_SCHEMA).write.parquet(
            str(tmp_path / "inbox"), "append"
        )

    job = run_stream_with_restart(lake, "broker_sales", tmp_path / "inbox")
    assert to_multiset(job.read()) == {
        ("2020/sales.csv", None, None, 5, None, "A", "1", "1", "1", " 2", None): 2,
        ("sales", 0, 1, 7, "someday", "B", "1", None, "3", "x", "web"): 1,
        ("sales", 0, 1, *[None] * 8): 1,
    }
    assert to_multiset(job.copies[0].read()) == to_multiset(job.copies[1].read())
    assert to_multiset(job.rejected.read().drop("ingest_batch")) == to_multiset(
        invalid_records
    )
    assert to_multiset(
        job.deliveries().select("notice_count", "load_status")
    ) == to_multiset([(2, "LOADED"), (1, "MISSING")])


def test_restart_is_idempotent_and_rejects_different_checkpoint(
    spark, awkward_folder, tmp_path
):
    stream_df = read_file_stream(spark, f"{awkward_folder}/feed_*", FEED_SCHEMA)
    job = bronze.BronzeFeed(spark, str(tmp_path / "feed"))
    for _ in range(2):
        job.catch_up(stream_df)
    parquet_rows, orc_rows = (to_multiset(copy.read()) for copy in job.copies)
    assert parquet_rows == orc_rows
    assert parquet_rows.total() == read_feed(spark, awkward_folder).count()

    with pytest.raises(StreamingQueryException, match="another progress folder"):
        job.catch_up(stream_df, str(tmp_path / "other"))
