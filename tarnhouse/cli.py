"""Run a single job against a lake. Failed jobs exit with a non-zero status so that schedulers can detect them."""

import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from tarnhouse.lineage.tables import run_lineage
from tarnhouse.operations.audit import run_audit
from tarnhouse.operations.erasure import erase_customers
from tarnhouse.operations.restatements import refresh_gold_with_restatements
from tarnhouse.plans.bronze import ingest_folder
from tarnhouse.plans.daily import DAILY_CSV, RETRY_DELAY_SECONDS, run_daily
from tarnhouse.plans.gold import refresh_gold
from tarnhouse.plans.live import run_streaming_pipeline
from tarnhouse.plans.reports import REPORTS, refresh_reports
from tarnhouse.plans.silver import refresh_silver
from tarnhouse.plans.star import refresh_star
from tarnhouse.plans.updates import LIVE_TABLES, MERGES, archive_bronze_feed, live_job
from tarnhouse.quality.parity import check_copies
from tarnhouse.quality.profiles import run_column_profile, run_quality
from tarnhouse.quality.quarantine import validate_sales
from tarnhouse.session import build_session
from tarnhouse.sources.deliveries import FILE_FORMATS
from tarnhouse.sources.feed import FEED_SCHEMA
from tarnhouse.storage.formats import Formats
from tarnhouse.storage.lake import Lake
from tarnhouse.storage.scratch import scratch_scope
from tarnhouse.streaming.bronze import BrokerRecords
from tarnhouse.streaming.job import read_file_stream
from tarnhouse.streaming.kafka import from_kafka_records, read_kafka_stream

KAFKA_PREFIX = "kafka://"
_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line and show the first rows if it returns a DataFrame."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    options = vars(_build_parser().parse_args(argv))
    job, root, namespace, catalog_format = map(
        options.pop, ("job", "lake", "namespace", "catalog_format")
    )
    formats = Formats(
        options.pop("path_format"), None if catalog_format == "none" else catalog_format
    )
    spark = build_session(f"tarnhouse {job.__name__}", formats.session_settings(root))
    with scratch_scope(spark):
        result = job(Lake(spark, root, formats, namespace), **options)
        if isinstance(result, DataFrame):
            result.show(_MAX_DISPLAY_ROWS, truncate=60)


def merge(lake: Lake, table: str, source: str, file_format: str) -> None:
    """Merge one batch into an incrementally maintained table."""
    spark = lake.spark
    batch_df = (
        DAILY_CSV.read_text(spark, source)
        if file_format == "csv"
        else spark.read.load(source, file_format)
    )
    MERGES[table](lake, batch_df)


def stream(
    lake: Lake, table: str, source: str, progress: str | None, interval: str | None
) -> None:
    """Stream from a Parquet directory or Kafka into a live table."""
    job = live_job(lake, table)
    schema = LIVE_TABLES[table].schema
    servers = source.removeprefix(KAFKA_PREFIX)
    if not source.startswith(KAFKA_PREFIX):
        stream_df = read_file_stream(lake.spark, source, schema)
    elif isinstance(job, BrokerRecords):
        stream_df = read_kafka_stream(lake.spark, servers, job.topics)
    elif schema == FEED_SCHEMA:
        stream_df = from_kafka_records(read_kafka_stream(lake.spark, servers))
    else:
        raise ValueError(
            f"{table} follows a folder; paths and CSV rows from Kafka go to broker_sales"
        )
    job.start(stream_df, progress, interval).awaitTermination()


def live(lake: Lake, source: str, progress: str | None, interval: str | None) -> None:
    """Stream the feed from a Parquet directory or Kafka through Bronze, Silver and Gold."""
    if source.startswith(KAFKA_PREFIX):
        feed_df = from_kafka_records(
            read_kafka_stream(lake.spark, source.removeprefix(KAFKA_PREFIX))
        )
    else:
        feed_df = read_file_stream(lake.spark, source, FEED_SCHEMA)
    run_streaming_pipeline(lake, feed_df, progress, interval)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tarnhouse", description=__doc__)
    parser.add_argument("--lake", required=True, help="root folder of the lake")
    parser.add_argument(
        "--path-format",
        default=Formats.path,
        help="format of the path tables, such as delta",
    )
    parser.add_argument(
        "--catalog-format",
        default=Formats.catalog,
        help="format of the catalog tables, or none",
    )
    parser.add_argument("--namespace", help="start of the catalog databases' names")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(name: str, job: Callable, **defaults: object) -> ArgumentParser:
        """Register a subcommand that calls `job` with the lake and the parsed options as keyword arguments."""
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job, **defaults)
        return subparser

    daily_parser = add_command("daily", run_daily)
    daily_parser.add_argument("source_folder", help="folder of CSV exports")
    daily_parser.add_argument(
        "--prefix",
        default="",
        help="start of the file names that isn't part of the table names",
    )
    daily_parser.add_argument(
        "--resume",
        action="store_true",
        help="skip the steps that an unfinished run has done",
    )
    daily_parser.add_argument(
        "--retry-delay",
        type=float,
        default=RETRY_DELAY_SECONDS,
        help="seconds before the retry",
    )

    bronze_parser = add_command("bronze", ingest_folder, csv=DAILY_CSV)
    bronze_parser.add_argument("folder", help="folder of exports")
    bronze_parser.add_argument(
        "--prefix",
        default="",
        help="start of the file names that isn't part of the table names",
    )
    bronze_parser.add_argument(
        "--file-formats", nargs="+", choices=FILE_FORMATS, default=["csv"]
    )

    add_command("silver", refresh_silver)

    gold_parser = add_command("gold", refresh_gold)
    gold_parser.add_argument(
        "--keep-previous",
        action="store_true",
        help="spare the release before, for running queries",
    )

    add_command("star", refresh_star)
    add_command("restate", refresh_gold_with_restatements)
    add_command("audit", run_audit)
    add_command("quality", run_quality)
    add_command("lineage", run_lineage)
    add_command("profile", run_column_profile)
    add_command("validate", validate_sales)
    add_command("check-copies", check_copies)
    add_command("erase", erase_customers)
    add_command("register", Lake.register)

    archive_parser = add_command("archive", archive_bronze_feed)
    archive_parser.add_argument(
        "cutoff",
        type=datetime.fromisoformat,
        help="rows that arrived before this time are old",
    )

    reports_parser = add_command("reports", refresh_reports)
    reports_parser.add_argument(
        "names", nargs="+", choices=REPORTS, metavar="REPORT", help=", ".join(REPORTS)
    )
    reports_parser.add_argument(
        "--today",
        type=date.fromisoformat,
        default=date.today(),
        help="first day to predict",
    )

    merge_parser = add_command("merge", merge)
    merge_parser.add_argument("table", choices=MERGES)
    merge_parser.add_argument("source", help="file or folder that holds the load")
    merge_parser.add_argument("--file-format", choices=FILE_FORMATS, default="parquet")

    stream_parser = add_command("stream", stream)
    stream_parser.add_argument("table", choices=LIVE_TABLES)
    for job_parser in (stream_parser, add_command("live", live)):
        job_parser.add_argument("source", help=f"a folder, or {KAFKA_PREFIX}host:port")
        job_parser.add_argument(
            "--progress",
            help="folder for the stream's progress; by default beside its tables",
        )
        job_parser.add_argument(
            "--interval",
            help="such as '5 minutes'; without it the job ends once it has caught up",
        )
    return parser
