"""The Bronze job: ingest raw source deliveries without cleaning, so all downstream tables can be rebuilt from them."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnhouse.operators.conform import with_labels, union_by_name
from tarnhouse.session import run_in_parallel
from tarnhouse.sources.csv import RAW_RECORD, CsvReader
from tarnhouse.sources.deliveries import FILE_FORMATS, Delivery, find_deliveries
from tarnhouse.sources.feed import RETURN_MESSAGES_CTE, parse_returns, read_feed
from tarnhouse.sources.raw import RawTables
from tarnhouse.storage.formats import Formats
from tarnhouse.storage.lake import TableBuild, Lake, Release, derive
from tarnhouse.storage.scratch import new_scratch_path

SOURCE_LAYER = "Source"


def ingest_folder(
    lake: Lake,
    folder: str,
    prefix: str = "",
    file_formats: Collection[str] = ("csv",),
    csv: CsvReader = CsvReader(),
) -> Release:
    """Load each export in `folder` into a Bronze table named after it; other entries are ignored."""
    return ingest_deliveries(
        lake, _require_deliveries(lake.spark, folder, file_formats), prefix, csv
    )


def ingest_deliveries(
    lake: Lake,
    deliveries: Iterable[Delivery],
    prefix: str = "",
    csv: CsvReader = CsvReader(),
) -> Release:
    """Overwrite one Bronze table per delivery, inferring its schema. Nothing is written if table names collide."""
    by_table: dict[str, Delivery] = {}
    for delivery in deliveries:
        table = delivery.table_name(prefix)
        if table in by_table:
            raise ValueError(
                f"{by_table[table].path} and {delivery.path} would both become the table {table}"
            )
        by_table[table] = delivery

    def build_table(delivery: Delivery) -> TableBuild:
        return TableBuild(delivery.read(lake.spark, csv), _source_lineage(delivery))

    return lake.bronze.publish(
        dict(
            zip(
                by_table,
                run_in_parallel(lake.spark, build_table, by_table.values()),
                strict=True,
            )
        )
    )


def ingest_csv_with_schema(
    lake: Lake,
    delivery: Delivery,
    table: str,
    schema: StructType,
    csv: CsvReader = CsvReader(),
) -> DataFrame:
    """Load a CSV export with an explicit schema, avoiding the inference scan, and return the stored table.

    A record that doesn't match the schema keeps its parsable values and is flagged `is_malformed`. Its raw text is
    kept in `raw_record`, and it is also copied to `<table>_malformed` for the data producer to review.
    """
    df = csv.read_declared(lake.spark, delivery.path, schema, keep_malformed=True)
    flagged_df = df.withColumn("is_malformed", F.col(RAW_RECORD).isNotNull())
    release = lake.bronze.publish(
        {table: TableBuild(flagged_df, _source_lineage(delivery))}
    )
    malformed_build = derive(
        lambda bronze: bronze.read(table).filter("is_malformed").drop("is_malformed"),
        release,
    )
    return lake.bronze.publish({f"{table}_malformed": malformed_build}).read(table)


def ingest_mixed_folder(
    lake: Lake, folder: str, table: str, schema: StructType
) -> DataFrame:
    """Union a folder's CSV, JSON and Parquet deliveries into one Bronze table with a `source_format` column."""
    deliveries = _require_deliveries(lake.spark, folder, FILE_FORMATS)
    df = union_by_name(
        with_labels(
            delivery.read_as(lake.spark, schema), source_format=delivery.file_format
        )
        for delivery in deliveries
    )
    return lake.bronze.publish(
        {table: TableBuild(df, _source_lineage(*deliveries))}
    ).read(table)


def ingest_return_messages(
    lake: Lake, messages_df: DataFrame, table: str = "return_messages"
) -> DataFrame:
    """Deduplicate, flatten and store the feed's JSON return messages. Malformed ones keep their `raw_record`."""
    parsed_df = parse_returns(
        messages_df.select("message_id", "topic", "product_key", "payload").distinct()
    )
    flat_df = parsed_df.withColumn(
        RAW_RECORD, F.when(~F.col("well_formed"), F.col("payload"))
    ).drop("topic", "payload")
    return lake.bronze.publish(
        {table: TableBuild(flat_df, ((SOURCE_LAYER, "feed_messages"),))}
    ).read(table)


def create_scratch_lake(
    spark: SparkSession, folder: str | None = None, formats: Formats = Formats()
) -> Lake:
    """Create a lake in shared scratch storage. If `folder` is given, attach its raw tables in place as Bronze."""
    lake = Lake(spark, new_scratch_path(spark, "lake"), formats)
    if folder:
        lake.bronze.attach(
            {
                table: delivery.path
                for table, delivery in RawTables(spark, folder).deliveries.items()
            }
        )
    return lake


def query_return_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest a data folder's JSON return messages and return the Bronze table."""
    return ingest_return_messages(
        create_scratch_lake(spark), read_feed(spark, folder)
    ).drop(RAW_RECORD)


def _require_deliveries(
    spark: SparkSession, folder: str, file_formats: Collection[str]
) -> list[Delivery]:
    deliveries = find_deliveries(spark, folder, file_formats)
    if not deliveries:
        raise FileNotFoundError(
            f"{folder} holds no {' or '.join(file_formats)} delivery"
        )
    return deliveries


def _source_lineage(*deliveries: Delivery) -> tuple[tuple[str, str], ...]:
    return tuple((SOURCE_LAYER, delivery.name) for delivery in deliveries)


RETURN_MESSAGES_SQL = (
    f"WITH {RETURN_MESSAGES_CTE} SELECT * EXCLUDE (sent_ts) FROM return_messages"
)
