"""Processing of customer erasure (right to be forgotten) requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.names import quoted, snake_case
from tarnhouse.operators.conform import safe_cast
from tarnhouse.operators.skew import skew_join
from tarnhouse.plans.bronze import ingest_deliveries, create_scratch_lake
from tarnhouse.plans.silver import read_export
from tarnhouse.plans.updates import list_stored_tables
from tarnhouse.session import run_in_parallel, create_local_dataframe
from tarnhouse.sources.csv import RAW_RECORD
from tarnhouse.sources.feed import SALES_FIELDS
from tarnhouse.sources.raw import RAW_PREFIX, RawTables
from tarnhouse.storage.formats import PATH_ONLY
from tarnhouse.storage.lake import TableBuild, Lake, Layer
from tarnhouse.storage.ledger import Ledger
from tarnhouse.storage.rewriting import rewrite_matching_partitions
from tarnhouse.storage.scratch import discard_materialized, materialize_and_measure
from tarnhouse.storage.state import StateFile
from tarnhouse.storage.table import PartitionedTable

ERASURE_LOG = "erasure_log"
CUSTOMER_TABLE = "customer"

_LOG_SCHEMA = (
    "layer_name string, table_name string, rows_before bigint, rows_affected bigint, "
    "rows_after bigint, customers_left bigint"
)

_KEY_COLUMNS = ("customer_key", "customer_ref")
_PAYLOAD_COLUMNS = ("payload", "value")
# Group 1 captures the sales payload fields before the customer key; group 2 captures the key.
_PAYLOAD_CUSTOMER_PATTERN = (
    rf"\A((?:[^,]*,){{{SALES_FIELDS.index('customer_key')}}})([^,]*)"
)


def erase_customers(lake: Lake) -> DataFrame:
    """Erase every customer with a request in Bronze from the whole lake; log and return counts per table.

    Their rows are deleted from the customer tables. Other tables with a customer key, including merge and streaming
    tables, retain the rows but null out the key and raw record; in sales payloads the key field is blanked. Keys are
    normalized as in Silver, regardless of stored type. Customer reports are truncated until their next build. Only
    tables with affected rows are rewritten, and the old rows are also purged from standby and superseded folders.

    An interrupted job can be resumed by rerunning it: Bronze, which holds the requests, is rewritten last, and a state
    file marks the erasure as in progress. The log contains only counts. Streams must be stopped while the job runs.
    """
    spark = lake.spark
    progress = StateFile(spark, f"{lake.root}/operations/erasure_progress")
    layer_tables = [
        (release, table)
        for release, table in lake.tables()
        if _find_key_column(release.schema(table).names)
    ]
    if attached := [
        table for release, table in layer_tables if release.is_attached(table)
    ]:
        raise ValueError(
            f"the files of {attached} lie outside the lake, so it can't erase them"
        )
    stored_tables = {
        folder: table
        for folder, table in list_stored_tables(lake).items()
        if _find_key_column(table.read().columns)
    }

    requests = _with_customer_key(read_export(lake.bronze, CUSTOMER_TABLE)).filter(
        F.col("erase_requested").try_cast("boolean")
    )
    erasure_keys, request_count = materialize_and_measure(
        requests.select("_key", F.lit(True).alias("_erased")).distinct(), F.count("*")
    )

    def collect_counts() -> dict[tuple[str, str], tuple[int, int, int]]:
        tables = {
            (release.layer.name, table): release.layer.read(table)
            for release, table in layer_tables
        }
        tables |= {
            tuple(folder.capitalize().split("/", 1)): table.read()
            for folder, table in stored_tables.items()
        }
        return dict(
            zip(
                tables,
                run_in_parallel(
                    spark, lambda df: _counts(df, erasure_keys), tables.values()
                ),
                strict=True,
            )
        )

    before = after = collect_counts()
    if request_count or progress.load().get("under_way"):
        progress.save(progress.load(), under_way=True)
        run_in_parallel(
            spark,
            lambda table: _erase_from_persistent_table(table, erasure_keys),
            stored_tables.values(),
        )
        for layer in reversed(lake.layers):
            affected = {
                table: count > 0
                for (name, table), (_, count, _) in before.items()
                if name == layer.name
            }
            _erase_from_layer(
                layer, affected, erasure_keys, is_emptied=layer is lake.reports
            )
        after = collect_counts()
    discard_materialized(erasure_keys)

    counts = [(*table, *before[table][:2], *after[table][::2]) for table in before]
    entries = create_local_dataframe(spark, counts, _LOG_SCHEMA).withColumn(
        "execution_ts", F.current_timestamp()
    )
    logged_entries = lake.operations(ERASURE_LOG).append(entries)
    progress.save(progress.load(), under_way=False)
    return logged_entries


def query_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest a data folder's customers and sales into a scratch lake, run the erasure and return the counts."""
    lake = create_scratch_lake(spark, formats=PATH_ONLY)
    deliveries = RawTables(spark, folder).deliveries
    pii_sources = [
        delivery
        for table, delivery in deliveries.items()
        if table.startswith((CUSTOMER_TABLE, "sales"))
    ]
    ingest_deliveries(lake, pii_sources, RAW_PREFIX)
    counts = erase_customers(lake).drop("layer_name", "execution_ts")
    return counts.withColumn("table_name", F.concat(F.lit(RAW_PREFIX), "table_name"))


def _find_key_column(columns: list[str]) -> str | None:
    """Find the customer key column by normalized name, falling back to the payload for messages or broker records."""
    by_normalized_name = {snake_case(name): name for name in columns}
    candidates = [*_KEY_COLUMNS, *(_PAYLOAD_COLUMNS if "topic" in columns else ())]
    return next(
        (by_normalized_name[name] for name in candidates if name in by_normalized_name),
        None,
    )


def _with_customer_key(df: DataFrame) -> DataFrame:
    """Add the `_key` join key: the customer key as a normalized integer string, or its raw text if non-numeric."""
    name = _find_key_column(df.columns)
    key = F.col(quoted(name))
    dtype = dict(df.dtypes)[name]
    if name in _PAYLOAD_COLUMNS:
        key = F.nullif(
            F.regexp_extract(key.cast("string"), _PAYLOAD_CUSTOMER_PATTERN, 2),
            F.lit(""),
        )
        dtype = "string"
    return df.withColumn(
        "_key",
        F.coalesce(safe_cast(key, dtype, "bigint").cast("string"), key.cast("string")),
    )


def _counts(df: DataFrame, erasure_keys: DataFrame) -> tuple[int, int, int]:
    """Count a table's total rows, rows matching `erasure_keys`, and distinct customers."""
    per_key = (
        _with_customer_key(df)
        .groupBy("_key")
        .count()
        .join(erasure_keys, "_key", "left")
    )
    counts = per_key.agg(
        F.sum("count"), F.sum(F.when(F.col("_erased"), F.col("count"))), F.count("_key")
    )
    return tuple(count or 0 for count in counts.first())


def _anonymize_rows(df: DataFrame, erasure_keys: DataFrame) -> DataFrame:
    """Return all rows, with identifiers redacted in those matching `erasure_keys`."""

    def redact_column(name: str) -> Column:
        value, redacted = F.col(quoted(name)), F.lit(None)
        if name in _PAYLOAD_COLUMNS:
            redacted = F.regexp_replace(
                value.cast("string"), _PAYLOAD_CUSTOMER_PATTERN, "$1"
            ).cast(df.schema[name].dataType)
        return F.when(F.col("_erased"), redacted).otherwise(value)

    pii_cols = {_find_key_column(df.columns), RAW_RECORD} & set(df.columns)
    flagged = skew_join(_with_customer_key(df), erasure_keys, ["_key"], "left")
    return flagged.withColumns({name: redact_column(name) for name in pii_cols}).drop(
        "_key", "_erased"
    )


def _erase_from_layer(
    layer: Layer, affected: dict[str, bool], erasure_keys: DataFrame, is_emptied: bool
) -> None:
    """Erase customers from a layer. `affected` maps each table with a customer key to whether it has matching rows."""
    release = layer.current()

    def apply_erasure(table: str) -> DataFrame:
        if is_emptied:
            return release.read(table).limit(0)
        if table.startswith(CUSTOMER_TABLE):
            return skew_join(
                _with_customer_key(release.read(table)),
                erasure_keys,
                ["_key"],
                "left_anti",
            ).drop("_key")
        return _anonymize_rows(release.read(table), erasure_keys)

    # Skip streaming tables, which were already rewritten along with the stream's other tables.
    if tables := [
        table
        for table in affected
        if (affected[table] or is_emptied) and not release.is_streamed(table)
    ]:
        layer.publish(
            {
                table: TableBuild(apply_erasure(table), release.sources(table))
                for table in tables
            }
        )
    layer.clear_standby(affected)


def _erase_from_persistent_table(
    table: Ledger | PartitionedTable, erasure_keys: DataFrame
) -> None:
    rewrite_matching_partitions(
        table,
        find=lambda df: skew_join(
            _with_customer_key(df), erasure_keys, ["_key"], "left_semi"
        ),
        change=lambda df: _anonymize_rows(df, erasure_keys),
    )


ERASURE_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT 'raw_{table}' AS table_name, count(*) AS rows_before, count(erased) AS rows_affected,
        count(*) - {"count(erased)" if table == CUSTOMER_TABLE else 0} AS rows_after,
        count(DISTINCT customer_key) - count(DISTINCT erased) AS customers_left
    FROM raw_{table}
    LEFT JOIN (SELECT DISTINCT customer_key AS erased FROM raw_customer WHERE erase_requested)
        ON customer_key = erased"""
    for table in (CUSTOMER_TABLE, "sales_2020", "sales_2021", "sales_2022")
)
