"""Quarantine for order lines and feed messages that fail validation, with their rejection reasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.operators.skew import fits_broadcast, skew_join
from tarnhouse.plans.bronze import create_scratch_lake
from tarnhouse.plans.silver import LINE_KEY, SALES_COLUMNS, SALES_CTE, refresh_silver
from tarnhouse.quality.keys import SALES_FOREIGN_KEYS, key_usage
from tarnhouse.sources.feed import (
    FEED_TYPES,
    SALES_MESSAGES_CTE,
    parse_sales,
    read_feed,
    append_new_messages,
)
from tarnhouse.storage.formats import PATH_ONLY
from tarnhouse.storage.lake import TableBuild, Lake, Release, TableReader, derive
from tarnhouse.storage.ledger import Ledger
from tarnhouse.storage.scratch import materialize, new_scratch_path

VALIDATED_TABLE = "sales_validated"
QUARANTINE_TABLE = "sales_quarantine"

# Failure condition for each rule, in the order reasons are reported. Guest orders have a null customer key.
SALES_RULES = {
    "no_order_number": "order_number IS NULL OR order_number = ''",
    "bad_date": "order_date IS NULL",
    "bad_quantity": "order_quantity IS NULL OR order_quantity <= 0",
    "unknown_product": "product_key IS NULL OR orphan_product_key",
    "unknown_territory": "territory_key IS NULL OR orphan_territory_key",
    "unknown_customer": "orphan_customer_key",
}


def checked_sales(silver: TableReader) -> DataFrame:
    """Return every order line with `reasons`, a comma-separated list of violated rules that is empty for valid lines.

    Lines are joined to the orphan keys rather than the full dimensions. There are usually few enough orphans to
    broadcast, which avoids shuffling the lines regardless of dimension size. Otherwise the result is
    materialized so that reusing it doesn't repeat the shuffle.
    """
    lines = sales = silver.read("sales")
    orphans = materialize(
        key_usage({"sales": sales.select(*SALES_FOREIGN_KEYS)}, silver).filter(
            "is_orphan"
        )
    )
    for key in SALES_FOREIGN_KEYS:
        orphan_flags = orphans.filter(F.col("column_name") == key).selectExpr(
            f"key AS {key}", f"true AS orphan_{key}"
        )
        lines = skew_join(lines, orphan_flags, [key], "left", LINE_KEY)
    violation_exprs = [
        F.when(F.expr(condition), rule) for rule, condition in SALES_RULES.items()
    ]
    checked_df = lines.select(
        *sales.columns, F.concat_ws(",", *violation_exprs).alias("reasons")
    )
    return checked_df if fits_broadcast(orphans) else materialize(checked_df)


def validate_sales(lake: Lake) -> Release:
    """Split Silver sales into `sales_validated` and `sales_quarantine` and publish both in one release."""
    checked = derive(checked_sales, lake.silver.current())
    is_valid = F.col("reasons") == ""
    return lake.silver.publish(
        {
            VALIDATED_TABLE: TableBuild(
                checked.rows.filter(is_valid).drop("reasons"), checked.sources
            ),
            QUARANTINE_TABLE: TableBuild(
                checked.rows.filter(~is_valid), checked.sources
            ),
        }
    )


def rejected_messages(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed sales messages with their original feed columns and rejection `reason`."""
    return parsed_df.filter("reason IS NOT NULL").select(*FEED_TYPES, "reason")


def quarantine_messages(quarantine: Ledger, messages: DataFrame) -> DataFrame:
    """Append malformed sales messages not already quarantined, keeping them intact for repair and replay."""
    return append_new_messages(quarantine, rejected_messages(parse_sales(messages)))


def query_sales_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Validate a data folder's order lines and return the quarantined ones."""
    lake = create_scratch_lake(spark, folder, PATH_ONLY)
    refresh_silver(lake, ["sales", "product", "customer", "territory"])
    return validate_sales(lake).read(QUARANTINE_TABLE).select(*SALES_COLUMNS, "reasons")


def query_feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Validate a data folder's sales messages and return the quarantined ones."""
    quarantine = Ledger(spark, new_scratch_path(spark, "quarantine"))
    quarantine_messages(quarantine, read_feed(spark, folder))
    return quarantine.read().select("message_id", "reason", "payload")


SALES_QUARANTINE_SQL = f"""
WITH {SALES_CTE}
SELECT * FROM (
    SELECT *, concat_ws(',',
        if(coalesce(order_number, '') = '', 'no_order_number', NULL),
        if(order_date IS NULL, 'bad_date', NULL),
        if(order_quantity > 0, NULL, 'bad_quantity'),
        if(product_key IN (SELECT product_key FROM raw_product), NULL, 'unknown_product'),
        if(territory_key IN (SELECT sales_territory_key FROM raw_territory), NULL, 'unknown_territory'),
        if(customer_key IS NULL OR customer_key IN (SELECT customer_key FROM raw_customer), NULL, 'unknown_customer')
    ) AS reasons
    FROM sales
) WHERE reasons <> ''"""

FEED_QUARANTINE_SQL = f"""
WITH {SALES_MESSAGES_CTE} SELECT message_id, reason, payload FROM checked_sales WHERE reason IS NOT NULL"""
