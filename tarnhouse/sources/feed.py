"""Envelope schema of the message feed, and payload parsers for its sales, returns and prices topics.

- sales: `order_date,order_number,order_line_item,customer_key,territory_key,order_quantity`, followed by `,channel`
  in newer messages. A later message for the same order line updates it, and quantity 0 cancels it.
- returns: a JSON object with order_number, return_date and return_quantity. Newer messages also include a reason
  and a carrier.
- prices: `cost,price`, effective from the send time, or a null payload (tombstone) to withdraw the product.

The parsers are stateless, so batch and streaming jobs share them. They do not deduplicate redelivered messages.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.parsing import (
    parse_date_sql,
    read_date,
    read_whole_number,
    parse_integer_sql,
)
from tarnhouse.functions.rows import evaluate_once
from tarnhouse.operators.conform import union_by_name
from tarnhouse.sources.raw import read_table
from tarnhouse.storage.ledger import Ledger

FEED_TYPES = {
    "message_id": "bigint",
    "topic": "string",
    "partition_id": "bigint",
    "message_offset": "bigint",
    "sent_ts": "timestamp_ntz",
    "arrived_ts": "timestamp_ntz",
    "product_key": "bigint",
    "payload": "string",
}
FEED_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in FEED_TYPES.items())

SALES_FIELDS = (
    "order_date",
    "order_number",
    "order_line_item",
    "customer_key",
    "territory_key",
    "order_quantity",
    "channel",
)
SENT_DATE = "sent_date"

# Ordering columns for messages with the same key; the latest message takes precedence.
MESSAGE_ORDER = ("sent_ts", "message_id")

# SQL for the null ordering key of a row that no message has updated yet.
NULL_MESSAGE_ORDER = "CAST(NULL AS struct<sent_ts timestamp_ntz, message_id bigint>)"

# Variants preserve each field's JSON type, so the string "2" isn't coerced to a number, nor 2 to a string.
_RETURN_SCHEMA = (
    "order_number variant, return_date variant, return_quantity variant, reason variant"
)
# The carrier is parsed separately, so that a non-object value doesn't affect the other fields.
_CARRIER_SCHEMA = "carrier struct<name variant, fee_cents variant>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_AMOUNT = r"[0-9]{1,10}(\.[0-9]{1,2})?"
_COST_AND_PRICE = rf"\A{_AMOUNT},{_AMOUNT}\z"


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived feed from a data folder, one row per message delivery."""
    return read_table(spark, folder, "feed_messages")


def append_new_messages(
    ledger: Ledger, messages: DataFrame, batch_id: int | None = None
) -> DataFrame:
    """Append the messages not already in the ledger, with their `sent_date`, and return them.

    A redelivery has the same send time as the original, so only messages with matching send dates are scanned. The
    ledger should be partitioned by SENT_DATE.
    """
    return ledger.append_unseen(
        with_sent_date(messages), batch_id, ["message_id"], SENT_DATE
    )


def with_sent_date(messages: DataFrame) -> DataFrame:
    """Add SENT_DATE, which is the same for every delivery of a message."""
    return messages.withColumn(SENT_DATE, F.col("sent_ts").cast("date"))


def parse_sales(messages: DataFrame) -> DataFrame:
    """Parse the comma-separated payload of sales messages into typed columns.

    `field_count` distinguishes the six-field layout from the newer one with a channel. `reason` names the first
    failed validation and is null for well-formed messages.
    """
    sales = messages.filter("topic = 'sales'").withColumn(
        "fields", evaluate_once(F.split("payload", ",", 8))
    )
    order_date, order_number, line_item, customer, territory, quantity, channel = (
        F.get("fields", i) for i in range(7)
    )
    key_pattern = r"\A[0-9]{0,18}\z"
    reason = (
        F.when(F.col("payload").isNull() | (F.col("payload") == ""), "empty")
        .when(~F.col("field_count").isin(6, 7), "field_count")
        .when(F.col("order_date").isNull(), "order_date")
        .when(order_number == "", "order_number")
        .when(~line_item.rlike(r"\A[0-9]{1,9}\z"), "order_line_item")
        .when(~customer.rlike(key_pattern) | ~territory.rlike(key_pattern), "bad_key")
        .when(F.col("order_quantity").isNull(), "order_quantity")
    )
    typed_cols = {
        "order_number": order_number,
        "order_line_item": line_item.try_cast("int"),
        "order_date": read_date(order_date),
        "customer_key": F.nullif(customer, F.lit("")).try_cast("bigint"),
        "territory_key": F.nullif(territory, F.lit("")).try_cast("bigint"),
        "order_quantity": read_whole_number(quantity),
        "channel": F.nullif(channel, F.lit("")),
        "field_count": F.size("fields"),
    }
    return sales.withColumns(typed_cols).withColumn("reason", reason).drop("fields")


def well_formed_sales(messages: DataFrame) -> DataFrame:
    """Parse sales messages and keep only those that pass validation."""
    return parse_sales(messages).filter(F.col("reason").isNull()).drop("reason")


def parse_returns(messages: DataFrame) -> DataFrame:
    """Parse the JSON payload of returns messages and flatten it into typed columns.

    `well_formed` indicates whether the payload is exactly one JSON object. A field that is missing or has
    the wrong type is null and doesn't affect the others.
    """
    # Spark's parser ignores anything after the first value, so wrap the payload in an array with a trailing sentinel.
    # The payload is a single value only if the sentinel is the second and last element.
    sentinel = F.xxhash64("payload")
    wrapped = F.concat(
        F.lit("["),
        F.col("payload"),
        F.lit(',{"_seal":'),
        sentinel.cast("string"),
        F.lit("}]"),
    )
    parsed = F.from_json(
        wrapped, f"array<struct<{_RETURN_SCHEMA}, _seal variant>>", _STRICT_JSON
    )
    first = F.get("parsed", 0)
    second = F.get("parsed", 1)
    is_single_object = (
        (F.size("parsed") == 2)
        & first.isNotNull()
        & (second["_seal"].try_cast("bigint") == sentinel)
    )
    record = F.when(F.col("well_formed"), first)
    carrier = F.when(
        F.col("well_formed"),
        F.from_json("payload", _CARRIER_SCHEMA, _STRICT_JSON)["carrier"],
    )
    typed_cols = {
        "order_number": _json_text(record["order_number"]),
        "return_date": _json_text(record["return_date"]),
        "return_quantity": _json_integer(record["return_quantity"]),
        "reason": _json_text(record["reason"]),
        "carrier_name": _json_text(F.col("carrier.name")),
        "carrier_fee_cents": _json_integer(F.col("carrier.fee_cents")),
    }
    return (
        messages.filter(F.col("topic") == "returns")
        .withColumn("parsed", evaluate_once(parsed))
        .withColumn("well_formed", F.coalesce(is_single_object, F.lit(False)))
        .withColumn("carrier", evaluate_once(carrier))
        .withColumns(typed_cols)
        .withColumn("return_date", read_date(F.col("return_date")))
        .drop("parsed", "carrier")
    )


def parse_price_changes(messages: DataFrame) -> DataFrame:
    """Parse valid prices messages into message_id, product_key, sent_ts, product_cost and product_price.

    A null payload is a tombstone that withdraws the product; its cost and price are null.
    """
    payload = F.col("payload")
    return (
        messages.filter(
            (F.col("topic") == "prices")
            & F.col("product_key").isNotNull()
            & F.col("sent_ts").isNotNull()
        )
        .filter(payload.isNull() | payload.rlike(_COST_AND_PRICE))
        .select(
            "message_id",
            "product_key",
            "sent_ts",
            F.substring_index(payload, ",", 1)
            .try_cast("decimal(12,2)")
            .alias("product_cost"),
            F.substring_index(payload, ",", -1)
            .try_cast("decimal(12,2)")
            .alias("product_price"),
        )
    )


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Return the raw sales, returns and prices messages whose payload can't be parsed, with the rejection `reason`."""
    invalid_prices = messages.filter(
        (F.col("topic") == "prices") & ~F.col("payload").rlike(_COST_AND_PRICE)
    )
    rejected_by_topic = (
        parse_sales(messages).filter("reason IS NOT NULL"),
        parse_returns(messages)
        .filter("NOT well_formed")
        .withColumn("reason", F.lit("json_object")),
        invalid_prices.withColumn("reason", F.lit("cost_and_price")),
    )
    return union_by_name(
        rejected.select(*FEED_TYPES, "reason") for rejected in rejected_by_topic
    )


def _json_text(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def _json_integer(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("int"))


SALES_MESSAGES_CTE = f"""
sales_fields AS (
    SELECT *, {parse_date_sql("f[1]")} AS order_date, {parse_integer_sql("f[6]")} AS order_quantity
    FROM (SELECT DISTINCT *, string_split(payload, ',') AS f FROM feed_messages WHERE topic = 'sales')
),
checked_sales AS (
    SELECT *, CASE
        WHEN coalesce(payload, '') = '' THEN 'empty'
        WHEN len(f) NOT IN (6, 7) THEN 'field_count'
        WHEN order_date IS NULL THEN 'order_date'
        WHEN f[2] = '' THEN 'order_number'
        WHEN NOT regexp_full_match(f[3], '[0-9]{{1,9}}') THEN 'order_line_item'
        WHEN NOT (regexp_full_match(f[4], '[0-9]{{0,18}}') AND regexp_full_match(f[5], '[0-9]{{0,18}}')) THEN 'bad_key'
        WHEN order_quantity IS NULL THEN 'order_quantity' END AS reason
    FROM sales_fields
),
sales_messages AS (
    SELECT message_id, sent_ts, arrived_ts, f[2] AS order_number, try_cast(f[3] AS INTEGER) AS order_line_item,
        order_date, product_key, try_cast(f[4] AS BIGINT) AS customer_key, try_cast(f[5] AS BIGINT) AS territory_key,
        order_quantity, nullif(f[7], '') AS channel, len(f) AS field_count
    FROM checked_sales WHERE reason IS NULL
)"""


def _json_field_sql(path: str, *json_types: str) -> str:
    type_list = ", ".join(f"'{name}'" for name in json_types)
    return f"CASE WHEN json_type(body, '{path}') IN ({type_list}) THEN json_extract_string(body, '{path}') END"


RETURN_MESSAGES_CTE = f"""
return_bodies AS (
    SELECT DISTINCT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*\\{{') THEN payload END AS body
    FROM feed_messages WHERE topic = 'returns'
),
return_messages AS (
    SELECT message_id, sent_ts, product_key, body IS NOT NULL AS well_formed,
        {_json_field_sql("$.order_number", "VARCHAR")} AS order_number,
        {parse_date_sql(_json_field_sql("$.return_date", "VARCHAR"))} AS return_date,
        try_cast({_json_field_sql("$.return_quantity", "BIGINT", "UBIGINT")} AS INTEGER) AS return_quantity,
        {_json_field_sql("$.reason", "VARCHAR")} AS reason,
        {_json_field_sql("$.carrier.name", "VARCHAR")} AS carrier_name,
        try_cast({_json_field_sql("$.carrier.fee_cents", "BIGINT", "UBIGINT")} AS INTEGER) AS carrier_fee_cents
    FROM return_bodies
)"""

PRICE_CHANGES_CTE = f"""
price_changes AS (
    SELECT DISTINCT message_id, product_key, sent_ts,
        try_cast(split_part(payload, ',', 1) AS DECIMAL(12, 2)) AS product_cost,
        try_cast(split_part(payload, ',', 2) AS DECIMAL(12, 2)) AS product_price
    FROM feed_messages
    WHERE topic = 'prices' AND product_key IS NOT NULL AND sent_ts IS NOT NULL
        AND (payload IS NULL OR regexp_full_match(payload, '{_AMOUNT},{_AMOUNT}'))
)"""
