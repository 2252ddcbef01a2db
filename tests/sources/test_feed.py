"""Tests for feed parsing. All payloads, including the malformed ones, are synthetic."""

from datetime import date, datetime, timezone
from decimal import Decimal

from tarnhouse.session import create_local_dataframe
from tarnhouse.sources.feed import (
    FEED_SCHEMA,
    parse_returns,
    parse_sales,
    parse_price_changes,
)
from tarnhouse.streaming.kafka import from_kafka_records
from tests.support import to_multiset

TIMESTAMP = datetime(2023, 3, 12, 2, 30)
KAFKA_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "headers array<struct<key string, value binary>>"
)


def make_messages_df(spark, topic, payloads):
    rows = [
        (index, topic, 0, index, TIMESTAMP, TIMESTAMP, 1, payload)
        for index, payload in enumerate(payloads)
    ]
    return create_local_dataframe(spark, rows, FEED_SCHEMA)


def test_sales_rejection_reason_is_first_failed_check(spark):
    expected = {
        "2023-01-02,A,1,,,0": None,
        "1/2/2023,A,1,5,6,2.5,": None,
        None: "empty",
        "": "empty",
        "2023-01-02,A,1,5,6": "field_count",
        "2023-01-02,A,1,5,6,2,web,": "field_count",
        "order_date,order_number,order_line_item,customer_key,territory_key,order_quantity": "order_date",
        "2023-01-02,,x,5,6,2": "order_number",
        "2023-01-02,A,1234567890,x,6,2": "order_line_item",
        "2023-01-02,A,1,5,-6,x": "bad_key",
        "2023-01-02,A,1,5,6,1e3": "order_quantity",
    }
    assert (
        dict(
            parse_sales(make_messages_df(spark, "sales", expected))
            .select("payload", "reason")
            .collect()
        )
        == expected
    )


def test_json_type_mismatch_nulls_only_affected_field(spark):
    expected = {
        '{"order_number":"A","return_date":"1/2/2023","carrier":{"fee_cents":5}}': (
            True,
            "A",
            date(2023, 1, 2),
            5,
        ),
        '{"order_number":7,"return_date":"2023-01-02","carrier":"van"}': (
            True,
            None,
            date(2023, 1, 2),
            None,
        ),
        '{"order_number":"A","carrier":{"fee_cents":"5"}}': (True, "A", None, None),
        '{"order_number":"A","carrier":{"via":1,"fee_cents":5,"via":2}}': (
            True,
            "A",
            None,
            5,
        ),
        '{"carrier":[{"fee_cents":5}],"order_number":"A"}': (True, "A", None, None),
        '{"order_number":"A"} {}': (False, None, None, None),
        '[{"order_number":"A"}]': (False, None, None, None),
        '{"order_number":"A","return_': (False, None, None, None),
    }
    parsed_df = parse_returns(make_messages_df(spark, "returns", expected))
    rows = parsed_df.select(
        "payload", "well_formed", "order_number", "return_date", "carrier_fee_cents"
    ).collect()
    assert {payload: tuple(fields) for payload, *fields in rows} == expected


def test_null_price_is_tombstone_and_malformed_price_is_dropped(spark):
    changes_df = parse_price_changes(
        make_messages_df(spark, "prices", ["1.5,2", None, "", "1,2.345", "1,2\n"])
    )
    assert to_multiset(changes_df.select("message_id", "product_price")) == to_multiset(
        [(0, Decimal(2)), (1, None)]
    )


def test_kafka_records_convert_to_feed_messages_in_any_time_zone(as_if_large):
    headers = [
        {"key": "sent_ts", "value": b"2023-03-12 02:30:00"},
        {"key": "message_id", "value": b"41"},
    ]
    record = (
        b"7",
        b"1,2",
        "prices",
        3,
        99,
        TIMESTAMP.replace(tzinfo=timezone.utc),
        headers,
    )
    messages_df = from_kafka_records(
        create_local_dataframe(as_if_large, [record], KAFKA_SCHEMA)
    )
    assert messages_df.dtypes == make_messages_df(as_if_large, "prices", []).dtypes
    assert to_multiset(messages_df) == to_multiset(
        [(41, "prices", 3, 99, TIMESTAMP, TIMESTAMP, 7, "1,2")]
    )


def test_kafka_record_without_headers_is_identified_by_topic_partition_and_offset(
    spark,
):
    positions = [
        ("prices", 3, 99),
        ("prices", 3, 99),
        ("prices", 3, 100),
        ("prices", 4, 99),
        ("sales", 3, 99),
    ]
    df = create_local_dataframe(
        spark,
        [(None, None, *position, TIMESTAMP, None) for position in positions],
        KAFKA_SCHEMA,
    )
    ids, sent_timestamps = zip(
        *from_kafka_records(df).select("message_id", "sent_ts").collect(), strict=True
    )
    assert ids[0] == ids[1] == ids[2] - 1 and len(set(ids)) == 4 and max(ids) < 0
    assert set(sent_timestamps) == {TIMESTAMP}
