"""A small edge-case dataset for tests. All values, including corrupted text, are synthetic.

Values are sampled from small pools, so ties, duplicates, conflicts and nulls are common. Each key type has a hot key.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "money": pa.decimal128(12, 2),
    "moment": pa.timestamp("us"),
    "strings": pa.list_(pa.string()),
}

_SALES_KEYS_SCHEMA = "order_number string, order_line_item int, product_key bigint, customer_key bigint, territory_key bigint"
SCHEMAS = {
    "raw_sales_2020": f"{_SALES_KEYS_SCHEMA}, order_date date, order_quantity int",
    "raw_sales_2021": f"{_SALES_KEYS_SCHEMA}, order_date string, order_quantity string",
    "raw_sales_2022": f"order_quantity string, order_date string, {_SALES_KEYS_SCHEMA}",
    "raw_returns": "product_key bigint, return_date date, territory_key bigint, return_quantity int",
    "raw_product": (
        "product_key bigint, product_subcategory_key bigint, product_sku string, product_name string, "
        "model_name string, product_description string, product_color string, product_size string, "
        "product_style string, product_cost money, product_price money"
    ),
    "raw_customer": (
        "customer_key bigint, first_name string, last_name string, birth_date date, email string, "
        "loyalty_card string, annual_income int, occupation string, erase_requested boolean, notes string"
    ),
    "raw_product_subcategories": "product_subcategory_key bigint, subcategory_name string, product_category_key bigint",
    "raw_product_categories": "product_category_key bigint, category_name string",
    "raw_territory": "sales_territory_key bigint, region string, country string, continent string",
    "raw_calendar": "calendar_date date",
    "feed_messages": (
        "message_id bigint, topic string, partition_id bigint, message_offset bigint, "
        "sent_ts moment, arrived_ts moment, product_key bigint, payload string"
    ),
    "job_log": (
        "entry_id bigint, workflow_name string, run_date date, layer_name string, table_name string, attempt int, "
        "processing_status string, execution_ts moment, row_count bigint, duplicate_count bigint, "
        "null_value_count bigint, schema_definition string, source_tables strings, error_text string"
    ),
}

_PRODUCTS = [1] * 6 + [2, 3, 4, 5, 6, 7, -8, 9_000_000_001, 404, None]
_CUSTOMERS = [1] * 12 + [*range(2, 24), 9_000_000_002, None]
_TERRITORIES = [1, 1, 1, 2, 3, 4, 99, None]
_ORDERS = ["A1"] * 8 + [
    "a1",
    "A1 ",
    "A/1",
    "Ä1",
    "",
    None,
    *(f"B{number}" for number in range(12)),
]
_DATES = [
    date(2020, 12, 30),
    date(2020, 12, 31),
    date(2021, 1, 1),
    date(2021, 1, 2),
    date(2021, 3, 14),
    None,
]
_DATE_STRINGS = [
    *(
        "2020-12-30",
        "2020-12-31",
        "2021-01-02",
        "1/2/2021",
        "01/02/2021",
        "2021-02-01",
        "2021-12-31",
        "2022-01-01",
    ),
    *(
        "\t2022-01-02\r\n",
        " 3/14/2022 ",
        "2022-09-30",
        "2021-02-30",
        "31/12/2021",
        "20220314",
        "2021-1-2",
        "",
        None,
    ),
]
_QUANTITY_STRINGS = [
    *(
        "1",
        "1",
        "1",
        "1",
        "2",
        "2",
        "3",
        "2.0",
        "2.5",
        "-2.9",
        ".5",
        "4.",
        "+2",
        "007",
        " 3 ",
        "3\n",
        "0",
        "-1",
        "400",
    ),
    *(
        "2147483647",
        "2147483648",
        "1e3",
        "1,000",
        "1.2.3",
        ".",
        "-",
        "٣",
        "bad",
        "",
        None,
    ),
]
_TEXTS = [
    "plain",
    "Plain",
    "plain ",
    "",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "größe 😀",
    None,
]
_EMAILS = [
    "a@x.test",
    " A@X.test ",
    "É@x.test",
    "é@x.test",
    "c@1",
    "b@x.test\t",
    "b@x.test",
    "n/a",
    "",
]
_AMOUNTS = [
    Decimal("0.00"),
    Decimal("0.10"),
    Decimal("19.99"),
    Decimal("19.99"),
    Decimal("250.00"),
    None,
]
_PRICE_PAYLOADS = [
    "1,2",
    "1.5,2.00",
    "1,3",
    "1,3.1",
    "9999999999.99,0",
    "1,2\n",
    "1.234,2",
    "1,2,3",
    "-1,2",
    "",
    None,
]
_RETURN_PAYLOADS = [
    *[
        f'{{"order_number":"{order}","return_date":"2023-03-12","return_quantity":1}}'
        for order in ("A1", "A1", "B1")
    ],
    ' {"return_quantity":-3, "extra":[1,{}], "order_number":"A1", "reason":"d\\u00e9faut \\"x\\""} ',
    '{"order_number":"A1","return_date":"3/1/2023","carrier":{"name":"van","fee_cents":350}}',
    '{"order_number":7,"return_date":20230301,"return_quantity":"2","reason":{"a":1},"carrier":"van"}',
    '{"order_number":"B1","return_quantity":2.0,"reason":true,"carrier":{"name":5,"fee_cents":2147483648}}',
    '{"order_number":null,"return_date":"2023-02-30","return_quantity":1e1,"carrier":[{"name":"van"}]}',
    *(
        "{}",
        '{"order_number":"A1"} x',
        '{"order_number":"A1"},{}',
        '[{"order_number":"A1"}]',
        "{'reason':'a'}",
    ),
    *('{"order_number":"A', '"text"', "7", "null", "", None),
]
_LOGGED_SCHEMAS = [
    *(
        "a:int;b:string",
        "a:int;b:string",
        "b:string;a:int",
        "a:bigint;b:string;c:map<a:b>",
        "a:int;a:date;junk;:x",
    ),
    *("A:int; b:string;b:", "", None),
]
_LOGGED_TABLES = ["hot"] * 9 + [f"t{number}" for number in range(14)] + ["T1", "é", ""]


def write_data_folder(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table to `folder` as Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in SCHEMAS.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, columns.split(", "))
            ]
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)

    def generate_rows(count: int, **pools: list) -> list[dict]:
        return [
            {column: rng.choice(pool) for column, pool in pools.items()}
            for _ in range(count)
        ]

    def with_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = (
            rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 4)
        )
        return rng.sample(all_rows, len(all_rows))

    def with_ids(rows: list[dict], id_column: str) -> list[dict]:
        return [
            row | {id_column: row_id}
            for row_id, row in enumerate(rng.sample(rows, len(rows)), start=-3)
        ]

    key_pools = {
        "order_number": _ORDERS,
        "order_line_item": [1, 1, 1, 2, 7, 8, 9, None],
        "product_key": _PRODUCTS,
        "customer_key": _CUSTOMERS,
        "territory_key": _TERRITORIES,
    }
    typed_sales = generate_rows(
        150,
        **key_pools,
        order_date=_DATES,
        order_quantity=[1, 1, 2, 3, 0, -1, 90, None],
    )
    stringified_sales = [
        row
        | {name: _str_or_none(row[name]) for name in ("order_date", "order_quantity")}
        for row in typed_sales
    ]
    untyped_sales = generate_rows(
        500, **key_pools, order_date=_DATE_STRINGS, order_quantity=_QUANTITY_STRINGS
    )
    reformatted_sales = [
        row | {"order_quantity": "2.0"}
        for row in untyped_sales
        if row["order_quantity"] == "2"
    ]

    # Cover a daylight saving time gap, plus timestamps exactly at and just past the jobs' thresholds.
    base_ts = datetime(2023, 3, 12, 2)
    offsets = [
        timedelta(minutes=minutes)
        for minutes in (-721 * 60, -720 * 60, -61, 0, 0, 30, 60, 70, 71, 5000)
    ]
    timestamps = [base_ts + offset for offset in offsets] + [
        base_ts + timedelta(microseconds=1)
    ]
    price_timestamps = [
        datetime(2020, 12, 31),
        datetime(2020, 12, 31, 0, 0, 0, 1),
        datetime(2021, 6, 1, 12),
        None,
    ]
    price_timestamps += [
        datetime(2022, 1, 1),
        datetime(2022, 3, 13, 23),
        datetime(2022, 8, 1),
        datetime(2023, 1, 1),
    ]
    envelope = {
        "partition_id": [0, 0, 1],
        "message_offset": [*range(-70, 200), 2**40],
        "product_key": _PRODUCTS,
        "sent_ts": [*timestamps, None],
        "arrived_ts": timestamps,
    }
    payload_rows = generate_rows(
        300,
        day=_DATE_STRINGS[:10] * 3 + _DATE_STRINGS,
        order=_ORDERS,
        line=["1", "1", "1", "2", "2", "007", "3", "4", "5", "", "1234567890"],
        customer=["1"] * 9 + ["", "", "-1", "9" * 18, "9" * 19],
        territory=["1"] * 5 + ["2", "2", "", " 2"],
        quantity=["0", "1", "2", "3"] * 9 + _QUANTITY_STRINGS,
    )
    suffixes = ["", "", "", ",", ",web", ", shop\n", ",a,"]
    sales_payloads = [
        ",".join(value or "" for value in row.values()) + rng.choice(suffixes)
        for row in payload_rows
    ]
    price_envelope = envelope | {
        "sent_ts": price_timestamps,
        "arrived_ts": [datetime(2021, 1, 1), *timestamps],
    }
    messages = [
        *generate_rows(
            400,
            **envelope,
            topic=["sales"],
            payload=[*sales_payloads, "", "", None, None],
        ),
        *generate_rows(120, **envelope, topic=["returns"], payload=_RETURN_PAYLOADS),
        *generate_rows(
            150, **price_envelope, topic=["prices"], payload=_PRICE_PAYLOADS
        ),
        *generate_rows(
            9, **envelope, topic=["Sales", "a/b=c", ""], payload=sales_payloads
        ),
    ]

    known_sources = [*_LOGGED_TABLES, "file", None]
    sources_by_table = {
        table: rng.sample(known_sources, rng.choice([1, 1, 2]))
        for table in _LOGGED_TABLES
    }
    log_entries = generate_rows(
        400,
        workflow_name=["w1", "w1", "w2", "W2"],
        run_date=[date(2023, 3, day) for day in range(1, 29, 2)],
        layer_name=["Silver"],
        table_name=_LOGGED_TABLES,
        attempt=[1, 1, 1, 2],
        processing_status=["SUCCESS"] * 9 + ["FAILED", "success"],
        execution_ts=[
            base_ts + timedelta(seconds=1234.5 * step) for step in range(-20, 20)
        ],
        row_count=[100, 100, 101, 50, 49, 200, 201, 0, None],
        duplicate_count=[0] * 6 + [3, -1, None],
        null_value_count=[0] * 6 + [5, None],
        schema_definition=_LOGGED_SCHEMAS,
        error_text=[
            "lost task 7",
            "lost task 12",
            "gave up\n at 1\n at 22\nfor good",
            "gave up\n at 3",
            "",
            None,
        ],
    )
    for entry in log_entries:
        sources = sources_by_table[entry["table_name"]]
        entry["source_tables"] = rng.choice(
            [sources, sources, sources * 2, sources[:1], [], None]
        )
        if entry["table_name"] == "t3":
            entry["layer_name"] = "Gold"

    products = generate_rows(
        24,
        product_key=[1, 2, 3, 4, 5, 6, 7, -8, 9_000_000_001, 10, 11, 12],
        product_subcategory_key=[1, 1, 2, 3, 4, 5, 77, None],
        **dict.fromkeys(
            ["product_sku", "product_name", "model_name", "product_description"], _TEXTS
        ),
        **dict.fromkeys(
            ["product_color", "product_size", "product_style"], ["L", "", None]
        ),
        product_cost=_AMOUNTS,
        product_price=_AMOUNTS,
    )
    customers = generate_rows(
        40,
        customer_key=list(range(1, 30)),
        **dict.fromkeys(["first_name", "last_name", "occupation"], _TEXTS),
        birth_date=[date(1970, 1, 1), date(1500, 2, 3), None],
        email=[*_EMAILS, *[None] * 12],
        loyalty_card=["c@1", "C2", "c2", "C3", "C4", "", "", *[None] * 14],
        annual_income=[0, 30000, None],
        erase_requested=[True, False, False, False, None],
        notes=[*_TEXTS, "long, " * 20000],
    )
    returns = generate_rows(
        60,
        product_key=[*_PRODUCTS, 10],
        return_date=[date(2020, 12, 29), *_DATES],
        territory_key=_TERRITORIES,
        return_quantity=[1, 2, 95, -1, None],
    )
    territories = [
        (1, "N", "A", "X"),
        (2, "N", "A", "X"),
        (3, None, "B", "X"),
        (4, "", "B", None),
        (5, "S", "C", "Y"),
    ]
    subcategories = [
        (1, "Tents", 1),
        (2, "Ropes", 2),
        (3, "Odd", None),
        (4, None, 1),
        (5, "Lost", 9),
    ]
    calendar = [
        date(2020, 12, 28) + timedelta(days)
        for days in range(45)
        if days not in (9, 10, 30)
    ]
    return {
        "raw_sales_2020": with_duplicates(typed_sales),
        "raw_sales_2021": with_duplicates(untyped_sales[:280] + stringified_sales[:20]),
        "raw_sales_2022": with_duplicates(
            untyped_sales[250:] + stringified_sales[10:30] + reformatted_sales
        ),
        "raw_returns": with_duplicates(returns),
        "raw_product": with_duplicates(
            products + [products[0] | {"product_description": "another"}]
        ),
        "raw_customer": with_duplicates(customers),
        "raw_product_subcategories": _to_records(
            "raw_product_subcategories", subcategories
        ),
        "raw_product_categories": _to_records(
            "raw_product_categories", [(1, "Camping"), (2, "Snow, Ice"), (3, None)]
        ),
        "raw_territory": _to_records("raw_territory", territories),
        "raw_calendar": _to_records("raw_calendar", [(day,) for day in calendar]),
        "feed_messages": with_duplicates(with_ids(messages, "message_id")),
        "job_log": with_duplicates(with_ids(log_entries, "entry_id")),
    }


def _str_or_none(value: object) -> str | None:
    return None if value is None else str(value)


def _to_records(table: str, rows: list[tuple]) -> list[dict]:
    columns = [column.split()[0] for column in SCHEMAS[table].split(", ")]
    return [dict(zip(columns, row, strict=True)) for row in rows]
