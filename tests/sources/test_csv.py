import csv
import io
import random
from datetime import date

import pytest
from pyspark.sql.types import StructType

from tarnhouse.session import create_local_dataframe
from tarnhouse.sources.csv import CsvReader, infer_types, write_csv
from tests.support import to_multiset

DECLARED_SCHEMA = "key int, born date"


@pytest.fixture(scope="module")
def splitting(spark):
    """Return a session that splits even small files into multiple input partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(params=["spark", "splitting"])
def session(request):
    return request.getfixturevalue(request.param)


def test_round_trip_preserves_edge_case_strings(session, tmp_path):
    texts = [
        'a "b", c',
        "back\\",
        '\\"',
        " padded\t",
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        "#hash",
        "größe 😀",
        None,
    ]
    rows = [
        (text, number)
        for number, text in enumerate(
            [*texts, "text", "long " * 50_000, "many\n" * 20_000]
        )
    ]
    write_csv(
        create_local_dataframe(session, rows, "text string, number int"),
        str(tmp_path / "export"),
    )
    assert to_multiset(
        CsvReader().read_inferred(session, str(tmp_path / "export"))
    ) == to_multiset(rows)


def test_large_file_without_multiline_values_is_split_into_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 50_000)
    rows = [(f'say "{number}", twice ', number) for number in range(10_000)] + [
        ('"",' * 20_000, None)
    ]
    write_csv(
        create_local_dataframe(session, rows, "text string, number int"),
        str(tmp_path / "export"),
    )

    df = CsvReader().read_inferred(session, str(tmp_path / "export"))
    assert df.rdd.getNumPartitions() > len(df.inputFiles()) == 1
    assert to_multiset(df) == to_multiset(rows)


def test_parsing_is_consistent_across_files_and_split_sizes(session, tmp_path):
    rng, expected = random.Random(1), []
    single_line = ["x", "", " padded ", '5" nails', '"a,""b"""', '""']
    multiline = ['"two\nlines"', '"\r\n\n \r"', '",""\n"",x\n"', '"a,b,c\n"']
    for name, fields, blank_line in [
        ("plain [1]", single_line, ""),
        ("spaces", single_line, "  "),
        ("breaks", single_line + multiline, "  "),
    ]:
        records = [
            "a,b,c",
            *(",".join(rng.choices(fields, k=3)) for _ in range(3000)),
            "",
            blank_line,
            "a,b,c",
        ]
        text = (
            "".join(
                record + rng.choice(["\r\n", "\r\n", "\n", "\r"]) for record in records
            )
            + "no,line,end"
        )
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
        _, *rows = filter(None, csv.reader(io.StringIO(text, newline="")))
        expected += [[value or None for value in [*row, "", ""][:3]] for row in rows]
    assert to_multiset(CsvReader().read_text(session, str(tmp_path))) == to_multiset(
        expected
    )


def test_record_with_more_fields_than_header_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text("key,note\n1,one,surplus\n")
    with pytest.raises(Exception, match="more fields than its header"):
        CsvReader().read_text(spark, str(tmp_path)).collect()


def test_infers_first_type_matching_all_values(spark):
    expected = {
        ("1", "-2147483648"): "int",
        ("1", "2147483648"): "bigint",
        ("1", "9223372036854775808"): "double",
        ("1", "2.00"): "double",
        ("2020-02-29", None): "date",
        ("true", "FALSE"): "boolean",
        ("1", "bad"): "string",
        ("1", " 3 "): "string",
        ("1", "true"): "string",
        ("2020-02-29", "2021-02-29"): "string",
        ("2020-02-29", "1/31/2021"): "string",
        (None, None): "string",
    }
    schema = ", ".join(f"c{index} string" for index in range(len(expected)))
    types_df = infer_types(
        create_local_dataframe(spark, zip(*expected), schema)
    ).orderBy("ordinal")
    assert [row.data_type for row in types_df.collect()] == list(expected.values())


def test_text_columns_skip_type_inference(spark, tmp_path):
    (tmp_path / "a.csv").write_text("OrderNumber,Amount\r\n007,007\r\n")
    assert to_multiset(
        CsvReader(text_columns=("order_number",)).read_inferred(spark, str(tmp_path))
    ) == to_multiset([("007", 7)])


def test_keep_malformed_preserves_raw_record_and_valid_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text("born,extra,key\n2020-01-02,x,1\nunknown,y,2\n")
    df = CsvReader().read_declared(
        spark, str(tmp_path), StructType.fromDDL(DECLARED_SCHEMA), keep_malformed=True
    )
    assert to_multiset(df) == to_multiset(
        [(1, date(2020, 1, 2), None), (2, None, "unknown,y,2")]
    )


def test_malformed_record_raises_by_default(spark, tmp_path):
    (tmp_path / "a.csv").write_text("key,born\n2,unknown\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        CsvReader().read_declared(
            spark, str(tmp_path), StructType.fromDDL(DECLARED_SCHEMA)
        ).collect()


def test_missing_column_error_includes_column_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("key\n1\n")
    with pytest.raises(ValueError, match="born"):
        CsvReader().read_declared(
            spark, str(tmp_path), StructType.fromDDL(DECLARED_SCHEMA)
        )
