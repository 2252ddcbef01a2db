from datetime import date

import pytest
from pyspark.sql import functions as F

from tarnhouse.functions.parsing import has_fraction, read_date, read_whole_number
from tarnhouse.session import create_local_dataframe

parametrize_ansi_mode = pytest.mark.parametrize("session", ["spark", "as_if_large"])


def parse_texts(spark, parser, texts):
    df = create_local_dataframe(spark, [[text] for text in texts], "text string")
    return dict(df.select("text", parser(F.col("text"))).collect())


@parametrize_ansi_mode
def test_parses_integers_and_returns_null_for_invalid_input(request, session):
    expected = {
        "2": 2,
        "+2": 2,
        "007": 7,
        " 3\t\r\n": 3,
        "2.0": 2,
        "2.9": 2,
        "-2.9": -2,
        ".5": 0,
        "4.": 4,
    }
    expected |= {"2147483647.9": 2**31 - 1, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(
        [
            "2147483648",
            "1e3",
            "1,000",
            "1 0",
            "1.2.3",
            ".",
            "-",
            "٣",
            "\x0b3",
            "bad",
            "",
            None,
        ]
    )
    expected |= {
        char: int(char) if char.isdigit() else None for char in map(chr, range(128))
    }
    assert (
        parse_texts(request.getfixturevalue(session), read_whole_number, expected)
        == expected
    )


@parametrize_ansi_mode
def test_parses_dates_and_returns_null_for_invalid_input(request, session):
    expected = dict.fromkeys(
        ["2020-02-29", "2/29/2020", "02/29/2020", "\t2020-02-29\r\n"], date(2020, 2, 29)
    )
    expected |= dict.fromkeys(
        [
            "2021-02-29",
            "31/12/2021",
            "20220314",
            "2021-1-2",
            "2021-01-02 10:00",
            "1/2/21",
            "",
        ]
    )
    assert (
        parse_texts(request.getfixturevalue(session), read_date, expected) == expected
    )


def test_has_fraction_detects_only_nonzero_fractions(spark):
    expected = {"2": False, "2.": False, "2.00": False, "2.001": True, "-.5": True}
    assert parse_texts(spark, has_fraction, expected) == expected
