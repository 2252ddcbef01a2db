"""Parse numbers, dates and names from strings. Invalid input returns null instead of raising, even in ANSI mode."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def _anchor_with_whitespace(pattern: str) -> str:
    return rf"\A[ \t\r\n]*{pattern}[ \t\r\n]*\z"


_INTEGER_PATTERN = _anchor_with_whitespace(r"[+-]?[0-9]+")
_DECIMAL_PATTERN = _anchor_with_whitespace(
    r"(?<sign>[+-]?)(?=\.?[0-9])(?<whole>[0-9]*)\.[0-9]*"
)
_ISO_DATE_PATTERN = _anchor_with_whitespace(r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
_US_DATE_PATTERN = _anchor_with_whitespace(
    r"(?<month>[0-9]{1,2})/(?<day>[0-9]{1,2})/(?!0000)(?<year>[0-9]{4})"
)


def read_whole_number(text: Column, kind: str = "int") -> Column:
    """Parse a plain decimal string as integer type `kind`, or null on overflow. Truncates, so '2.5' becomes 2."""
    integer_part = F.regexp_replace(text, _DECIMAL_PATTERN, "${sign}0${whole}")
    # Fast path: most values are a single digit, which the cast can validate without a regex.
    can_cast_directly = (F.octet_length(text) == 1) | text.rlike(_INTEGER_PATTERN)
    return (
        F.when(can_cast_directly, text)
        .when(text.rlike(_DECIMAL_PATTERN), integer_part)
        .try_cast(kind)
    )


def has_fraction(text: Column) -> Column:
    """Check whether a valid numeric string has a non-zero fractional part that integer parsing would truncate."""
    return text.rlike(r"\.0*[1-9]")


def read_date(text: Column) -> Column:
    """Parse a date in yyyy-MM-dd or M/d/yyyy format. Invalid dates return null."""
    reordered = F.regexp_replace(text, _US_DATE_PATTERN, "${year}-${month}-${day}")
    normalized = F.when(text.rlike(_ISO_DATE_PATTERN), text).when(
        text.rlike(_US_DATE_PATTERN), reordered
    )
    return normalized.try_cast("date")


def normalize_name(text: Column) -> Column:
    """Trim spaces and lowercase ASCII letters for case-insensitive name comparison."""
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)


def normalize_name_sql(text: str) -> str:
    """Return the DuckDB expression equivalent to `normalize_name`."""
    return f"translate(trim({text}, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"


def parse_integer_sql(text: str) -> str:
    """Return the DuckDB expression equivalent to `read_whole_number`."""
    trimmed = f"trim({text}, ' ' || chr(9) || chr(10) || chr(13))"
    return rf"""CASE WHEN regexp_full_match({trimmed}, '[+-]?\.[0-9]+') THEN 0
        WHEN regexp_full_match({trimmed}, '[+-]?[0-9]+(\.[0-9]*)?')
        THEN try_cast(split_part({trimmed}, '.', 1) AS INTEGER) END"""


def parse_date_sql(text: str) -> str:
    """Return the DuckDB expression equivalent to `read_date`."""
    trimmed = f"trim({text}, ' ' || chr(9) || chr(10) || chr(13))"
    return f"""CASE WHEN contains({text}, '0000') THEN NULL
        WHEN regexp_full_match({trimmed}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        THEN try_strptime({trimmed}, '%Y-%m-%d')::DATE
        WHEN regexp_full_match({trimmed}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
        THEN try_strptime({trimmed}, '%m/%d/%Y')::DATE END"""
