"""Helpers for column and table names."""

import re
from collections.abc import Iterable

_WORD_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")


def quoted(name: str) -> str:
    """Quote an identifier so that Spark treats it literally, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(columns: Iterable[str], candidate: str) -> str:
    """Append underscores to a lowercase temporary column name until it no longer collides with `columns`."""
    existing_names = {name.lower() for name in columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def sanitize_identifier(text: str) -> str:
    """Convert text to a lowercase, catalog-safe identifier, e.g. 'Sales 2020' becomes sales_2020."""
    return re.sub(r"\W+", "_", text.strip()).lower()


def snake_case(name: str) -> str:
    """Convert a column name to snake_case, e.g. 'ProductSKU' and 'Product SKU' both become product_sku."""
    return sanitize_identifier(_WORD_BOUNDARY.sub("_", name))
