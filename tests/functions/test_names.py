import pytest

from tarnhouse.functions.names import (
    unique_column_name,
    sanitize_identifier,
    quoted,
    snake_case,
)


@pytest.mark.parametrize(
    "name", ["ProductSKU", "Product SKU", "productSku", "PRODUCT_SKU", " product-sku "]
)
def test_snake_case_normalizes_column_name_variants(name):
    assert snake_case(name) == "product_sku"


def test_sanitize_identifier_preserves_words_in_file_name():
    assert sanitize_identifier("Sales Data 2020") == "sales_data_2020"


def test_unique_column_name_avoids_case_insensitive_collisions():
    assert [unique_column_name(["Key", "key_"], name) for name in ("key", "other")] == [
        "key__",
        "other",
    ]


def test_quoted_escapes_special_characters(spark):
    name = "a.b `c`"
    assert spark.range(1).toDF(name).selectExpr(quoted(name)).columns == [name]
