"""Revenue calculations shared by all reports. As in Gold, a sales line counts once per matching product row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.plans.gold import sales_totals


def key_prices(product: DataFrame) -> DataFrame:
    """Compute `key_price`, the revenue per unit, by summing the prices of all rows with the same product_key."""
    return product.groupBy("product_key").agg(F.sum("product_price").alias("key_price"))


def product_revenue(
    sales: DataFrame, product: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Compute exact `revenue` per product_key and `group_cols`, dropping groups that lack a quantity or a price."""
    return (
        sales_totals(sales, *group_cols)
        .join(key_prices(product), "product_key")
        .withColumn("revenue", F.col("units") * F.col("key_price"))
        .filter("revenue IS NOT NULL")
        .drop("units", "orders", "key_price")
    )


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide as doubles, since decimal division would lose precision. Return null if `divisor` is 0."""
    numerator, denominator = (
        F.col(col) if isinstance(col, str) else col for col in (dividend, divisor)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
