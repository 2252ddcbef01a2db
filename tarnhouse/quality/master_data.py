"""Checks for product master data defects that pass through Silver undetected and distort Gold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.parsing import normalize_name, normalize_name_sql
from tarnhouse.operators.skew import skew_join
from tarnhouse.plans.silver import PRODUCT_CTE, SALES_CTE, SilverView
from tarnhouse.storage.scratch import materialize

# Maps each defect to an aggregate condition over a product key's rows. Defects are reported in this order.
PRODUCT_DEFECTS = {
    "conflicting_rows": "count(*) > 1",
    "no_price": "bool_or(coalesce(product_price, 0) <= 0)",
    "cost_above_price": "bool_or(product_cost > product_price)",
    "no_category": "bool_or(product_category IS NULL)",
    "no_model": "bool_or(coalesce(model_name, '') = '')",
    "model_respelled": "bool_or(model_name != usual_name)",
}


def product_defects(product: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each defective product_key with its comma-separated `defects` and count of affected `order_lines`.

    `model_respelled` flags a model name that differs from its most common spelling in case or surrounding spaces.
    Gold would report it as a separate model.
    """
    models = product.withColumn("model", normalize_name(F.col("model_name")))
    canonical_names = (
        models.groupBy("model", "model_name")
        .count()
        .groupBy("model")
        .agg(
            F.min_by("model_name", F.struct(-F.col("count"), "model_name")).alias(
                "usual_name"
            )
        )
    )
    defect_exprs = [
        F.when(F.expr(condition), defect)
        for defect, condition in PRODUCT_DEFECTS.items()
    ]
    return (
        skew_join(models, canonical_names, ["model"], "left")
        .groupBy("product_key")
        .agg(F.concat_ws(",", *defect_exprs).alias("defects"))
        .filter("defects != ''")
        .join(
            sales.groupBy("product_key").agg(F.count("*").alias("order_lines")),
            "product_key",
            "left",
        )
        .fillna(0, ["order_lines"])
    )


def query_product_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Find products with master data defects in a data folder."""
    silver = SilverView(spark, folder)
    return product_defects(materialize(silver.read("product")), silver.read("sales"))


PRODUCT_DEFECTS_SQL = f"""
WITH {SALES_CTE}, {PRODUCT_CTE},
spelled AS (
    SELECT *, first(model_name) OVER (PARTITION BY {normalize_name_sql("model_name")} ORDER BY uses DESC, model_name) AS usual
    FROM (SELECT *, count(*) OVER (PARTITION BY model_name) AS uses FROM product)
)
SELECT product_key, concat_ws(',',
    if(count(*) > 1, 'conflicting_rows', NULL),
    if(count(*) FILTER (product_price > 0) < count(*), 'no_price', NULL),
    if(max(product_cost - product_price) > 0, 'cost_above_price', NULL),
    if(count(product_category) < count(*), 'no_category', NULL),
    if(count(nullif(model_name, '')) < count(*), 'no_model', NULL),
    if(bool_or(model_name <> usual), 'model_respelled', NULL)
) AS defects, (SELECT count(*) FROM sales WHERE sales.product_key = spelled.product_key) AS order_lines
FROM spelled GROUP BY product_key HAVING defects <> ''"""
