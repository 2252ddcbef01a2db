"""Row-level lineage from monthly Gold metrics back to their source exports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.periods import month_start
from tarnhouse.operators.conform import (
    sum_by_key,
    decimals_to_doubles,
    with_labels,
    union_by_name,
)
from tarnhouse.plans.gold import with_revenue
from tarnhouse.plans.silver import (
    EXPORTS_CTE,
    PRODUCT_CTE,
    PARSE_ORDER_LINES_SQL,
    SilverView,
    parse_order_lines,
    read_sales_exports,
)
from tarnhouse.sources.raw import RAW_PREFIX


def trace_metrics_to_source(
    exports: Mapping[str, DataFrame], product: DataFrame
) -> DataFrame:
    """Break down monthly line counts and revenue by `source_table`, the first of `exports` to contain each line.

    `redelivered_count` counts lines that also appear in a later export. Monthly revenue totals reconcile with Gold.
    """
    tagged_df = union_by_name(
        with_labels(df, export=index) for index, df in enumerate(exports.values())
    )
    first_seen_df = tagged_df.groupBy(*tagged_df.columns[1:]).agg(
        F.min("export").alias("first_export"),
        (F.max("export") > F.min("export")).alias("redelivered"),
    )
    totals_df = (
        parse_order_lines(first_seen_df)
        .groupBy(
            "product_key",
            month_start("order_date").alias("order_month"),
            "first_export",
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("redelivered").alias("redelivered_count"),
            F.sum("order_quantity").alias("units"),
        )
    )
    source_table = F.get(F.lit(list(exports)), "first_export").alias("source_table")
    lineage_df = with_revenue(totals_df, product).select(
        "order_month", source_table, "line_count", "redelivered_count", "revenue"
    )
    return decimals_to_doubles(sum_by_key(lineage_df, ["order_month", "source_table"]))


def query_figure_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Trace the monthly metrics for the data in `folder` back to their source exports."""
    silver = SilverView(spark, folder)
    exports = {
        RAW_PREFIX + table: df
        for table, df in read_sales_exports(silver.bronze).items()
    }
    return trace_metrics_to_source(exports, silver.read("product"))


METRIC_LINEAGE_SQL = f"""
WITH {EXPORTS_CTE}, {PRODUCT_CTE},
origins AS (
    SELECT * EXCLUDE (export), min(export) AS source_table, count(DISTINCT export) AS deliveries
    FROM exports GROUP BY ALL
)
SELECT date_trunc('month', order_date)::DATE AS order_month, source_table, count(*) AS line_count,
    count(*) FILTER (deliveries > 1) AS redelivered_count,
    sum(order_quantity::DECIMAL(20, 0) * product_price)::DOUBLE AS revenue
FROM (SELECT {PARSE_ORDER_LINES_SQL} FROM origins) JOIN product USING (product_key) GROUP BY ALL"""
