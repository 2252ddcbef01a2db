"""Completeness checks: offset gaps, missing days, lossy casts and row count reconciliation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnhouse.functions.parsing import (
    parse_date_sql,
    has_fraction,
    read_date,
    read_whole_number,
    parse_integer_sql,
)
from tarnhouse.functions.periods import month_start
from tarnhouse.operators.conform import with_labels, union_by_name
from tarnhouse.operators.sequences import with_lag
from tarnhouse.plans.gold import territory_lookup
from tarnhouse.plans.silver import (
    EXPORTS_CTE,
    PRODUCT_CTE,
    PARSE_ORDER_LINES_SQL,
    SALES_CTE,
    SilverView,
    to_export_schema,
    filter_dated_lines,
    union_sales_exports,
    parse_order_lines,
)
from tarnhouse.reports.trends import territory_date_spine
from tarnhouse.sources.feed import read_feed
from tarnhouse.sources.raw import read_table


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the missing offset ranges between the minimum and maximum offset of each topic partition.

    A feed has a few very large partitions, so offsets are first packed into 64-bit bitmaps. This shrinks
    the shuffle by up to 64x, and only the bitmaps need to be sorted.
    """
    partition_cols = ["topic", "partition_id"]
    bitmaps = messages.groupBy(
        *partition_cols, F.shiftright("message_offset", 6).alias("word")
    ).agg(F.expr("bit_or(shiftleft(1L, int(message_offset & 63))) AS bits"))
    max_offset = F.expr("word * 64 + (length(bin(bits)) - 1)")
    offsets_expr = "transform(filter(sequence(0, 63), bit -> getbit(bits, bit) = 1), bit -> word * 64 + bit)"
    return (
        with_lag(bitmaps, partition_cols, ["word"], max_offset, "carried")
        .filter("bits != -1 OR carried + 1 < word * 64")
        .selectExpr(*partition_cols, "carried", f"{offsets_expr} AS offsets")
        .selectExpr(
            *partition_cols,
            "inline(arrays_zip(array_prepend(offsets, carried), offsets)) AS (before, after)",
        )
        .filter("after - before > 1")
        .selectExpr(
            *partition_cols, "before + 1 AS first_missing", "after - 1 AS last_missing"
        )
        .selectExpr("*", "last_missing - first_missing + 1 AS missing_count")
    )


def find_missing_days(
    sales: DataFrame, territory: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Find ranges of consecutive calendar days on which a territory has no order lines."""
    sales_days = (
        filter_dated_lines(sales)
        .select("territory_key", F.col("order_date").alias("calendar_date"))
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy("territory_key").orderBy("calendar_date")
    )
    return (
        territory_date_spine(territory, calendar)
        .join(sales_days, ["territory_key", "calendar_date"], "left_anti")
        .withColumn("run", F.date_sub("calendar_date", row_number))
        .groupBy("territory_key", "run")
        .agg(
            F.min("calendar_date").alias("first_day"),
            F.max("calendar_date").alias("last_day"),
            F.count("*").cast("int").alias("day_count"),
        )
        .drop("run")
    )


def cast_losses(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per raw date or quantity value that is 'unreadable' or 'truncated' when cast to its Silver type.

    Values are grouped first, so each distinct value is parsed only once.
    """
    raw_text = F.col("raw_text")
    is_date = F.col("column_name") == "order_date"
    is_unparseable = F.when(is_date, read_date(raw_text).isNull()).otherwise(
        read_whole_number(raw_text).isNull()
    )
    loss_type = F.when(is_unparseable, "unreadable").when(
        ~is_date & has_fraction(raw_text), "truncated"
    )
    return (
        union_by_name(
            with_labels(to_export_schema(df), table_name=table)
            for table, df in exports.items()
        )
        .unpivot(
            "table_name", ["order_date", "order_quantity"], "column_name", "raw_text"
        )
        .groupBy("table_name", "column_name", "raw_text")
        .agg(
            F.when(F.count(raw_text) > 0, loss_type).alias("loss"),
            F.count("*").alias("row_count"),
        )
        .filter("loss IS NOT NULL")
    )


def reconcile_layers(
    raw_sales: DataFrame, product: DataFrame, territory: DataFrame
) -> DataFrame:
    """Reconcile monthly sales row counts from Bronze through to Gold.

    silver_rows = bronze_rows - repeats_removed, and enriched_rows = silver_rows - unmatched_lines + fanout_rows.
    unmatched_lines have no matching product, and fanout_rows come from duplicate product keys. without_territory
    counts the enriched rows that are excluded from the territory metrics.
    """
    lines = parse_order_lines(
        raw_sales.groupBy(*raw_sales.columns).agg(F.count("*").alias("copies"))
    )
    counts_by_key = lines.groupBy(
        month_start("order_date").alias("order_month"), "product_key", "territory_key"
    ).agg(F.sum("copies").alias("copies"), F.count("*").alias("lines"))
    product_counts = product.groupBy("product_key").agg(
        F.count("*").alias("product_rows")
    )
    counts_by_territory = (
        counts_by_key.join(product_counts, "product_key", "left")
        .groupBy(
            "order_month",
            "territory_key",
            F.coalesce("product_rows", F.lit(0)).alias("matches"),
        )
        .agg(F.sum("copies").alias("copies"), F.sum("lines").alias("lines"))
    )
    count_exprs = {
        "bronze_rows": "copies",
        "repeats_removed": "copies - lines",
        "silver_rows": "lines",
        "unmatched_lines": "if(matches = 0, lines, 0)",
        "fanout_rows": "lines * greatest(matches - 1, 0)",
        "enriched_rows": "lines * matches",
        "without_territory": "if(is_known, 0, lines * matches)",
    }
    territories = territory_lookup(territory).select(
        "territory_key", F.lit(True).alias("is_known")
    )
    return (
        counts_by_territory.join(territories, "territory_key", "left")
        .groupBy("order_month")
        .agg(
            *(
                F.expr(f"sum({expression}) AS {name}")
                for name, expression in count_exprs.items()
            )
        )
    )


def query_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the offset gaps in a data folder's feed."""
    return offset_gaps(read_feed(spark, folder))


def query_missing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find the date ranges without sales for each territory in a data folder."""
    silver = SilverView(spark, folder)
    return find_missing_days(
        silver.sales_with_repeats(), silver.read("territory"), silver.read("calendar")
    )


def query_cast_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Report lossy casts in a data folder's two string-typed sales exports."""
    return cast_losses(
        {
            table: read_table(spark, folder, table)
            for table in ("raw_sales_2021", "raw_sales_2022")
        }
    )


def query_layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile a data folder's sales row counts across layers."""
    silver = SilverView(spark, folder)
    return reconcile_layers(
        union_sales_exports(silver.bronze),
        silver.read("product"),
        silver.read("territory"),
    )


OFFSET_GAPS_SQL = """
SELECT topic, partition_id, earlier + 1 AS first_missing, message_offset - 1 AS last_missing,
    message_offset - earlier - 1 AS missing_count
FROM (
    SELECT *, lag(message_offset) OVER (PARTITION BY topic, partition_id ORDER BY message_offset) AS earlier
    FROM feed_messages
) WHERE message_offset - earlier > 1"""

MISSING_DAYS_SQL = f"""
WITH {SALES_CTE},
missing AS (
    SELECT sales_territory_key AS territory_key, unnest((SELECT list(calendar_date) FROM raw_calendar)) AS absent_day
    FROM raw_territory
    EXCEPT SELECT territory_key, order_date FROM sales
)
SELECT territory_key, min(absent_day) AS first_day, max(absent_day) AS last_day, count(*)::INTEGER AS day_count
FROM (SELECT *, row_number() OVER (PARTITION BY territory_key ORDER BY absent_day)::INTEGER AS place FROM missing)
GROUP BY territory_key, absent_day - place"""

CAST_LOSSES_SQL = f"""
WITH {EXPORTS_CTE},
texts AS (
    SELECT export, 'order_date' AS column_name, order_date AS raw_text,
        if(({parse_date_sql("order_date")}) IS NULL, 'unreadable', NULL) AS loss
    FROM exports
    UNION ALL
    SELECT export, 'order_quantity', order_quantity, CASE
        WHEN ({parse_integer_sql("order_quantity")}) IS NULL THEN 'unreadable'
        WHEN regexp_matches(split_part(order_quantity, '.', 2), '[1-9]') THEN 'truncated' END
    FROM exports
)
SELECT export AS table_name, column_name, raw_text, loss, count(*) AS row_count
FROM texts WHERE raw_text IS NOT NULL AND loss IS NOT NULL GROUP BY ALL"""

LAYER_RECONCILIATION_SQL = f"""
WITH {SALES_CTE}, {PRODUCT_CTE},
stages AS (
    SELECT order_date, 'bronze' AS stage FROM (SELECT {PARSE_ORDER_LINES_SQL} FROM exports)
    UNION ALL SELECT order_date, 'silver' FROM sales
    UNION ALL SELECT order_date, 'matched' FROM sales SEMI JOIN product USING (product_key)
    UNION ALL SELECT order_date, 'enriched' FROM sales JOIN product USING (product_key)
    UNION ALL SELECT order_date, 'placed'
    FROM sales JOIN product USING (product_key) JOIN raw_territory ON territory_key = sales_territory_key
),
counted AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) FILTER (stage = 'bronze') AS bronze,
        count(*) FILTER (stage = 'silver') AS silver, count(*) FILTER (stage = 'matched') AS matched,
        count(*) FILTER (stage = 'enriched') AS enriched, count(*) FILTER (stage = 'placed') AS placed
    FROM stages GROUP BY ALL
)
SELECT order_month, bronze AS bronze_rows, bronze - silver AS repeats_removed, silver AS silver_rows,
    silver - matched AS unmatched_lines, enriched - matched AS fanout_rows, enriched AS enriched_rows,
    enriched - placed AS without_territory
FROM counted"""
