"""Registration of an existing lake's tables for SQL access in a new session, with column profiling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tarnhouse.functions.names import quoted
from tarnhouse.session import run_in_parallel, create_local_dataframe
from tarnhouse.storage.lake import Lake

_COLUMN_PROFILE_SCHEMA = (
    "layer_name string, table_name string, column_name string, ordinal int, "
    "row_count bigint, null_count bigint, max_number double"
)


def register_and_profile(spark: SparkSession, root: str) -> DataFrame:
    """Register the lake at `root` and return each column's row count, null count and numeric max via the catalog."""
    catalog_names = Lake(spark, root).register()

    def profile_table(table: tuple[str, str]) -> list[tuple]:
        df = spark.table(catalog_names[table])
        numeric_exprs = (
            quoted(field.name) if isinstance(field.dataType, NumericType) else "NULL"
            for field in df.schema
        )
        row_count, non_null_counts, max_values = df.agg(
            F.count("*"),
            F.array(*(F.count(quoted(name)) for name in df.columns)),
            F.array(*(F.expr(f"max(double({expr}))") for expr in numeric_exprs)),
        ).first()
        return [
            (
                *table,
                name,
                index + 1,
                row_count,
                row_count - non_null_counts[index],
                max_values[index],
            )
            for index, name in enumerate(df.columns)
        ]

    return create_local_dataframe(
        spark,
        [
            row
            for rows in run_in_parallel(spark, profile_table, catalog_names)
            for row in rows
        ],
        _COLUMN_PROFILE_SCHEMA,
    )
