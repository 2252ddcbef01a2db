"""Readers for a data directory with one `<table>.parquet` entry per table, the input of all `query_` functions."""

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.sources.deliveries import Delivery, find_deliveries

RAW_PREFIX = "raw_"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a data directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


class RawTables:
    """Reads a directory's `raw_` tables by their Bronze names, e.g. `raw_product` as `product`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._opened: dict[str, DataFrame] = {}
        self.deliveries: dict[str, Delivery] = {
            delivery.table_name(RAW_PREFIX): delivery
            for delivery in find_deliveries(spark, folder, ["parquet"])
            if delivery.name.startswith(RAW_PREFIX)
        }

    def names(self) -> list[str]:
        """Return the sorted Bronze table names."""
        return sorted(self.deliveries)

    def read(self, table: str) -> DataFrame:
        """Read a raw table without transforming it."""
        if table not in self._opened:
            self._opened[table] = self._spark.read.parquet(self.deliveries[table].path)
        return self._opened[table]


# Maps each Bronze table to its DuckDB relation, for use in the jobs' reference SQL.
RAW_RELATIONS = {
    table: RAW_PREFIX + table
    for table in (
        "calendar",
        "customer",
        "product",
        "product_categories",
        "product_subcategories",
        "returns",
        "sales_2020",
        "sales_2021",
        "sales_2022",
        "territory",
    )
}
