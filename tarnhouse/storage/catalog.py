"""Catalog tables that can be queried by name in SQL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarnhouse.functions.names import quoted


class CatalogTable:
    """A catalog table. If `location` is set, the table is external and dropping it does not delete its files."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        table_format: str,
        location: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.table_format = table_format
        self.location = location

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the table's current data."""
        return self.spark.table(self.name)

    def create_if_absent(self, df: DataFrame) -> bool:
        """Create the table from `df` in a single write. If it already exists, do nothing and return False."""
        if self.exists():
            return False
        self.replace(df)
        return True

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite all rows, preserving the schema.

        INSERT OVERWRITE resolves columns by position, so they are first reordered by name to match the table.
        """
        columns = self.read().columns
        if sorted(columns) != sorted(df.columns):
            raise ValueError(
                f"{self.name} has the columns {columns}, but the new rows have {df.columns}"
            )
        df.select(*map(quoted, columns)).write.insertInto(self.name, overwrite=True)

    def replace(self, df: DataFrame) -> None:
        """Drop and recreate the table from `df`, atomically if the catalog supports it."""
        options = {"path": self.location} if self.location else {}
        df.write.saveAsTable(
            self.name, self.table_format, "overwrite", overwriteSchema=True, **options
        )

    def load(self, df: DataFrame) -> None:
        """Fully refresh the table from `df`, recreating it only if it is missing or its schema has changed."""
        if self.exists() and dict(self.read().dtypes) == dict(df.dtypes):
            self.overwrite(df)
        else:
            self.replace(df)

    def register(self, schema: StructType) -> None:
        """Register the existing files at `location` as an external table without reading or modifying them."""
        if (
            self._kind() == "TABLE"
            and self.read().schema.simpleString() == schema.simpleString()
        ):
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION :folder",
                {"folder": self.location},
            )
        else:
            self.drop()
            self.spark.catalog.createTable(
                self.name, self.location, self.table_format, schema
            )

    def register_folders(self, schema: StructType, folders: Sequence[str]) -> None:
        """Register a view over the given subdirectories of `location` without modifying any files."""
        if folders:
            relative_paths = ",".join(
                folder.removeprefix(f"{self.location}/") for folder in folders
            )
            source = quoted(f"{self.location}/{{{relative_paths}}}")
            query = f"SELECT {', '.join(map(quoted, schema.names))} FROM {self.table_format}.{source}"
        else:
            null_exprs = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
                for field in schema
            )
            query = f"SELECT {', '.join(null_exprs)} WHERE false"
        if self._kind() == "VIEW":
            self.spark.sql(f"ALTER VIEW {self.name} AS {query}")
        else:
            self.drop()
            self.spark.sql(f"CREATE VIEW {self.name} AS {query}")

    def drop(self) -> None:
        """Drop the table or view if it exists."""
        if object_type := self._kind():
            self.spark.sql(f"DROP {object_type} {self.name}")

    def _kind(self) -> str | None:
        if not self.exists():
            return None
        return (
            "VIEW"
            if self.spark.catalog.getTable(self.name).tableType == "VIEW"
            else "TABLE"
        )
