"""Files that upstream systems deliver to a landing folder. The file extension determines the format."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnhouse.functions.names import sanitize_identifier, quoted
from tarnhouse.operators.conform import require_columns
from tarnhouse.sources.csv import CsvReader
from tarnhouse.storage import files

FILE_FORMATS = ("csv", "json", "parquet")


@dataclass(frozen=True)
class Delivery:
    """A file, or a folder of files, containing one table. `name` is the file or folder name without its extension."""

    name: str
    path: str
    file_format: str

    def table_name(self, prefix: str = "") -> str:
        """Strip the source system's prefix from the name and return it as a valid catalog identifier."""
        return sanitize_identifier(self.name.removeprefix(prefix))

    def read(
        self, spark: SparkSession, csv_reader: CsvReader = CsvReader()
    ) -> DataFrame:
        """Read the delivery using the schema stored in the files or inferred from their values."""
        if self.file_format == "csv":
            return csv_reader.read_inferred(spark, self.path)
        return spark.read.load(self.path, self.file_format)

    def read_as(
        self,
        spark: SparkSession,
        schema: StructType,
        csv_reader: CsvReader = CsvReader(),
    ) -> DataFrame:
        """Read the delivery with `schema`, matching columns by name. An incompatible value raises an error."""
        if self.file_format == "csv":
            return csv_reader.read_declared(spark, self.path, schema)
        if self.file_format == "json":
            return spark.read.json(self.path, schema, mode="FAILFAST")
        df = spark.read.load(self.path, self.file_format)
        require_columns(df, schema.names, self.path)
        return df.select(
            *(F.col(quoted(field.name)).cast(field.dataType) for field in schema)
        )


def find_deliveries(
    spark: SparkSession, folder: str, file_formats: Collection[str] = FILE_FORMATS
) -> list[Delivery]:
    """List the folder's entries whose extension is one of `file_formats` (case-insensitive)."""
    parsed_entries = [
        (entry, *entry.name.rpartition("."))
        for entry in files.list_folder(spark, folder)
    ]
    return [
        Delivery(stem, entry.path, suffix.lower())
        for entry, stem, _, suffix in parsed_entries
        if stem and suffix.lower() in file_formats
    ]
