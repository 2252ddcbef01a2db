"""Lake storage formats and the Spark session configuration they require."""

from dataclasses import dataclass

ICEBERG_CATALOG = "iceberg"

# Spark session extension for each table format, as documented by its connector.
_EXTENSIONS = {
    "delta": "io.delta.sql.DeltaSparkSessionExtension",
    "iceberg": "org.apache.iceberg.spark.extensions.IcebergSparkSessionExtensions",
}

# Formats that natively support atomic table replacement and manage their own table locations.
TRANSACTIONAL_FORMATS = tuple(_EXTENSIONS)
FILE_FORMATS = ("parquet", "orc")


@dataclass(frozen=True)
class Formats:
    """Storage formats of a table's path and catalog copies. If `catalog` is None, only the path copy is stored."""

    path: str = "parquet"
    catalog: str | None = "orc"

    def file_formats(self) -> list[str]:
        """Return the distinct formats, path format first, for tables that merges and streams update incrementally.

        These tables persist between daily runs as plain files, so any other format is rejected rather than ignored.
        """
        formats = list(dict.fromkeys(filter(None, (self.path, self.catalog))))
        if not set(formats) <= set(FILE_FORMATS):
            raise ValueError(
                f"merged and streamed tables can be kept as {' or '.join(FILE_FORMATS)}, not as {formats}"
            )
        return formats

    def session_settings(self, root: str) -> dict[str, str]:
        """Return the settings that enable Delta Lake and Iceberg if used. Supply their JARs via spark-submit."""
        enabled = [name for name in _EXTENSIONS if name in (self.path, self.catalog)]
        settings = (
            {"spark.sql.extensions": ",".join(_EXTENSIONS[name] for name in enabled)}
            if enabled
            else {}
        )
        if "delta" in enabled:
            settings["spark.sql.catalog.spark_catalog"] = (
                "org.apache.spark.sql.delta.catalog.DeltaCatalog"
            )
        if "iceberg" in enabled:
            options = {
                "": "org.apache.iceberg.spark.SparkCatalog",
                ".type": "hadoop",
                ".warehouse": f"{root}/iceberg",
            }
            settings |= {
                f"spark.sql.catalog.{ICEBERG_CATALOG}{option}": value
                for option, value in options.items()
            }
        return settings


PATH_ONLY = Formats(catalog=None)
