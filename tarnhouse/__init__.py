"""A PySpark medallion lakehouse that builds retail business tables from raw exports and a message feed."""

from tarnhouse.storage.formats import Formats
from tarnhouse.storage.lake import Lake

__all__ = ["Formats", "Lake"]
