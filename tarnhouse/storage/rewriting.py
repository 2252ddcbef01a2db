"""Permanent deletion of rows or values from a table, including its superseded directories."""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.session import run_in_parallel, create_local_dataframe
from tarnhouse.storage.ledger import Ledger
from tarnhouse.storage.table import PartitionedTable

Transform = Callable[[DataFrame], DataFrame]


def rewrite_matching_partitions(
    table: Ledger | PartitionedTable, find: Transform, change: Transform
) -> None:
    """Apply `change` to partitions with rows matched by `find`, and truncate superseded directories with matches.

    Both transforms must pass through unknown columns. If interrupted, call this again to complete the rewrite.
    """
    spark, schema = table.spark, table.read().schema

    def find_matching_files(df: DataFrame) -> list[str]:
        if not df.inputFiles():
            return []
        matched_df = find(df.withColumn("_file", F.col("_metadata.file_path")))
        return [
            unquote(path) for (path,) in matched_df.select("_file").distinct().collect()
        ]

    if active_files := find_matching_files(table.read()):
        table.rewrite(change, active_files)
    if superseded := table.superseded_folders():
        stale_files = find_matching_files(
            spark.read.load(superseded, table.file_format, schema)
        )
        empty_df = create_local_dataframe(spark, [], schema)
        folders = {path.rpartition("/")[0] for path in stale_files}
        run_in_parallel(
            spark,
            lambda folder: empty_df.write.save(folder, table.file_format, "overwrite"),
            folders,
        )
