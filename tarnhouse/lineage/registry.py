"""Lake-wide lineage table, updated incrementally from the job log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.operators.skew import skew_join
from tarnhouse.sources.job_log import ENTRIES_CTE, ENTRY_ORDER, read_job_log, is_success
from tarnhouse.storage.ledger import Ledger
from tarnhouse.storage.scratch import new_scratch_path
from tarnhouse.storage.table import BucketedTable

_EDGE_KEYS = ("source_table", "target_table")


class EdgeRegistry:
    """Registry of the dependencies recorded by successful loads, with first-seen and last-seen timestamps.

    Loading is idempotent: the log may be loaded in arbitrary batches and in any order, and each entry is counted once.
    """

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        self._entries = Ledger(
            spark, f"{root}/entries", file_format, partition_by="run_date"
        )
        self._edges = BucketedTable(
            spark, f"{root}/edges", ["target_table"], file_format=file_format
        )

    def load(self, log: DataFrame) -> None:
        """Upsert the edges from log entries that haven't been loaded before."""
        successful_loads = log.filter(is_success() & F.col("source_tables").isNotNull())
        self._entries.append_unseen(
            successful_loads.select(
                "table_name", *ENTRY_ORDER, "run_date", "source_tables"
            ),
            None,
            ["entry_id"],
            "run_date",
        )
        # Each entry also updates a sentinel edge with a null source, which tracks the target's latest load.
        sources = F.array_distinct(
            F.array_append("source_tables", F.lit(None).cast("string"))
        )
        edge_usage = self._entries.read(first=self._edges.next_batch()).select(
            F.explode(sources).alias("source_table"),
            F.col("table_name").alias("target_table"),
            F.col("execution_ts").alias("first_seen"),
            F.struct(*ENTRY_ORDER).alias("last_entry"),
            F.lit(1).cast("bigint").alias("load_count"),
        )
        self._edges.accumulate(
            edge_usage, _aggregate_edge_usage, self._entries.batches()[-1]
        )

    def read(self) -> DataFrame:
        """Return all edges. `is_current` is true if the target's latest load still listed the source."""
        stored_edges = self._edges.read()
        last_loads = stored_edges.filter("source_table IS NULL").selectExpr(
            "target_table", "last_entry AS last_load"
        )
        return skew_join(
            stored_edges.filter("source_table IS NOT NULL"),
            last_loads,
            ["target_table"],
        ).selectExpr(
            *_EDGE_KEYS,
            "first_seen",
            "last_entry.execution_ts AS last_seen",
            "load_count",
            "last_entry = last_load AS is_current",
        )


def query_edge_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Load a data folder's job log into a new registry and return its edges."""
    registry = EdgeRegistry(spark, new_scratch_path(spark, "edges"))
    registry.load(read_job_log(spark, folder))
    return registry.read()


def _aggregate_edge_usage(uses: DataFrame) -> DataFrame:
    return uses.groupBy(*_EDGE_KEYS).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_entry").alias("last_entry"),
        F.sum("load_count").alias("load_count"),
    )


EDGE_REGISTRY_SQL = f"""
WITH {ENTRIES_CTE},
used AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY execution_ts DESC, entry_id DESC) = 1 AS is_last
    FROM entries WHERE succeeded AND source_tables IS NOT NULL
)
SELECT source_table, table_name AS target_table, min(execution_ts) AS first_seen, max(execution_ts) AS last_seen,
    count(DISTINCT entry_id) AS load_count, bool_or(is_last) AS is_current
FROM (SELECT *, unnest(source_tables) AS source_table FROM used) WHERE source_table IS NOT NULL GROUP BY ALL"""
