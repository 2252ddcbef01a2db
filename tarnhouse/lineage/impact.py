"""Queries on the lake's dependency graph: impact analysis, failure propagation and rebuild order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.operators.conform import latest_per_key
from tarnhouse.operators.graph import (
    longest_path_depths,
    shortest_paths,
    strongly_connected_components,
    get_vertices,
)
from tarnhouse.operators.skew import skew_join
from tarnhouse.sources.job_log import ENTRY_ORDER, read_job_log, is_success
from tarnhouse.storage.scratch import materialize


def get_dependency_edges(log: DataFrame) -> DataFrame:
    """Return the distinct edges from source table (`src`) to target table (`dst`) for log entries of any status."""
    return (
        log.selectExpr("explode(source_tables) AS src", "table_name AS dst")
        .filter("src != dst")
        .distinct()
    )


def find_downstream_tables(log: DataFrame) -> DataFrame:
    """Return the downstream tables of each table, with the shortest path length in `hops`.

    `from_origin` marks sources with no upstream dependencies, such as source files.
    """
    paths = shortest_paths(get_dependency_edges(log))
    derived_tables = (
        paths.filter("hops = 1").selectExpr("dst AS src", "true AS is_built").distinct()
    )
    return skew_join(paths, derived_tables, ["src"], "left").selectExpr(
        "src AS source_table",
        "dst AS affected_table",
        "hops",
        "is_built IS NULL AS from_origin",
    )


def propagate_failures(log: DataFrame) -> DataFrame:
    """Return tables whose latest load failed and their downstream tables, each with the nearest failed table.

    `broken_upstream` counts the failed tables upstream of a table, excluding the table itself.
    """
    latest_entries = latest_per_key(
        log.select("table_name", *ENTRY_ORDER, "processing_status"),
        ["table_name"],
        ENTRY_ORDER,
    )
    failed_tables = materialize(
        latest_entries.filter(~is_success()).selectExpr("table_name AS src")
    )
    nearest_failure = F.min(F.struct("hops", "src"))
    return (
        shortest_paths(get_dependency_edges(log), failed_tables)
        .unionByName(failed_tables.selectExpr("src", "src AS dst", "0 AS hops"))
        .groupBy(F.col("dst").alias("table_name"))
        .agg(
            F.count_if(F.col("hops") > 0).alias("broken_upstream"),
            nearest_failure["src"].alias("nearest_cause"),
            nearest_failure["hops"].alias("hops"),
        )
    )


def compute_rebuild_order(log: DataFrame) -> DataFrame:
    """Assign each table the earliest `wave` in which it can run during a full rebuild.

    Tables in the same strongly connected component form a group, named after its first member, and share a wave.
    """
    edges = materialize(get_dependency_edges(log))
    vertices = get_vertices(edges).union(log.select("table_name")).distinct()
    groups = materialize(
        vertices.join(
            strongly_connected_components(edges), "vertex", "left"
        ).selectExpr(
            "vertex AS table_name", "coalesce(component, vertex) AS group_name"
        )
    )
    for endpoint in ("src", "dst"):
        endpoint_groups = groups.selectExpr(
            f"table_name AS {endpoint}", f"group_name AS {endpoint}_group"
        )
        edges = skew_join(edges, endpoint_groups, [endpoint], spread_by=["src", "dst"])
    waves = longest_path_depths(
        edges.selectExpr("src_group AS src", "dst_group AS dst").filter("src != dst")
    )
    group_stats = (
        groups.groupBy("group_name")
        .agg(F.count("*").alias("group_size"))
        .join(
            waves.selectExpr("vertex AS group_name", "int(depth) AS wave"),
            "group_name",
            "left",
        )
        .fillna(0, ["wave"])
    )
    return skew_join(groups, group_stats, ["group_name"]).select(
        "table_name", "group_name", "group_size", "wave"
    )


def query_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Run impact analysis on a data folder's job log."""
    return find_downstream_tables(read_job_log(spark, folder))


def query_failure_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tables affected by current failures in a data folder's job log."""
    return propagate_failures(read_job_log(spark, folder))


def query_rebuild_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rebuild order for the tables in a data folder's job log."""
    return compute_rebuild_order(read_job_log(spark, folder))


_PATHS_CTE = """
edges AS (
    SELECT DISTINCT * FROM (SELECT unnest(source_tables) AS src, table_name AS dst FROM job_log) WHERE src <> dst
),
paths(src, dst, hops) USING KEY (src, dst) AS (
    SELECT src, dst, 1 FROM edges
    UNION ALL
    SELECT DISTINCT p.src, e.dst, p.hops + 1 FROM paths p JOIN edges e ON p.dst = e.src
    WHERE p.src <> e.dst AND NOT EXISTS (SELECT 1 FROM recurring.paths k WHERE k.src = p.src AND k.dst = e.dst)
)"""

IMPACT_SQL = f"""
WITH RECURSIVE {_PATHS_CTE}
SELECT src AS source_table, dst AS affected_table, hops, src NOT IN (SELECT dst FROM edges) AS from_origin FROM paths"""

FAILURE_PROPAGATION_SQL = f"""
WITH RECURSIVE {_PATHS_CTE},
broken AS (
    SELECT table_name AS src FROM job_log GROUP BY ALL
    HAVING last(processing_status ORDER BY execution_ts, entry_id) <> 'SUCCESS'
)
SELECT dst AS table_name, count(*) FILTER (hops > 0) AS broken_upstream, first(src ORDER BY hops, src) AS nearest_cause,
    min(hops) AS hops
FROM (SELECT * FROM paths SEMI JOIN broken USING (src) UNION ALL SELECT src, src, 0 FROM broken) GROUP BY dst"""

REBUILD_ORDER_SQL = f"""
WITH RECURSIVE {_PATHS_CTE},
mates AS (
    SELECT src, dst FROM paths INTERSECT SELECT dst, src FROM paths
    UNION SELECT table_name, table_name FROM job_log UNION SELECT src, src FROM edges
),
members AS (SELECT src AS table_name, min(dst) AS group_name, count(*) AS group_size FROM mates GROUP BY src),
between_groups AS (
    SELECT DISTINCT a.group_name AS src, b.group_name AS dst
    FROM edges JOIN members a ON src = a.table_name JOIN members b ON dst = b.table_name
    WHERE a.group_name <> b.group_name
),
waves AS (
    SELECT group_name, 0 AS wave FROM members
    UNION SELECT dst, wave + 1 FROM waves JOIN between_groups ON group_name = src
)
SELECT table_name, group_name, group_size, max(wave) AS wave FROM members JOIN waves USING (group_name) GROUP BY ALL"""
