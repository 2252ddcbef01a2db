"""Identity resolution for the customer dimension: assign one master key per person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.parsing import normalize_name, normalize_name_sql
from tarnhouse.operators.graph import connected_components
from tarnhouse.operators.skew import skew_join
from tarnhouse.plans.silver import SilverView
from tarnhouse.storage.scratch import materialize


def identity_clusters(customer_df: DataFrame) -> DataFrame:
    """Cluster customer keys by person and return each customer_key with its `master_key` and `cluster_size`.

    Keys are linked transitively by a shared email address or loyalty card. Emails must contain '@' and are matched
    ignoring surrounding spaces and ASCII case. The master key is the smallest key in the cluster.
    """
    email = F.when(F.col("email").contains("@"), normalize_name(F.col("email")))
    loyalty_card = F.nullif(F.col("loyalty_card").cast("string"), F.lit(""))
    identifier_cols = F.posexplode(F.array(email, loyalty_card)).alias("kind", "mark")
    identifiers_df = customer_df.select("customer_key", identifier_cols).filter(
        "mark IS NOT NULL"
    )

    # Linking to the smallest key per identifier connects all its customers with one edge each rather than one per pair.
    key_ranges_df = identifiers_df.groupBy("kind", "mark").agg(
        F.min("customer_key").alias("dst"), F.max("customer_key").alias("last")
    )
    shared_ids_df = materialize(key_ranges_df.filter("dst < last").drop("last"))
    edges_df = skew_join(identifiers_df, shared_ids_df, ["kind", "mark"]).selectExpr(
        "customer_key AS src", "dst"
    )
    master_keys_df = connected_components(edges_df).selectExpr(
        "vertex AS customer_key", "component AS master_key"
    )

    cluster_sizes_df = master_keys_df.groupBy("master_key").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    keys_df = (
        customer_df.select("customer_key")
        .distinct()
        .join(master_keys_df, "customer_key", "left")
    )
    resolved_df = keys_df.withColumn(
        "master_key", F.coalesce("master_key", "customer_key")
    )
    return skew_join(
        resolved_df, cluster_sizes_df, ["master_key"], "left", ["customer_key"]
    ).select(
        "customer_key",
        "master_key",
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def query_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the master keys for a data folder's customers."""
    return identity_clusters(SilverView(spark, folder).read("customer"))


IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE marks AS (
    SELECT customer_key, 'e' || {normalize_name_sql("email")} AS mark FROM raw_customer WHERE contains(email, '@')
    UNION SELECT customer_key, 'c' || loyalty_card FROM raw_customer WHERE loyalty_card <> ''
),
spokes AS (SELECT customer_key AS a, min(customer_key) OVER (PARTITION BY mark) AS b FROM marks),
links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
masters(customer_key, master_key) USING KEY (customer_key) AS (
    SELECT DISTINCT customer_key, customer_key FROM raw_customer
    UNION ALL
    SELECT b, min(offered.master_key)
    FROM masters offered JOIN links ON offered.customer_key = a JOIN recurring.masters held ON held.customer_key = b
    WHERE offered.master_key < held.master_key GROUP BY b
)
SELECT *, count(*) OVER (PARTITION BY master_key) AS cluster_size FROM masters"""
