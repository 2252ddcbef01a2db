"""Customer segmentation by purchase recency, frequency and product variety."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.plans.silver import SilverView, filter_dated_lines
from tarnhouse.session import run_in_parallel
from tarnhouse.storage.scratch import materialize_and_measure

BEHAVIOUR_COLUMNS = ("recency_days", "order_days", "product_count")

# Log-transform the counts so that a few heavy buyers don't form segments of their own.
_FEATURE_EXPRS = ("double(recency_days)", "ln(order_days)", "ln(1 + product_count)")


def compute_purchase_behaviour(sales: DataFrame) -> DataFrame:
    """Return each customer's recency as of the latest order overall, and distinct order date and product counts."""
    behaviour, max_date = materialize_and_measure(
        filter_dated_lines(sales.filter("customer_key IS NOT NULL"))
        .groupBy("customer_key")
        .agg(
            F.max("order_date").alias("last_date"),
            F.count_distinct("order_date").alias("order_days"),
            F.count_distinct("product_key").alias("product_count"),
        ),
        F.max("last_date"),
    )
    return behaviour.withColumn(
        "recency_days", F.datediff(F.lit(max_date), "last_date")
    ).select("customer_key", *BEHAVIOUR_COLUMNS)


def segment_customers(
    sales: DataFrame, num_segments: int = 5, num_inits: int = 4, seed: int = 42
) -> DataFrame:
    """Return each customer's purchase behaviour and a `segment_no` from k-means on the standardized features.

    Keeps the best of `num_inits` initializations. Customers with identical features become one weighted point, so
    an iteration is much cheaper than a pass over all customers. Segment 0 has the highest order frequency.
    """
    behaviour = compute_purchase_behaviour(sales)
    weighted, distinct_count = materialize_and_measure(
        behaviour.groupBy(*BEHAVIOUR_COLUMNS).count(), F.count("*")
    )
    num_segments = min(num_segments, distinct_count)
    if num_segments < 2:
        return behaviour.withColumn("segment_no", F.lit(0))
    stats = behaviour.selectExpr(
        *(f"struct(avg({expr}), stddev_pop({expr}))" for expr in _FEATURE_EXPRS)
    ).first()
    scaled = {
        f"scaled_{name}": (F.expr(expr) - mean) / (stddev or 1.0)
        for name, expr, (mean, stddev) in zip(
            BEHAVIOUR_COLUMNS, _FEATURE_EXPRS, stats, strict=True
        )
    }

    def assemble_features(df: DataFrame) -> DataFrame:
        return VectorAssembler(inputCols=list(scaled), outputCol="features").transform(
            df.withColumns(scaled)
        )

    points = assemble_features(weighted)
    seeds = range(seed, seed + num_inits)
    estimators = [
        KMeans(k=num_segments, weightCol="count", maxIter=50, tol=0.005, seed=run_seed)
        for run_seed in seeds
    ]
    models = run_in_parallel(
        sales.sparkSession, lambda estimator: estimator.fit(points), estimators
    )
    model = min(models, key=lambda candidate: candidate.summary.trainingCost)

    frequencies = [
        centroid[BEHAVIOUR_COLUMNS.index("order_days")]
        for centroid in model.clusterCenters()
    ]
    ranked_clusters = sorted(
        range(len(frequencies)), key=frequencies.__getitem__, reverse=True
    )
    segment_no = (
        F.array_position(F.lit(ranked_clusters), F.col("prediction")).cast("int") - 1
    )
    return model.transform(assemble_features(behaviour)).select(
        *behaviour.columns, segment_no.alias("segment_no")
    )


def query_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster a data folder's customers into five segments."""
    return segment_customers(SilverView(spark, folder).sales_with_repeats())
