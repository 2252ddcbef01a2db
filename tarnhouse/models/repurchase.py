"""Customer repurchase propensity model."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.plans.silver import SilverView
from tarnhouse.storage.scratch import materialize_and_measure

BACKTEST_CUTOFF = date(2022, 7, 1)

# Aggregates over a customer's distinct order dates. `age` is days before the cutoff, or null on or after it.
_FEATURES = (
    "ln(min(age))",
    "least(min(age), 365) / 365",
    "ln(max(age))",
    "ln(count(age))",
    "ln(1 + count_if(age <= 90))",
    "ln(1 + count_if(age <= 180))",
    "ln(1 + min(age) * count(age) / (max(age) - min(age) + 90))",
)


def predict_repurchase_propensity(
    sales: DataFrame, cutoff: date, months: int = 6
) -> DataFrame:
    """Return each existing customer's `probability` of ordering within `months` after `cutoff`, and the outcome.

    Trains a logistic regression on a snapshot from `months` earlier, so all labels are known by the cutoff.
    Features are recency, tenure, frequency, and recency relative to the customer's typical order interval.
    """
    cutoff_date = F.lit(cutoff)
    as_of_date = F.when(
        F.col("is_training"), F.add_months(cutoff_date, -months)
    ).otherwise(cutoff_date)
    period_end = F.when(F.col("is_training"), cutoff_date).otherwise(
        F.add_months(cutoff_date, months)
    )
    order_date = F.col("order_date")
    examples, training_count = materialize_and_measure(
        sales.select("customer_key", "order_date")
        .filter("customer_key IS NOT NULL")
        .distinct()
        .withColumn("is_training", F.explode(F.lit([True, False])))
        .withColumn(
            "age", F.when(order_date < as_of_date, F.datediff(as_of_date, order_date))
        )
        .groupBy("customer_key", "is_training")
        .agg(
            F.min("age").alias("recency_days"),
            F.bool_or((order_date >= as_of_date) & (order_date < period_end)).alias(
                "bought_again"
            ),
            F.expr(f"array({', '.join(_FEATURES)})").alias("features"),
        )
        .filter("recency_days IS NOT NULL"),
        F.count_if("is_training"),
    )
    log_odds = (
        _fit_log_odds(examples.filter("is_training")) if training_count else F.lit(0.0)
    )
    probability = (1 / (1 + F.exp(-log_odds))).alias("probability")
    return examples.filter("NOT is_training").select(
        "customer_key", "recency_days", "bought_again", probability
    )


def query_repurchase_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest on a data folder's sales for the second half of 2022, so accuracy can be measured against actuals."""
    return predict_repurchase_propensity(
        SilverView(spark, folder).sales_with_repeats(), BACKTEST_CUTOFF
    )


def _fit_log_odds(examples: DataFrame) -> Column:
    """Fit the model and return its log-odds as an expression over `features`, so scoring stays within codegen."""
    features = array_to_vector(F.col("features")).alias("features")
    training = examples.select(
        features, F.col("bought_again").cast("double").alias("label")
    )
    model = LogisticRegression(
        family="binomial", regParam=0.001, maxIter=30, tol=1e-4
    ).fit(training)
    terms = (
        float(weight) * F.get("features", index)
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return sum(terms, F.lit(model.intercept))
