"""Text classification that suggests categories for uncategorized products."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.rows import hash_bucket
from tarnhouse.plans.silver import join_product_categories
from tarnhouse.sources.raw import RawTables
from tarnhouse.storage.scratch import materialize_and_measure

# Words in the product name are a stronger signal of category than words in the description.
_NAME_WEIGHT = 5
_NUM_HASH_FEATURES = 2**17


def suggest_categories(categorized: DataFrame, holdout_buckets: int = 5) -> DataFrame:
    """Return each product_key with its `known_category` and a `suggested_category` from a naive Bayes text model.

    One in `holdout_buckets` labelled keys is flagged `held_out` and excluded from training, so accuracy can be
    evaluated. A key with conflicting rows uses the words from all of them and the alphabetically first category.
    """
    is_labelled = F.col("known_category").isNotNull()
    is_training = is_labelled & ~F.col("held_out")
    products, training_count = materialize_and_measure(
        categorized.groupBy("product_key")
        .agg(
            F.min("category_name").alias("known_category"),
            *(
                _collect_distinct_words(name).alias(name)
                for name in ("product_name", "product_description")
            ),
        )
        .withColumn(
            "held_out", is_labelled & (hash_bucket("product_key", holdout_buckets) == 0)
        ),
        F.count_if(is_training),
    )
    output_cols = ["product_key", "known_category", "held_out"]
    if not training_count:
        return products.select(
            *output_cols, F.lit(None).cast("string").alias("suggested_category")
        )

    name_words = F.flatten(F.array_repeat("product_name", _NAME_WEIGHT))
    products = products.withColumn("words", F.concat(name_words, "product_description"))
    stages = [
        StringIndexer(
            inputCol="known_category", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="words", outputCol="features", numFeatures=_NUM_HASH_FEATURES
        ),
        NaiveBayes(smoothing=0.1),
    ]
    indexer, hasher, classifier = (
        Pipeline(stages=stages).fit(products.filter(is_training)).stages
    )
    suggestion = F.get(
        F.lit(list(indexer.labelsArray[0])), F.col("prediction").cast("int")
    )
    return classifier.transform(hasher.transform(products)).select(
        *output_cols, suggestion.alias("suggested_category")
    )


def query_category_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest categories for a data folder's products."""
    return suggest_categories(join_product_categories(RawTables(spark, folder)))


def _collect_distinct_words(text_col: str) -> Column:
    """Tokenize a text column and collect the distinct words in each group."""
    words = F.regexp_extract_all(
        F.lower(F.col(text_col).cast("string")), F.lit(r"\p{L}+"), 0
    )
    return F.array_distinct(
        F.flatten(F.collect_set(F.sort_array(F.array_distinct(words))))
    )
