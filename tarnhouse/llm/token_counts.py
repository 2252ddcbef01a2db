"""Exact corpus token counts, computed from a histogram of encoded document lengths.

The corpus is encoded once. A corpus of T tokens has at most about sqrt(2T) distinct lengths, and their suffix sums
give totals, quantiles and truncation statistics without another pass over the data.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.llm.bpe import encoded_length
from tarnhouse.llm.vocabulary import Vocabulary
from tarnhouse.operators.sequences import with_preceding_sums
from tarnhouse.sources.raw import read_table
from tarnhouse.storage.scratch import materialize_and_measure


def length_histogram(docs: DataFrame, length_col: Column) -> DataFrame:
    """Return one row per distinct value of `length_col`, such as `bpe.encoded_length`. Empty input gives no rows.

    Null lengths count as 0, as do null or empty texts. Duplicate rows are counted separately. The output columns are:

    - `n_tokens`, the length, and `n_docs`, the number of documents with that length;
    - `docs_longer` and `tokens_longer`, the suffix sums over all greater lengths;
    - `truncated_tokens`, the corpus token count if every document is truncated to this length;
    - `quantile`, the fraction of documents that are at most this long;
    - `total_docs` and `total_tokens`, the corpus totals.
    """
    by_length = docs.select(
        F.coalesce(length_col, F.lit(0)).cast("bigint").alias("n_tokens")
    ).groupBy("n_tokens")
    n_docs = F.col("n_docs")
    tokens = F.col("n_docs") * F.col("n_tokens")
    histogram, totals = materialize_and_measure(
        by_length.agg(F.count("*").alias("n_docs")),
        F.array(F.sum(n_docs), F.sum(tokens)),
    )
    total_docs, total_tokens = (F.lit(total).cast("bigint") for total in totals)
    longest_first = histogram.withColumn("place", -F.col("n_tokens"))
    sums_df = with_preceding_sums(
        longest_first, [], ["place"], docs_longer=n_docs, tokens_longer=tokens
    ).drop("place")
    return sums_df.withColumns(
        {
            "truncated_tokens": total_tokens
            - F.col("tokens_longer")
            + F.col("docs_longer") * F.col("n_tokens"),
            "quantile": (total_docs - F.col("docs_longer")) / total_docs,
            "total_docs": total_docs,
            "total_tokens": total_tokens,
        }
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability (`share`), return the smallest `n_tokens` whose cumulative document fraction reaches it."""
    probs = F.array(
        *(F.lit(Decimal(str(probability))) for probability in probabilities)
    )
    eligible = histogram.withColumn("share", F.explode(probs)).filter(
        "total_docs - docs_longer >= share * total_docs"
    )
    return eligible.groupBy(F.col("share").cast("double").alias("share")).agg(
        F.min("n_tokens").alias("n_tokens")
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return the truncated document count (`docs_cut`), `tokens_kept` and `tokens_lost` for each `context_limit`."""
    with_limits = histogram.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<bigint>"))
    )
    # The shortest length above the limit has the largest inclusive suffix sums, so max() selects them.
    over_limit = with_limits.groupBy("context_limit", "total_tokens").agg(
        F.expr(
            "max(if(n_tokens > context_limit, docs_longer + n_docs, 0)) AS docs_cut"
        ),
        F.expr(
            "max(if(n_tokens > context_limit, tokens_longer + n_docs * n_tokens, 0)) AS their_tokens"
        ),
    )
    n_lost = F.col("their_tokens") - F.col("docs_cut") * F.col("context_limit")
    n_kept = F.col("total_tokens") - n_lost
    return over_limit.select(
        "context_limit",
        "docs_cut",
        n_kept.alias("tokens_kept"),
        n_lost.alias("tokens_lost"),
    )


def query_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the histogram of BPE document lengths, with the tokens retained if each length were the context limit."""
    return length_histogram(
        read_table(spark, data_dir, "documents"),
        encoded_length("text", Vocabulary.load()),
    )
