"""Deterministic sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.functions.rows import row_hash
from tarnhouse.operators.skew import skew_join
from tarnhouse.storage.scratch import materialize

_BAND_BITS = 16


def stratified_sample(
    df: DataFrame, strata: Sequence[Column | str], inverse_rate: int, seed: int
) -> DataFrame:
    """Sample ceil(n / `inverse_rate`) rows from each stratum of n distinct rows, and add n as `stratum_rows`.

    The rows with the lowest seeded hashes are selected, so the result is independent of input order and partitioning.
    No stratum is fully sorted: counts per hash band determine which bands are included in full, and only the
    cutoff band is ranked. A second scan then fetches the rows in those bands without shuffling the rest.
    """
    columns = sorted(df.columns)
    sample_hash = F.shiftrightunsigned(row_hash(columns, seed), 1)
    # Only small strata are likely to need hashes beyond twice the sampling rate, so those hashes share one band.
    band = F.least(
        F.shiftright(sample_hash, 63 - _BAND_BITS),
        F.lit(1 + 2 * 2**_BAND_BITS // inverse_rate),
    )
    group_columns = {"_stratum": F.struct(*strata), "_band": band}

    stratum_window = Window.partitionBy("_stratum")
    cutoffs = materialize(
        df.distinct()
        .withColumns(group_columns)
        .groupBy(*group_columns)
        .count()
        .withColumn("stratum_rows", F.sum("count").over(stratum_window))
        .withColumn(
            "before",
            F.sum("count").over(stratum_window.orderBy("_band")) - F.col("count"),
        )
        .withColumn(
            "_wanted",
            F.expr(f"(stratum_rows + {inverse_rate - 1}) DIV {inverse_rate} - before"),
        )
        .filter(F.col("_wanted").between(1, F.col("count")))
        .select(
            "_stratum", F.col("_band").alias("_last_band"), "_wanted", "stratum_rows"
        )
    )

    with_cutoffs = skew_join(df.withColumns(group_columns), cutoffs, ["_stratum"])
    candidates = materialize(with_cutoffs.filter("_band <= _last_band").distinct())
    rank = F.row_number().over(stratum_window.orderBy(sample_hash, *columns))
    full_bands = candidates.filter("_band < _last_band")
    cutoff_band = (
        candidates.filter("_band = _last_band")
        .withColumn("_place", rank)
        .filter("_place <= _wanted")
    )
    return full_bands.unionByName(cutoff_band.drop("_place")).select(
        *df.columns, "stratum_rows"
    )
