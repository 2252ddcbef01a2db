"""Hot key detection and salted joins for skewed data."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.names import unique_column_name
from tarnhouse.functions.rows import row_hash

# Tables below this size fit in a single task, so hot key detection is skipped.
MIN_BYTES_SETTING = "spark.tarnhouse.skew.minBytes"
DEFAULT_MIN_BYTES = 8 * 2**20

_SAMPLE_BYTES = 2**20
_MIN_SAMPLE_FRACTION = 0.001
_MIN_SAMPLED_ROWS = 10
_SALTS_PER_PARTITION = 16


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to plan joins with `df`. Does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def capped_estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate capped at the total input size, since Spark multiplies input sizes for a join."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return min(estimated_bytes(df), input_bytes)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is within the session's broadcast join threshold."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], spread_by: Sequence[str] | None = None
) -> dict[int, float]:
    """Map the hash of each key that would fill over half a shuffle partition to its fraction of the rows.

    Fractions are estimated from a sample. If `spread_by` gives columns that identify a row, sampling filters on their
    hash, because that filter is pushed down through deduplication to the scan. There are at most two hot keys per
    partition. The result affects only how work is distributed, never the query output.
    """
    size_bytes = capped_estimated_bytes(df)
    if size_bytes <= int(
        df.sparkSession.conf.get(MIN_BYTES_SETTING, str(DEFAULT_MIN_BYTES))
    ):
        return {}
    sample_df = _sample(
        df, max(_SAMPLE_BYTES / size_bytes, _MIN_SAMPLE_FRACTION), spread_by
    )
    counts_df = sample_df.select(F.xxhash64(*keys).alias("key")).rollup("key").count()
    top_counts = dict(
        counts_df.orderBy(F.desc("count"), "key").take(2 * _shuffle_partitions(df) + 1)
    )
    total = top_counts.pop(None, 0)
    threshold = max(total / (2 * _shuffle_partitions(df)), _MIN_SAMPLED_ROWS)
    return {
        key_hash: count / total
        for key_hash, count in top_counts.items()
        if count >= threshold
    }


def is_hot_key(keys: Sequence[Column | str], hashes: Iterable[int]) -> Column:
    """Return a predicate matching rows whose key hash is among those returned by `find_hot_keys`."""
    return F.xxhash64(*keys).isin(list(hashes))


def skew_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join on `join_keys`, salting hot keys of `fact_df` to spread them across tasks.

    A dimension under Spark's broadcast threshold is joined directly. Otherwise each hot key, including null, gets
    salts in proportion to its row fraction, and only those keys' dimension rows are replicated. The salt is derived
    from `spread_by` (default: all columns; may be empty) and the input partition ID, so even duplicate rows are
    spread out, and a retried task computes the same salts.
    """
    join_keys = list(join_keys)
    hot_keys = (
        {} if fits_broadcast(dim_df) else find_hot_keys(fact_df, join_keys, spread_by)
    )
    if not hot_keys:
        return fact_df.join(dim_df, join_keys, how)

    # Round salt counts up to powers of two so only a few set lookups are needed, however many keys are hot.
    hashes_by_salt_count = defaultdict(list)
    total_salts = _SALTS_PER_PARTITION * _shuffle_partitions(fact_df)
    for key_hash, fraction in hot_keys.items():
        hashes_by_salt_count[2 ** math.ceil(math.log2(fraction * total_salts))].append(
            key_hash
        )

    def get_salt_count(key_cols: Sequence[Column | str]) -> Column:
        return F.coalesce(
            *(
                F.when(is_hot_key(key_cols, hashes), count)
                for count, hashes in hashes_by_salt_count.items()
            ),
            F.lit(1)
        )

    salt_col = unique_column_name([*fact_df.columns, *dim_df.columns], "_salt")
    salt_hash = F.xxhash64(
        row_hash(fact_df.columns if spread_by is None else [*spread_by, *join_keys]),
        F.spark_partition_id(),
    )
    salted_df = fact_df.withColumn(
        salt_col, F.pmod(salt_hash, get_salt_count(join_keys)).cast("int")
    )
    fact_types = dict(fact_df.dtypes)
    dim_types = dict(dim_df.dtypes)
    cast_keys = [
        (
            key
            if dim_types[key] == fact_types[key]
            else F.col(key).try_cast(fact_types[key])
        )
        for key in join_keys
    ]
    replicated_df = dim_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), get_salt_count(cast_keys) - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, salt_col], how).drop(salt_col)


def _sample(
    df: DataFrame, fraction: float, spread_by: Sequence[str] | None
) -> DataFrame:
    if fraction >= 1:
        return df
    if spread_by:
        return df.filter(row_hash(spread_by, seed=1) < int((fraction - 0.5) * 2**64))
    return df.sample(fraction, seed=1)


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
