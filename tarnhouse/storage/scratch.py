"""Working space for intermediate results, in the shared folder named by `spark.checkpoint.dir`.

What is written here outlives any executor. Only folders that this process has named itself are ever removed.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tarnhouse.storage import files

_scoped_folders: ContextVar[list[str]] = ContextVar("taken_in_scope")
_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_settings_to_restore: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_settings_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can read and write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarnhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Allocate a unique path in the shared directory."""
    folder = f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories allocated in the block, invalidating any DataFrames backed by them."""
    folders: list[str] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            _delete_folder(spark, folder)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, clean up shuffle files as each action finishes instead of waiting for garbage collection.

    Peak shuffle disk usage for a chain of materialized steps is then that of the largest step, not the sum of all.
    """
    with _settings_lock:
        _settings_to_restore.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP)
        )
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(_SHUFFLE_CLEANUP, _settings_to_restore[spark].pop())


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and return a DataFrame backed by the written files.

    This truncates the lineage, and gives downstream steps column pruning and accurate sizes for join planning.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "step")
    rows.write.parquet(folder)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def materialize_and_measure(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like `materialize`, but also return the value of the aggregate `metric`, observed during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def discard_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results that are no longer needed, e.g. from a previous iteration."""
    for df in dfs:
        _delete_folder(df.sparkSession, _materialized_folders.pop(df))


def _delete_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = files.resolve(spark, folder)
    file_system.delete(hadoop_path, True)
