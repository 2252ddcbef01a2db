"""Helpers for building small tables and for comparing results."""

import math
import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyarrow.dataset import dataset
from pyspark.sql import DataFrame, SparkSession


def get_data_folder(scale: str) -> str:
    """Return the data folder under TEST_DATA_DIR for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with the folder's Parquet tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        return pa.table(connection.sql(sql))


def fetch_sql_rows(folder: str, sql: str) -> list[tuple]:
    """Return the result of `run_sql` as a list of tuples."""
    return _to_rows(run_sql(folder, sql))


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def list_data_files(folder: Path | str) -> dict[Path, int]:
    """Map each data file under a folder to its modification time."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


def read_stored_rows(folder: Path | str) -> list[dict]:
    """Read the rows of all data files under a folder, including files no table references anymore."""
    tables = [
        dataset(path, format=path.suffix[1:]).to_table()
        for path in list_data_files(folder)
    ]
    return [row for table in tables for row in table.to_pylist()]


def with_injected_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that raises an error when any row is evaluated."""
    return df.filter(
        "raise_error(concat('made-up fault in partition ', spark_partition_id())) IS NULL"
    )


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of shuffle records written by its jobs."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if sc.statusTracker().getStageInfo(stage_id)
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain('formatted')`."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and small floating-point differences."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ], f"{actual.schema} differs from {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for got, wanted in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=True
    ):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} differs from {wanted}"


def _to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema[index].type),
    )
    return sorted(
        _to_rows(table),
        key=lambda row: [
            (row[index] is not None, row[index]) for index in sort_indices
        ],
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted
