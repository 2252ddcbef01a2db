"""RFC 4180 CSV with headers. Quotes, backslashes, line breaks and whitespace are preserved; empty strings read as null.

The same parsing rules apply at any file size. Outside quotes, a record ends at LF, CRLF or CR, which may be mixed.
Empty lines are skipped, but a line of spaces is a record. Files are grouped by header and parsing strategy, each group
is read in one scan, and every file is splittable across tasks.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tarnhouse.functions.names import quoted, snake_case
from tarnhouse.operators.conform import require_columns, union_by_name
from tarnhouse.session import run_in_parallel, create_local_dataframe
from tarnhouse.sources.csv_records import (
    SOURCE_FILE,
    CsvFile,
    assemble_records,
    has_extra_fields,
    inspect_files,
)

RAW_RECORD = "raw_record"

# Inferable types in order of preference, each mapped to its bit in the compatibility mask.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8, "boolean": 16}

# Holds the raw text of a record that doesn't match the schema.
_CORRUPT_RECORD_FIELD = StructField("_raw_record", StringType())
_OPTIONS = {
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD.name,
}


@dataclass(frozen=True)
class CsvReader:
    """CSV reader with configurable type inference.

    `text_columns` are exempt from type inference. If an export has all of `exact_columns`, they stay strings instead
    of being inferred as double, which would reformat and round their values. Both are given in snake case.
    """

    text_columns: tuple[str, ...] = ()
    exact_columns: tuple[str, ...] = ()

    def read_text(self, spark: SparkSession, path: str) -> DataFrame:
        """Read all columns as strings. Missing fields are null, and a value beyond the last column raises an error."""

        def read_group(group: _FileGroup) -> DataFrame:
            header = group.header().schema
            df = group.parsed(
                StructType([*header, _CORRUPT_RECORD_FIELD]), "PERMISSIVE"
            )
            # The error message references every field, so all are parsed and column pruning can't affect the check.
            fields = F.concat_ws(",", *map(quoted, header.names))
            error = F.raise_error(
                F.format_string(
                    "%s has more fields than its header at %s", SOURCE_FILE, fields
                )
            )
            validated = df.filter(
                F.when(
                    has_extra_fields(F.col(_CORRUPT_RECORD_FIELD.name), len(header)),
                    error,
                ).isNull()
            )
            return validated.select(*map(quoted, header.names))

        groups = _FileGroup.of(spark, inspect_files(spark, [path]))
        if not groups:
            raise ValueError(f"{path} has no header")
        return union_by_name(run_in_parallel(spark, read_group, groups))

    def read_inferred(self, spark: SparkSession, path: str) -> DataFrame:
        """Read each column as the first type compatible with all its values. Type inference takes one scan."""
        text_df = self.read_text(spark, path)
        candidates = text_df.drop(
            *(name for name in text_df.columns if snake_case(name) in self.text_columns)
        )
        if not candidates.columns:
            return text_df
        exact_cols = (
            self.exact_columns
            if set(self.exact_columns) <= set(map(snake_case, text_df.columns))
            else ()
        )
        return text_df.withColumns(
            {
                name: F.col(quoted(name)).try_cast(
                    "string"
                    if dtype == "double" and snake_case(name) in exact_cols
                    else dtype
                )
                for name, _, dtype in infer_types(candidates).collect()
            }
        )

    def read_declared(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keep_malformed: bool = False,
    ) -> DataFrame:
        """Read the columns declared in `schema`, matched by header name.

        A malformed record raises an error. With `keep_malformed`, only its invalid fields become null, and
        its text is kept in an added `raw_record` column, which is null for all other records.
        """
        return self.read_inspected(
            spark, inspect_files(spark, [path]), schema, keep_malformed
        ).drop(SOURCE_FILE)

    def read_inspected(
        self,
        spark: SparkSession,
        csv_files: Sequence[CsvFile],
        schema: StructType,
        keep_malformed: bool = False,
    ) -> DataFrame:
        """Read any number of inspected files like `read_declared`, adding each row's file URI as SOURCE_FILE."""
        corrupt_fields = [_CORRUPT_RECORD_FIELD] if keep_malformed else []
        output_schema = StructType(
            [*schema, *corrupt_fields, StructField(SOURCE_FILE, StringType())]
        )

        def read_group(group: _FileGroup) -> DataFrame:
            header = group.header()
            require_columns(header, schema.names, group.paths[0])
            file_fields = [
                schema[field.name] if field.name in schema.names else field
                for field in header.schema
            ]
            df = group.parsed(
                StructType(file_fields + corrupt_fields),
                "PERMISSIVE" if keep_malformed else "FAILFAST",
            )
            return df.select(*map(quoted, output_schema.names))

        dfs = run_in_parallel(spark, read_group, _FileGroup.of(spark, csv_files)) or [
            create_local_dataframe(spark, [], output_schema)
        ]
        return union_by_name(dfs).withColumnRenamed(
            _CORRUPT_RECORD_FIELD.name, RAW_RECORD
        )


@dataclass(frozen=True)
class _FileGroup:
    """Files that share the same header and `is_plain` flag."""

    spark: SparkSession
    paths: list[str]
    is_plain: bool

    @classmethod
    def of(
        cls, spark: SparkSession, csv_files: Sequence[CsvFile]
    ) -> list["_FileGroup"]:
        paths_by_group = defaultdict(list)
        for file in sorted(csv_files):
            paths_by_group[file.header_hash, file.is_plain].append(file.pattern())
        return [
            cls(spark, paths, is_plain)
            for (_, is_plain), paths in paths_by_group.items()
        ]

    def header(self) -> DataFrame:
        return self.spark.read.options(**_OPTIONS).csv(
            self.paths[0], header=True, multiLine=not self.is_plain
        )

    def parsed(self, schema: StructType, mode: str) -> DataFrame:
        options = {**_OPTIONS, "mode": mode}
        if self.is_plain:
            df = self.spark.read.options(**options).csv(self.paths, schema, header=True)
            return df.withColumn(SOURCE_FILE, F.col("_metadata.file_path"))
        fields = F.from_csv("record", schema.toDDL(), options)
        return assemble_records(self.spark, self.paths).select(
            F.inline(F.array(fields)), SOURCE_FILE
        )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new folder as CSV that `CsvReader` can read back."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def infer_types(text_df: DataFrame) -> DataFrame:
    """Infer the type of each string column, returning column_name, ordinal and data_type. Nulls match every type.

    The type is the first of int, bigint, double, date and boolean that matches every value, otherwise string. Spark's
    own inference also accepts ' 3 ', '1d' or '2021-3', and casting those would alter values Bronze must preserve.
    """
    # Add an all-null row so that an empty table still lists its columns.
    padded = text_df.union(
        create_local_dataframe(
            text_df.sparkSession, [[None] * len(text_df.columns)], text_df.schema
        )
    )
    cells = padded.select(
        F.posexplode(F.array(*map(quoted, text_df.columns))).alias("position", "value")
    )
    cell_masks = cells.select(
        "position", _compatible_type_mask(F.col("value")).alias("bits")
    )
    column_masks = cell_masks.groupBy("position").agg(F.bit_and("bits").alias("bits"))
    candidate_types = [
        F.when(F.col("bits").bitwiseAND(bit) != 0, dtype)
        for dtype, bit in _TYPE_BITS.items()
    ]
    return column_masks.select(
        F.get(F.lit(text_df.columns), "position").alias("column_name"),
        (F.col("position") + 1).alias("ordinal"),
        F.coalesce(*candidate_types, F.lit("string")).alias("data_type"),
    )


def _compatible_type_mask(value: Column) -> Column:
    def bitmask(*dtypes: str) -> int:
        return sum(_TYPE_BITS[dtype] for dtype in dtypes)

    integer_mask = (
        F.when(value.try_cast("int").isNotNull(), bitmask("int", "bigint", "double"))
        .when(value.try_cast("bigint").isNotNull(), bitmask("bigint", "double"))
        .otherwise(bitmask("double"))
    )
    is_date = (
        value.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
        & value.try_cast("date").isNotNull()
    )
    is_boolean = (F.octet_length(value) <= len("false")) & value.rlike(
        r"\A(?i:true|false)\z"
    )
    # Digits, signs and the decimal point sort before letters, so most text skips the numeric regexes.
    return (
        F.when(
            value >= "A", F.when(is_boolean, bitmask("boolean")).otherwise(bitmask())
        )
        .when(value.rlike(r"\A[+-]?[0-9]+\z"), integer_mask)
        .when(is_date, bitmask("date"))
        .when(
            value.rlike(r"\A[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]+)?\z"),
            bitmask("double"),
        )
        .when(value.isNotNull(), bitmask())
    )
