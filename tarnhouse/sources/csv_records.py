"""Detect CSV record boundaries, including for multiline quoted values, while keeping files splittable across tasks."""

import re
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tarnhouse.storage.scratch import materialize

SOURCE_FILE = "_source_file"

# Columns that identify a block (the file split read by one task) and order the lines within it.
_BLOCK_KEY = (SOURCE_FILE, "block")
_POSITION_COLUMNS = ("place", "piece")

_QUOTED_TEXT = r'"(?:[^"]++|"")*+'
# A quote opens a quoted value only at the start of a field. Elsewhere it is a literal character.
_FIELD = rf'(?:{_QUOTED_TEXT}"[^,]*+|[^",][^,]*+)?+'
_ENDS_IN_QUOTES = rf"\A(?:{_FIELD},)*+{_QUOTED_TEXT}\z"


class CsvFile(NamedTuple):
    """A CSV file with at least a header. `is_plain` means every line is a complete record that Spark's reader keeps."""

    uri: str
    header_hash: int
    is_plain: bool

    def path(self) -> str:
        """Return the file's fully qualified path."""
        return unquote(self.uri)

    def folder(self) -> str:
        """Return the fully qualified path of the parent folder."""
        return self.path().rpartition("/")[0]

    def pattern(self) -> str:
        """Return the path with glob characters escaped."""
        return literal_pattern(self.path())


def literal_pattern(path: str) -> str:
    """Escape glob characters so that readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def has_extra_fields(record: Column, field_count: int) -> Column:
    """Check whether a record contains anything other than commas after the first `field_count` fields."""
    return record.rlike(rf"\A(?:{_FIELD},){{{field_count}}},*+[^,]")


def inspect_files(spark: SparkSession, paths: Sequence[str]) -> list[CsvFile]:
    """Scan all files at `paths` in a single pass and return a `CsvFile` for each one that has a header."""
    if not paths:
        return []
    line = F.col("value")
    lines = spark.read.text(list(paths)).select(
        "value",
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("place"),
    )
    is_blank = (line < "!") & line.rlike(r"\A[\x00-\x20]+\z")
    header_hash = F.min_by(
        F.xxhash64(line),
        F.when((F.col("file_block_start") == 0) & (line != ""), F.col("place")),
    )
    file_metadata = lines.groupBy("file_path").agg(
        header_hash, ~F.bool_or(is_blank | _ends_in_quotes(line))
    )
    return [CsvFile(*row) for row in file_metadata.collect() if row[1] is not None]


def assemble_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the text of each `record` after the header, with its SOURCE_FILE. The text is shuffled once, by block."""
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy(*_POSITION_COLUMNS)
    file_window = Window.partitionBy(SOURCE_FILE).orderBy("block")
    lines = _lines(spark, paths)
    fragments = materialize(
        lines.join(
            _block_entry_states(lines, block_window, file_window), list(_BLOCK_KEY)
        )
        .withColumn("after", _quote_state_after(block_window, F.col("entry")))
        .withColumn("before", F.coalesce(F.lag("after").over(block_window), "entry"))
        .filter((F.col("before") == 1) | ~F.col("text").isin("\n", "\r\n", "\r"))
        .withColumn("number", F.sum(1 - F.col("before")).over(block_window))
        .groupBy(*_BLOCK_KEY, "number")
        .agg(
            _concat_text(*_POSITION_COLUMNS),
            F.max_by("after", F.struct(*_POSITION_COLUMNS)).alias("after"),
        )
        .withColumn("is_header", (F.col("block") == 0) & (F.col("number") == 1))
    )
    # Only a block's first and last fragments can belong to a record that spans multiple blocks.
    is_complete = (F.col("number") > 0) & (F.col("after") == 0)
    cross_block_records = (
        fragments.filter(~is_complete)
        .withColumn(
            "number",
            F.count_if(F.col("number") > 0).over(
                file_window.orderBy("block", "number")
            ),
        )
        .groupBy(SOURCE_FILE, "number")
        .agg(_concat_text("block"), F.bool_or("is_header").alias("is_header"))
    )
    records = (
        fragments.filter(is_complete)
        .select(*cross_block_records.columns)
        .union(cross_block_records)
        .filter("NOT is_header")
    )
    return records.select(SOURCE_FILE, F.rtrim("text", F.lit("\r\n")).alias("record"))


def _lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each line as `text`, including its terminator. `opens` is 1 if the line ends inside quotes when it starts a
    record; `stays_open` is 1 if it ends inside quotes when it continues a quoted value.
    """
    split_lines = F.regexp_extract_all(
        F.concat("value", F.lit("\n")), F.lit(r"[^\r\n]*+(?:\r\n?|\n)"), 0
    )
    text_by_flag = {"opens": F.col("text"), "stays_open": F.concat(F.lit('"'), "text")}
    return (
        spark.read.text(list(paths), lineSep="\n")
        .selectExpr(
            "value",
            f"_metadata.file_path AS {SOURCE_FILE}",
            "_metadata.file_block_start AS block",
        )
        .withColumn("place", F.monotonically_increasing_id())
        .select(*_BLOCK_KEY, "place", F.posexplode(split_lines).alias("piece", "text"))
        .withColumns(
            {
                name: _ends_in_quotes(text).cast("int")
                for name, text in text_by_flag.items()
            }
        )
    )


def _quote_state_after(window: WindowSpec, initial_state: Column) -> Column:
    """Return the quote state after the current row (1 inside quotes, 0 outside), starting from `initial_state`.

    A row whose end state is the same for both start states resets the state. Any other row preserves or toggles it.
    """
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    toggle_count = F.count_if(opens > stays_open).over(window)
    last_reset = F.last(
        F.when(opens == stays_open, opens + toggle_count), ignorenulls=True
    ).over(window)
    return (F.coalesce(last_reset, initial_state) + toggle_count) % 2


def _block_entry_states(
    lines: DataFrame, block_window: WindowSpec, file_window: WindowSpec
) -> DataFrame:
    """Compute each block's initial quote state as `entry`. A block acts as one state transition, just like a line."""
    affects_state = (F.col("opens") == 1) | (F.col("stays_open") == 0)
    positions = (
        F.when(affects_state, F.col(name)).alias(name) for name in _POSITION_COLUMNS
    )
    end_states = {
        name: _quote_state_after(block_window, F.lit(state))
        for state, name in enumerate(("opens", "stays_open"))
    }
    return (
        lines.select(*_BLOCK_KEY, *positions, *end_states)
        .distinct()
        .withColumns(end_states)
        .groupBy(*_BLOCK_KEY)
        .agg(
            *(
                F.max_by(name, F.struct(*_POSITION_COLUMNS)).alias(name)
                for name in end_states
            )
        )
        .select(
            *_BLOCK_KEY,
            F.lag(_quote_state_after(file_window, F.lit(0)), 1, 0)
            .over(file_window)
            .alias("entry"),
        )
    )


def _concat_text(*order_cols: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*order_cols, "text")))["text"], ""
    ).alias("text")


def _ends_in_quotes(text: Column) -> Column:
    return text.contains('"') & text.rlike(_ENDS_IN_QUOTES)
