"""Parse staged CSV extracts: one small file per run and feed, many of them edited by hand.

Headers vary between files, so Spark's CSV reader, which binds columns by position, can't
read them. Each header is resolved once per file, and its lines are then split in the same task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    array_remove,
    col,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from envspark.functions.text import clean_header, parse_number, parse_time
from envspark.schemas import RUN_KEYS, Feed

FILE_KEYS = [*RUN_KEYS, "feed"]

# Sentinel line number used to report file-level errors.
WHOLE_FILE_LINE_NO = 0

_HEADER_LINE_PATTERN = r"\A(?:\r?\n)*+([^\n]*\n?)"


def parse_header_fields(files_df: DataFrame) -> DataFrame:
    """Return one row per file and header field: position, raw and clean names, collision flag."""
    clean_name = get("names", "field_index")
    occurrences = size("names") - size(array_remove("names", clean_name))
    # Keep only the header line to avoid shuffling and splitting the data lines.
    headers_df = files_df.withColumn(
        "content", regexp_extract("content", _HEADER_LINE_PATTERN, 1)
    )
    return (
        _parse_files(headers_df)
        .select(
            *FILE_KEYS,
            "names",
            posexplode("raw_names").alias("field_index", "raw_name"),
        )
        .select(
            *FILE_KEYS,
            (col("field_index") + 1).alias("field_no"),
            "raw_name",
            clean_name.alias("clean_name"),
            (occurrences > 1).alias("collides"),
        )
    )


def read_lines(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's lines, with each measure as a trimmed string, or null if empty or missing.

    Rejected files and lines have a ``reason``. Rejected lines also keep their ``line_text``.
    """
    lines_df = _explode_data_lines(
        files_df.filter(col("feed") == feed.name), feed.measures
    )
    measure_cols = [
        nullif(_get_cell(measure), lit("")).alias(measure) for measure in feed.measures
    ]
    rejected_text = when(isnotnull("reason"), col("line_text")).alias("line_text")
    return lines_df.select(
        *FILE_KEYS, "line_no", "reason", rejected_text, "date", *measure_cols
    )


def read_cells(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the valid rows from :func:`read_lines`."""
    return (
        read_lines(files_df, feed).filter(isnull("reason")).drop("reason", "line_text")
    )


def cast_cells_to_double(cells_df: DataFrame, feed: Feed) -> DataFrame:
    """Cast a feed's measures from string to double. Unparseable values become null."""
    # Use a single transform: an expression per column generates too much code for the JVM to compile.
    parsed_df = cells_df.withColumn(
        "numbers", transform(array(*feed.measures), parse_number)
    )
    measure_cols = {
        measure: get("numbers", index) for index, measure in enumerate(feed.measures)
    }
    return parsed_df.withColumns(measure_cols).drop("numbers")


def find_rejects(files_df: DataFrame) -> DataFrame:
    """Return one row per rejected file or line, with the rejection reason."""
    return filter_rejected_lines(_explode_data_lines(files_df, measures=()))


def filter_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Filter :func:`read_lines` output to rejected rows, in the :func:`find_rejects` schema."""
    return lines_df.filter(isnotnull("reason")).select(
        *FILE_KEYS, "line_no", "reason", "line_text"
    )


def _parse_files(files_df: DataFrame) -> DataFrame:
    """Deduplicate files, parse their ``lines`` and header, and set ``file_fault`` if invalid."""
    first_nonempty_line_no = array_position(
        transform("lines", lambda line: line != ""), True
    )
    file_error = (
        when(col("header_no") == 0, "no_header")
        .when(size(array_distinct("names")) < size("names"), "repeated_column")
        .when(~array_contains("names", "date"), "no_date_column")
    )
    return (
        files_df.dropDuplicates(FILE_KEYS)
        .select(*FILE_KEYS, split("content", r"\r?\n").alias("lines"))
        .withColumn("header_no", first_nonempty_line_no.cast("int"))
        .withColumn("raw_names", split(get("lines", col("header_no") - 1), ","))
        .withColumn("names", transform("raw_names", clean_header))
        .withColumn("file_fault", file_error)
    )


def _explode_data_lines(files_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Explode files into their non-empty data lines, setting ``reason`` on rejected lines.

    An invalid file produces a single placeholder row for the whole file.
    """
    field_indexes = {
        f"{name}_place": array_position("names", name).cast("int") - 1
        for name in ("date", *measures)
    }
    data_lines = F.filter(
        transform("lines", lambda text, index: _line_struct(index + 1, text)),
        lambda line: (line["line_no"] > col("header_no")) & (line["line_text"] != ""),
    )
    file_placeholder = array(
        _line_struct(lit(WHOLE_FILE_LINE_NO), lit(None).cast("string"))
    )
    reason = (
        when(col("line_no") == WHOLE_FILE_LINE_NO, col("file_fault"))
        .when(size("cells") != col("field_count"), "field_count")
        .when(isnull("date"), "bad_date")
    )
    return (
        _parse_files(files_df)
        .withColumns({"field_count": size("names"), **field_indexes})
        .select(
            "*",
            inline(when(isnull("file_fault"), data_lines).otherwise(file_placeholder)),
        )
        .withColumn("date", parse_time(_get_cell("date")))
        .withColumn("reason", reason)
    )


def _line_struct(line_no: Column, text: Column) -> Column:
    cells = split(text, ",")
    return struct(
        line_no.alias("line_no"), text.alias("line_text"), cells.alias("cells")
    )


def _get_cell(name: str) -> Column:
    return trim(get("cells", f"{name}_place"))
