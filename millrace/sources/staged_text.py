"""Parsing for staged CSV files whose full contents are stored in a `file_text` column.

Lines end with LF or CRLF and are numbered from 1. The first line is the header, and the remaining non-empty
lines are data. Fields are split on every comma, with no quote handling or trimming.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import non_empty


def with_header(files_df: DataFrame) -> DataFrame:
    """Add a `header` array of ASCII-lowercased column names. An empty first line gives an empty array."""
    first_line = F.split("file_text", r"\r?\n", 2)[0]
    column_names = F.split(
        non_empty(
            F.translate(first_line, string.ascii_uppercase, string.ascii_lowercase)
        ),
        ",",
    )
    return files_df.withColumn(
        "header", F.coalesce(column_names, F.array().cast("array<string>"))
    )


def has_valid_header() -> Column:
    """Check that the header is non-empty and has no duplicate column names."""
    return (F.size("header") > 0) & (
        F.size(F.array_distinct("header")) == F.size("header")
    )


def explode_data_lines(files_df: DataFrame) -> DataFrame:
    """Explode each file into one row per data line, with `line_no`, `line` and `cells`.

    The input must have a `header` column. `complete` is true if the line has as many fields as the header.
    """
    other_cols = [name for name in files_df.columns if name != "file_text"]
    lines_df = files_df.select(
        *other_cols,
        F.posexplode(F.split("file_text", r"\r?\n")).alias("_index", "line")
    )
    return (
        lines_df.filter("_index > 0 AND line <> ''")
        .select(
            *other_cols,
            (F.col("_index") + 1).alias("line_no"),
            "line",
            F.split("line", ",").alias("cells")
        )
        .withColumn("complete", F.size("cells") == F.size("header"))
    )


def cell(name: str) -> Column:
    """Return the value of the first CSV column called `name`, or null if it is missing."""
    return F.get("cells", F.array_position("header", name).cast("int") - 1)
