"""Load staged files into tables: idempotent typed loads, schema enforcement and schema evolution.

Staged files follow the `staged_files` schema.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from millrace.functions.columns import (
    join_with_commas,
    first_matching_name,
    non_empty,
    zero_if_null,
)
from millrace.operators.incremental import read_pending_changes
from millrace.operators.medallion import append_bronze
from millrace.operators.merge import append_new
from millrace.session import cached, run_concurrently
from millrace.sources import staged_text
from millrace.sources.commits import Commit, Stamp
from millrace.sources.versioned import VersionedTable


@dataclass(frozen=True)
class ColumnSpec:
    """Parsing rule for one column, matched by header name. `read` returns null for an invalid value."""

    name: str
    read: Callable[[Column], Column] = non_empty
    required: bool = True


def make_regex_parser(pattern: str, data_type: str) -> Callable[[Column], Column]:
    """Return a parser that casts values that fully match `pattern`, and yields null for the rest."""
    return lambda value: F.when(
        value.rlike(rf"\A(?:{pattern})\z"), value.try_cast(data_type)
    )


class BulkLoader:
    """Loads staged files into `<folder>/rows`, deduplicated by file name and content hash.

    Invalid lines go to `<folder>/rejects` and per-file counts to `<folder>/history`. The history is written
    last, and the other two tables skip files they already contain, so an interrupted load is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: Sequence[ColumnSpec]):
        self.rules = rules
        self.rows = VersionedTable(spark, f"{folder}/rows", optimize_write=False)
        self.rejects = VersionedTable(spark, f"{folder}/rejects")
        self.history = VersionedTable(spark, f"{folder}/history")

    def load(self, staged: DataFrame) -> Commit:
        """Load the files that are not yet in the load history, and return the history table's commit."""
        with cached(self._unseen(staged)) as new_files:
            # Finding new files shuffles only fingerprints; contents are read just for the selected files.
            files = staged.join(new_files, "file_id", "semi").select(
                "file_id", "file_text"
            )
            with cached(self._typed_lines(files)) as lines:
                valid_rows = lines.filter("reason IS NULL").drop("reason", "line")
                rejected_rows = lines.filter("reason IS NOT NULL").select(
                    "file_id", "line_no", "reason", "line"
                )
                run_concurrently(
                    staged.sparkSession,
                    lambda: append_new(self.rows, valid_rows, ["file_id"]),
                    lambda: append_new(self.rejects, rejected_rows, ["file_id"]),
                )
                counts = lines.groupBy("file_id").agg(
                    F.count_if(F.isnull("reason")).alias("rows_loaded"),
                    F.count("reason").alias("rows_rejected"),
                )
                return self.history.append(
                    new_files.join(counts, "file_id", "left").fillna(0)
                )

    def _unseen(self, staged: DataFrame) -> DataFrame:
        dedup_keys = ["file_name", "fingerprint"]
        uploads = staged.select(
            "file_name",
            F.sha2("file_text", 256).alias("fingerprint"),
            "staged_at",
            "file_id",
        )
        first_uploads = uploads.groupBy(*dedup_keys).agg(
            F.min(F.struct("staged_at", "file_id")).alias("first")
        )
        first_uploads = first_uploads.select(
            "first.file_id", *dedup_keys, "first.staged_at"
        )
        return (
            first_uploads.join(self.history.read(), dedup_keys, "anti")
            if self.history.exists()
            else first_uploads
        )

    def _typed_lines(self, files: DataFrame) -> DataFrame:
        lines = staged_text.explode_data_lines(staged_text.with_header(files))
        parsed = lines.withColumns(
            {rule.name: rule.read(staged_text.cell(rule.name)) for rule in self.rules}
        )
        reject_conditions = {"wrong_cell_count": ~F.col("complete")}
        reject_conditions |= {
            f"bad_{rule.name}": F.isnull(rule.name)
            for rule in self.rules
            if rule.required
        }
        return parsed.withColumn(
            "reason", first_matching_name(reject_conditions)
        ).select(
            "file_id",
            "line_no",
            *[rule.name for rule in self.rules],
            "reason",
            F.when(F.isnotnull("reason"), F.col("line")).alias("line"),
        )


def copy_history(table: VersionedTable) -> VersionedTable:
    """Return the `copy_into` history of `table`: the `path`, `length` and `modificationTime` of each file."""
    return VersionedTable(table.spark, table.storage.url("copied-files"))


def copy_into(
    table: VersionedTable,
    stage_path: str,
    reader: DataFrameReader,
    operation: str = "copy",
) -> Commit:
    """Append the rows of new or modified files under `stage_path`; no other file is opened.

    `reader` supplies the format and schema. Each row gets `_source_file` and `_source_modified`, which distinguish
    a corrected file's rows from its earlier ones. Files are recorded in `copy_history` first, so if a run fails
    before the append, the next run loads them.
    """
    history = copy_history(table)
    listing = (
        table.spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(stage_path)
        .drop("content")
    )
    append_new(history, listing, listing.columns)
    new_files, stamp = read_pending_changes(history, table)
    # This collects no more paths than the listing already held. Escape glob characters so Spark reads them literally.
    paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
        for (path,) in new_files.select("path").distinct().collect()
    ]
    lineage_cols = (
        "_metadata.file_path AS _source_file",
        "_metadata.file_modification_time AS _source_modified",
    )
    return table.append(
        reader.load(paths).selectExpr("*", *lineage_cols), stamp.labelled(operation)
    )


def append_with_schema_enforcement(
    bronze: VersionedTable,
    quarantine: VersionedTable,
    staged: DataFrame,
    columns: Sequence[str],
    stamp: Stamp = Stamp(),
) -> DataFrame:
    """Append files to a Bronze table with a fixed set of string columns, and return a load result per file.

    Missing columns are allowed. A file is rejected entirely if its header is empty or has duplicate or extra names.
    """
    expected_cols = F.lit(list(columns))
    extra_cols = F.array_except("header", expected_cols)
    is_accepted = staged_text.has_valid_header() & (F.size(extra_cols) == 0)
    files = staged_text.with_header(staged).withColumn("accepted", is_accepted)
    lines = staged_text.explode_data_lines(
        files.filter("accepted").select("file_id", "file_name", "header", "file_text")
    )
    malformed_lines = lines.filter("NOT complete").select(
        "file_id", "file_name", "line_no", "line"
    )
    valid_rows = lines.filter("complete").select(
        *[staged_text.cell(name).alias(name) for name in columns],
        F.col("file_id").alias("_file_id"),
        F.col("file_name").alias("_source_file"),
    )
    schema = StructType(
        [
            *(StructField(name, StringType()) for name in columns),
            valid_rows.schema["_file_id"],
        ]
    )
    _, version = run_concurrently(
        staged.sparkSession,
        lambda: quarantine.append(malformed_lines, stamp),
        lambda: append_bronze(bronze, valid_rows, stamp, schema).version,
    )

    counts = (
        bronze.changes(version, version)
        .groupBy(F.col("_file_id").alias("file_id"))
        .count()
    )
    results = files.select(
        "file_id",
        "accepted",
        join_with_commas(F.sort_array(extra_cols)).alias("extra_columns"),
        join_with_commas(F.sort_array(F.array_except(expected_cols, "header"))).alias(
            "missing_columns"
        ),
    )
    return results.join(counts, "file_id", "left").select(
        *results.columns, zero_if_null("count").alias("rows_appended")
    )


def append_with_schema_evolution(
    table: VersionedTable, staged: DataFrame, stamp: Stamp = Stamp()
) -> Commit:
    """Append files to a table of string columns, adding a column for every new header name.

    Files are skipped unless their header names are unique and contain only letters and underscores.
    """
    has_valid_names = F.forall("header", lambda name: name.rlike(r"\A[a-z_]+\z"))
    files = staged_text.with_header(staged.select("file_text")).filter(
        staged_text.has_valid_header() & has_valid_names
    )
    column_names = sorted(
        row.name
        for row in files.select(F.explode("header").alias("name")).distinct().collect()
    )
    lines = staged_text.explode_data_lines(files).filter("complete")
    rows = lines.select(
        *[non_empty(staged_text.cell(name)).alias(name) for name in column_names]
    )
    return table.append(rows, stamp, evolve_schema=True)


def get_column_first_versions(table: VersionedTable) -> dict[str, int]:
    """Map each current column to the table version in which it first appeared."""
    first_seen: dict[str, int] = {}
    for version in table.commits.versions():
        for name in table.commits.get(version).schema.names:
            first_seen.setdefault(name, version)
    return {name: first_seen[name] for name in table.resolve().schema.names}
