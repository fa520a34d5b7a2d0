"""Helpers for building small DataFrames and comparing results."""

import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.session import create_local_dataframe
from millrace.sources.inputs import INPUT_SCHEMAS
from millrace.sources.versioned import VersionedTable

# Make small inputs execute like large ones: multiple tasks after every shuffle and no automatic broadcast joins.
FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# Hadoop already writes checksums on local disk, and the default checkpoint manager spawns processes for each rename.
LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    return create_local_dataframe(
        spark, [dict(zip(struct.names, row, strict=True)) for row in rows], struct
    )


def create_input_df(
    spark: SparkSession, table_name: str, rows: Sequence[dict]
) -> DataFrame:
    """Create a DataFrame with an input table's schema, filling missing columns with null."""
    return create_local_dataframe(spark, rows, INPUT_SCHEMAS[table_name])


def read_input_rows(data_dir: str, table_name: str, *key_columns: str) -> list[dict]:
    """Read an input table as dicts, deduplicating on `key_columns` if given."""
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return (
        list(
            {tuple(row[column] for column in key_columns): row for row in rows}.values()
        )
        if key_columns
        else rows
    )


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run `sql` in DuckDB with the input tables registered as views, and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""

    def sort_key(row: Sequence) -> tuple:
        exact_values = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return repr(exact_values), [
            f"{value:.6g}" for value in row if isinstance(value, float)
        ]

    actual = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=sort_key,
    )
    expected = sorted(map(tuple, expected), key=sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert sorted(result_df.columns) == sorted(
        columns
    ), f"found {result_df.columns}, expected {columns}"
    assert_rows_equal(result_df.select(*columns), expected)


def list_data_files(table: VersionedTable) -> set[Path]:
    """Return all Parquet files under the table's data directory, including those no version references."""
    return set(Path(table.path, "data").rglob("*.parquet"))


def get_input_files(df: DataFrame) -> set[str]:
    """Return the source file paths of the rows in `df`."""
    return {path for (path,) in df.select("_metadata.file_path").distinct().collect()}


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that counts them as they are read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
