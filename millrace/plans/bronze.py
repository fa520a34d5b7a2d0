"""Ingestion jobs that load topic records into Bronze and staged files into tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.domain import retail
from millrace.functions.columns import total
from millrace.operators import file_loads
from millrace.operators.medallion import append_bronze, bronze_table
from millrace.operators.profiling import profile_columns
from millrace.plans.schedule import CUTOFF, job, split_into_loads, create_table
from millrace.session import create_local_dataframe, new_work_folder
from millrace.sources.inputs import read_input


@job
def bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append topic records to an immutable Bronze audit table, one version per load.

    Records are not validated or filtered, so every downstream layer can be rebuilt from this table. Returns
    each stored row with its ingestion timestamp and source file.
    """
    bronze = bronze_table(spark, new_work_folder(spark, "bronze-records"))
    for load in split_into_loads(
        read_input(spark, data_dir, "topic_records"), "appended_at"
    ):
        append_bronze(bronze, load.rows, load.stamp)
    return bronze.read().select(
        "cluster_id",
        "topic",
        "partition_no",
        "log_offset",
        "appended_at",
        "msg_key",
        "msg_value",
        "_ingest_timestamp",
        "_ingest_date",
        "_source_file",
    )


@job
def partition_pruned_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition raw trade events by ingestion date, then aggregate two days using partition pruning.

    Returns one row per day and desk. `backdated_rows` counts rows booked before their ingestion date.
    """
    raw_table = create_table(spark, "raw-trades", "ingest_date")
    raw_table.append(
        read_input(spark, data_dir, "trade_events").withColumn(
            "ingest_date", F.to_date("received_at")
        )
    )
    pruned_df = raw_table.read().filter(
        F.col("ingest_date").between(date(2024, 1, 23), date(2024, 1, 24))
    )
    return pruned_df.groupBy("ingest_date", "desk").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("event_id").alias("events"),
        F.count_if(F.col("event_date") < F.col("ingest_date")).alias("backdated_rows"),
        total("quantity").alias("quantity_sum"),
    )


@job
def bronze_schema_enforced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append point-of-sale exports to a Bronze table, rejecting files that would change its declared schema.

    Returns one row per file with its acceptance status, extra and missing columns, and appended row count.
    Lines with the wrong number of fields are quarantined.
    """
    bronze = bronze_table(spark, new_work_folder(spark, "bronze-receipts"))
    columns = [rule.name for rule in retail.EXPORT_CELL_RULES]
    staged_files = read_input(spark, data_dir, "staged_files")
    return file_loads.append_with_schema_enforcement(
        bronze, create_table(spark, "ragged-lines"), staged_files, columns
    )


@job
def schema_evolution_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two loads of point-of-sale exports, evolving the schema from their headers, and profile each column.

    Existing files are not rewritten, so their rows are null in newer columns. Returns one row per column,
    including the load that introduced it.
    """
    receipts = create_table(spark, "evolving-receipts")
    for load in split_into_loads(
        read_input(spark, data_dir, "staged_files"),
        "staged_at",
        cuts=[datetime(2024, 1, 24)],
    ):
        file_loads.append_with_schema_evolution(receipts, load.rows, load.stamp)
    first_loads = [
        {"column_name": name, "first_load": v}
        for name, v in file_loads.get_column_first_versions(receipts).items()
    ]
    first_loads = create_local_dataframe(
        spark, first_loads, "column_name string, first_load int"
    )
    return first_loads.join(profile_columns(receipts.read()), "column_name").selectExpr(
        "column_name",
        "first_load",
        "row_count - null_count AS filled_rows",
        "null_count AS null_rows",
        "distinct_count AS distinct_values",
    )


@job
def warehouse_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idempotently bulk load point-of-sale exports into a typed table, first up to the cutoff and then in full.

    Files are deduplicated by name and content, so a corrected upload is loaded and a duplicate is skipped.
    Returns one row per loaded line. Invalid lines go to a reject table with the rejection reason.
    """
    staged_files = read_input(spark, data_dir, "staged_files")
    loader = file_loads.BulkLoader(
        spark, new_work_folder(spark, "warehouse-receipts"), retail.EXPORT_CELL_RULES
    )
    loader.load(split_into_loads(staged_files, "staged_at", cuts=[CUTOFF])[0].rows)
    loader.load(staged_files)
    return loader.rows.read()
