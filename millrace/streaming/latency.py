"""Measure quote latency from arrival in the inbox to visibility in the serving table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import (
    timestamp_literal,
    millis_between,
    seconds_between,
    utc_now,
)
from millrace.sources.commits import Stamp
from millrace.sources.versioned import VersionedTable
from millrace.streaming.runner import Sink, batch_sink
from millrace.streaming.tables import upsert_latest_quotes


def timed_serving_sink(
    quotes: DataFrame, serving_table: VersionedTable, timings_table: VersionedTable
) -> Sink:
    """Upsert a file stream of quotes into `serving_table`, recording file arrival and commit times in `timings_table`.

    Pre-existing files are treated as arriving now, so a backlog's latency reflects the time spent processing it.
    """
    modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    quotes_with_arrival = quotes.withColumn(
        "arrived_at", F.greatest(modified_at, timestamp_literal(utc_now()))
    )

    def process_batch(batch_df: DataFrame, stamp: Stamp) -> None:
        visible_at = timestamp_literal(
            upsert_latest_quotes(serving_table, batch_df, stamp).committed_at
        )
        arrivals = batch_df.groupBy("arrived_at").agg(F.count("*").alias("records"))
        timings_table.append(
            arrivals.withColumns(
                {"batch": F.lit(stamp.batch), "visible_at": visible_at}
            ),
            stamp,
        )

    return batch_sink(quotes_with_arrival, process_batch)


def latency_summary(timings: DataFrame) -> DataFrame:
    """Return one row with latency percentiles over all records and throughput from first arrival to last commit."""
    latency_ms = millis_between("arrived_at", "visible_at")
    elapsed_seconds = seconds_between(F.min("arrived_at"), F.max("visible_at"))
    return timings.agg(
        F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
        F.count_distinct("batch").alias("batches"),
        F.percentile(latency_ms, 0.5, F.col("records")).alias("p50_ms"),
        F.percentile(latency_ms, 0.99, F.col("records")).alias("p99_ms"),
        F.max(latency_ms).alias("max_ms"),
        elapsed_seconds.alias("elapsed_seconds"),
        F.try_divide(F.sum("records"), elapsed_seconds).alias("records_per_second"),
    )
