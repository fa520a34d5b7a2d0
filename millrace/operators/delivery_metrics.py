"""Producer metrics from the brokers' `delivery_reports`. A report without an error counts as sent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import safe_divide, total
from millrace.functions.times import to_micros, millis_between
from millrace.operators import dead_letters
from millrace.sources.topics import BATCH_BYTES

SLOW_DELIVERY_MS = 100
# Accuracy of the approximate latency percentiles; the relative rank error is at most 1 / accuracy.
PERCENTILE_ACCURACY = 10_000


def delivery_aggregates() -> list[Column]:
    """Return the additive aggregates over delivery reports, shared by the batch and streaming metrics."""
    is_sent = F.col("error").isNull()
    latency_micros = to_micros("reported_at") - to_micros("sent_at")
    return [
        F.count_if(is_sent).alias("messages_sent"),
        F.count_if(~is_sent).alias("messages_failed"),
        total(F.when(is_sent, F.col("value_bytes"))).alias("bytes_sent"),
        (total(F.when(is_sent, latency_micros.cast("double"))) / 1000).alias(
            "total_latency_ms"
        ),
        F.count_if(is_sent & (latency_micros > SLOW_DELIVERY_MS * 1000)).alias(
            "slow_deliveries"
        ),
    ]


def compute_topic_metrics(reports: DataFrame, dlq_records: DataFrame) -> DataFrame:
    """Compute totals and rates per topic. Dead letters never reached a broker, so they count as extra failures."""
    dlq_counts = dead_letters.opened(dlq_records).groupBy(
        F.col("original_topic").alias("topic")
    )
    dlq_counts = dlq_counts.agg(F.count("*").alias("dead_letters")).dropna(
        subset="topic"
    )
    totals = (
        reports.groupBy("topic")
        .agg(*delivery_aggregates())
        .join(dlq_counts, "topic", "full")
        .fillna(0)
    )
    failed_count = F.col("messages_failed") + F.col("dead_letters")
    return totals.select(
        "topic",
        "messages_sent",
        failed_count.alias("messages_failed"),
        "dead_letters",
        "bytes_sent",
        "total_latency_ms",
        safe_divide("total_latency_ms", "messages_sent").alias("avg_latency_ms"),
        "slow_deliveries",
        safe_divide("messages_sent", F.col("messages_sent") + failed_count).alias(
            "success_rate"
        ),
    )


def compute_batch_utilization(
    reports: DataFrame, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Compute batch fill ratios and failed batch counts per producer, topic and day."""
    batches = (
        reports.dropna(subset="batch_id")
        .groupBy("producer", "topic", "batch_id")
        .agg(
            F.min("sent_at").cast("date").alias("date"),
            F.count("*").alias("messages"),
            (F.count("error") > 0).alias("failed"),
            (total("value_bytes") / batch_bytes).alias("fill"),
        )
    )
    return batches.groupBy("producer", "topic", "date").agg(
        F.count("*").alias("batches"),
        F.sum("messages").alias("messages"),
        F.count_if("failed").alias("failed_batches"),
        F.avg("fill").alias("mean_fill"),
        F.max("fill").alias("max_fill"),
    )


def compute_latency_percentiles(reports: DataFrame) -> DataFrame:
    """Compute daily p50, p99 and maximum latency per topic, using approximate percentiles to avoid a sort."""
    latency_ms = millis_between("sent_at", "reported_at")
    daily_groups = reports.filter("error IS NULL").groupBy(
        "topic", F.col("sent_at").cast("date").alias("date")
    )
    return daily_groups.agg(
        F.count("*").alias("deliveries"),
        F.percentile_approx(latency_ms, [0.5, 0.99], PERCENTILE_ACCURACY).alias(
            "estimates"
        ),
        F.max(latency_ms).alias("max_ms"),
    ).selectExpr(
        "topic",
        "date",
        "deliveries",
        "estimates[0] AS p50_ms",
        "estimates[1] AS p99_ms",
        "max_ms",
    )
