"""Detect anomalous hours in a feed by comparing it with its own baseline.

Four signals are scored for every hour: row count, arrival delay, value magnitude, and the fraction of
rows without a valid value or timestamp. Delays and values are scored by their rank among all of the
feed's rows, so a single outlier can't make an hour anomalous. The alert threshold depends on the number
of scores: it is the expected maximum deviation of that many samples of pure noise.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import (
    is_finite,
    all_matching_names,
    join_condition,
    total,
)
from millrace.functions.times import (
    HOUR,
    explode_hours,
    is_weekend,
    millis_between,
    truncate_time,
)
from millrace.session import materialized

FEED_KEY = ["source", "feed"]
SIGNALS = ["volume", "delay", "value", "faults"]
# Converts the median absolute deviation (MAD) of a normal distribution to its standard deviation.
SIGMAS_PER_MAD = 1.4826
# Delays and values are ranked in log-scale buckets, with this many buckets per doubling.
BUCKETS_PER_DOUBLING = 2


def build_hourly_profile(observations: DataFrame) -> DataFrame:
    """Aggregate rows of `source`, `feed`, `event_timestamp`, `received_at` and `value` by feed and hour.

    Returns `row_count`, `faulty_rows`, and the hour's rank-sum statistics for `delay` and `value`.
    """
    magnitudes = {
        "delay": 1 + F.abs(millis_between("event_timestamp", "received_at")),
        "value": F.when(is_finite("value"), F.abs("value")),
    }
    buckets = [
        F.floor(BUCKETS_PER_DOUBLING * F.log2(col)).alias(signal)
        for signal, col in magnitudes.items()
    ]
    hour = truncate_time("hour", "received_at").alias("hour_start")
    ranked = histogram = materialized(
        observations.groupBy(*FEED_KEY, hour, *buckets).count()
    )
    for signal in magnitudes:
        same_bucket = join_condition(
            "cell", "class", [*FEED_KEY, signal], null_safe=True
        )
        joined = ranked.alias("cell").join(
            _compute_bucket_ranks(histogram, signal).alias("class"), same_bucket, "left"
        )
        ranked = joined.select("cell.*", F.col("rank").alias(f"{signal}_rank"))

    def rank_sum(signal: str) -> Column:
        """Return the rank sum, scaled to be roughly standard normal (uniform ranks have a variance of 1/12)."""
        return F.expr(
            f"sum(count * {signal}_rank) / sqrt(sum(count) FILTER (WHERE {signal} IS NOT NULL) / 12)"
        )

    hourly_stats = ranked.groupBy(*FEED_KEY, "hour_start").agg(
        F.sum("count").alias("row_count"),
        total(F.expr("if(delay IS NULL OR value IS NULL, count, 0)")).alias(
            "faulty_rows"
        ),
        *[rank_sum(signal).alias(signal) for signal in magnitudes],
    )
    return _fill_missing_hours(hourly_stats)


def _compute_bucket_ranks(histogram: DataFrame, signal: str) -> DataFrame:
    """Return each bucket's midrank within its feed as `rank`, scaled to the range -0.5 to 0.5."""
    buckets = (
        histogram.filter(F.isnotnull(signal))
        .groupBy(*FEED_KEY, signal)
        .agg(F.sum("count").alias("size"))
    )
    feed_window = Window.partitionBy(*FEED_KEY)
    midrank = F.sum("size").over(feed_window.orderBy(signal)) - F.col("size") / 2
    return buckets.select(
        *FEED_KEY,
        signal,
        (midrank / F.sum("size").over(feed_window) - 0.5).alias("rank"),
    )


def _fill_missing_hours(hourly_stats: DataFrame) -> DataFrame:
    """Fill gaps so that each feed has a row for every hour from its first to its source's last."""
    time_window = Window.partitionBy(*FEED_KEY).orderBy("hour_start")
    source_end = F.max("hour_start").over(Window.partitionBy("source"))
    fill_until = F.coalesce(F.lead("hour_start").over(time_window) - HOUR, source_end)
    exploded = hourly_stats.withColumn("until", fill_until).withColumn(
        "hour", explode_hours("hour_start", "until")
    )
    has_data = F.col("hour") == F.col("hour_start")
    metrics = [
        F.when(has_data, F.col(name)).alias(name)
        for name in hourly_stats.columns[len(FEED_KEY) + 1 :]
    ]
    profile = exploded.select(*FEED_KEY, F.col("hour").alias("hour_start"), *metrics)
    return profile.fillna(0, ["row_count", "faulty_rows"])


def score_hours(profile: DataFrame) -> DataFrame:
    """Compute z-scores for each hour from `build_hourly_profile`, and list the anomalous signals."""
    feed_window = Window.partitionBy(*FEED_KEY)
    row_count = F.col("row_count")
    fault_count = F.col("faulty_rows")
    expected_faults = (
        row_count
        * F.sum(fault_count).over(feed_window)
        / F.sum(row_count).over(feed_window)
    )
    deviations = _with_expected_rows(profile).withColumns(
        {
            "volume": _freeman_tukey_residual(row_count, F.col("expected_rows")),
            "faults": F.when(
                row_count > 0, _freeman_tukey_residual(fault_count, expected_faults)
            ),
        }
    )
    # Scale overdispersed feeds (noisier than sampling alone explains) by their own standard deviation.
    sigmas = {
        name: F.greatest(
            SIGMAS_PER_MAD * F.median(F.abs(name)).over(feed_window), F.lit(1.0)
        )
        for name in SIGNALS
    }
    scored = deviations.select(
        *FEED_KEY,
        "hour_start",
        "row_count",
        "expected_rows",
        *[(F.col(name) / sigmas[name]).alias(f"{name}_score") for name in SIGNALS],
        F.sqrt(2 * F.log(len(SIGNALS) * F.count("*").over(feed_window))).alias(
            "alarm_level"
        ),
    )
    reasons = all_matching_names(
        {name: F.abs(f"{name}_score") > F.col("alarm_level") for name in SIGNALS}
    )
    return scored.withColumns({"unusual": reasons.isNotNull(), "reasons": reasons})


def _with_expected_rows(profile: DataFrame) -> DataFrame:
    """Add `expected_rows`: the feed's hour-of-day mean, scaled by its median weekday or weekend level."""
    hour = F.hour("hour_start")
    weekend = is_weekend("hour_start")
    day_window = Window.partitionBy(*FEED_KEY, F.to_date("hour_start"))
    hourly_mean = F.avg("row_count").over(Window.partitionBy(*FEED_KEY, hour))
    day_level = F.try_divide(
        F.sum("row_count").over(day_window), F.sum("rhythm").over(day_window)
    )
    median_level = F.median("day_level").over(Window.partitionBy(*FEED_KEY, weekend))
    baseline = profile.withColumn("rhythm", hourly_mean).withColumn(
        "day_level", day_level
    )
    return baseline.withColumn(
        "expected_rows", F.coalesce(F.col("rhythm") * median_level, F.lit(0.0))
    )


def _freeman_tukey_residual(observed: Column, expected: Column) -> Column:
    """Return the Freeman-Tukey residual, which is approximately standard normal even for small counts."""
    return F.sqrt(observed) + F.sqrt(observed + 1) - F.sqrt(4 * expected + 1)
