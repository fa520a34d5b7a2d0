"""Detect hot keys that would skew a join or window, without shuffling a count for every key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.session import estimated_rows

# Use enough hash buckets to keep the average bucket size below the threshold by this factor.
HEADROOM = 16
# With fewer buckets, moderately frequent keys would often collide and exceed the threshold together.
MIN_GROUPS = 1024
# Maximum number of hot buckets to collect and list in a condition.
MAX_HOT_GROUPS = 1000


def build_hot_key_condition(
    rows: DataFrame, keys: Sequence[str], threshold: int
) -> Column | None:
    """Return a condition matching every key with more than `threshold` rows, or None if no skew is detected.

    Keys are counted by hash bucket, so the condition also matches the other keys in a hot bucket, and all keys if
    too many buckets are hot. Rows with the same key always match together, and null counts as a key.
    `rows` should be cached.
    """
    row_count = estimated_rows(rows)
    if row_count <= threshold:
        return None
    bucket = F.pmod(
        F.xxhash64(F.struct(*keys)), max(MIN_GROUPS, HEADROOM * row_count // threshold)
    )
    bucket_counts = rows.groupBy(bucket.alias("group")).count()
    hot_buckets = (
        bucket_counts.filter(F.col("count") > threshold)
        .orderBy("group")
        .take(MAX_HOT_GROUPS + 1)
    )
    if not hot_buckets:
        return None
    return (
        bucket.isin([row.group for row in hot_buckets])
        if len(hot_buckets) <= MAX_HOT_GROUPS
        else F.lit(True)
    )
