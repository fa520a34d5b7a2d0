"""Point-in-time behavioural features, computed for each trade event from its account's earlier events only.

No step loads an entire account into one task, and the cost per event does not grow with the size of its window.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.times import to_micros, timedelta_to_micros
from millrace.operators.ordered import with_preceding_aggregates

HOUR_MICROS = timedelta_to_micros(timedelta(hours=1))
DAY_MICROS = timedelta_to_micros(timedelta(hours=24))
RECENT_EVENTS = 10
EVENTS_PER_BLOCK = 4096


def build_account_features(events: DataFrame) -> DataFrame:
    """Build one feature row per distinct event with a non-null account and timestamp."""
    events = events.dropna(subset=["account_id", "event_timestamp"]).select(
        "event_id",
        "account_id",
        to_micros("event_timestamp").alias("time"),
        "instrument",
        "quantity",
        F.expr("if(status = 'CANCEL', 1, 0) AS cancel"),
    )
    first_events = events.dropna(subset="instrument").groupBy(
        "account_id", "instrument"
    )
    first_events = first_events.agg(
        F.min_by("event_id", F.struct("time", "event_id")).alias("event_id")
    )
    features = _with_recent_event_features(
        _with_trailing_totals(events.drop("instrument").distinct())
    )
    return features.join(
        first_events.select("event_id", "instrument"), "event_id", "left"
    ).select(
        "event_id",
        "account_id",
        "events_1h",
        "volume_24h",
        "cancels_24h",
        "seconds_since_previous",
        f"mean_quantity_{RECENT_EVENTS}",
        F.isnotnull("instrument").alias("new_instrument"),
    )


def _with_trailing_totals(events: DataFrame) -> DataFrame:
    """Add trailing 1-hour and 24-hour totals, and each event's sequence `number` within its account.

    A range frame would re-aggregate the whole window for every row. Instead, each event is added to running sums
    when it occurs and subtracted when it leaves a window. Its totals are read just before its own timestamp.
    """
    volume_expr = "bigint(coalesce(quantity, 0))"
    timeline = events.selectExpr(
        "account_id",
        "event_id",
        "quantity",
        f"""stack(4,
            time, false, 0, 0L, 0,
            time, true, 1, {volume_expr}, cancel,
            time + {HOUR_MICROS}, true, -1, 0L, 0,
            time + {DAY_MICROS}, true, 0, -{volume_expr}, -cancel
        ) AS (time, adjusts, events, volume, cancels)""",
    )
    running_sums = {
        "events_1h": "events",
        "volume_24h": "volume",
        "cancels_24h": "cancels",
        "number": F.expr("if(adjusts, 0, 1)"),
    }
    totals_df = with_preceding_aggregates(
        timeline, ["account_id"], ["time", "adjusts", "event_id"], running_sums
    )
    return totals_df.filter("NOT adjusts").select(
        "account_id", "event_id", "time", "quantity", *running_sums
    )


def _with_recent_event_features(numbered_df: DataFrame) -> DataFrame:
    """Add lag and rolling mean features per block. Each block's last rows are copied into the next for lookback."""
    block_id_expr = f"number div {EVENTS_PER_BLOCK}"
    block_ids = F.explode(
        F.expr(
            f"sequence({block_id_expr}, (number + {RECENT_EVENTS}) div {EVENTS_PER_BLOCK})"
        )
    )
    block_window = Window.partitionBy("account_id", "block").orderBy("number")
    features = {
        "seconds_since_previous": (F.col("time") - F.lag("time").over(block_window))
        / 1e6,
        f"mean_quantity_{RECENT_EVENTS}": F.avg("quantity").over(
            block_window.rowsBetween(-RECENT_EVENTS, -1)
        ),
    }
    return (
        numbered_df.withColumn("block", block_ids)
        .withColumns(features)
        .filter(f"block = {block_id_expr}")
    )
