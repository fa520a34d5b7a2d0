"""Data profiling and day-over-day drift detection for tables and feeds."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from millrace.functions import payloads
from millrace.functions.columns import (
    join_with_commas,
    first_matching_name,
    is_finite,
    is_true,
    zero_if_null,
    quoted,
)
from millrace.operators.ordered import exact_median
from millrace.session import checkpoint_dataframe, materialized

# 2^14 registers give a standard error of 0.8% at about 8 KB per sketch.
HLL_LG_CONFIG_K = 14
TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


def profile_columns(df: DataFrame, measures: Sequence[str] | None = None) -> DataFrame:
    """Return one row per column with its null count, exact distinct count, and numeric, length and time ranges.

    `measures` lists the numeric columns to compute min, max and mean for. It defaults to all numeric columns.
    """
    if not df.columns:
        return profile_columns(df.selectExpr("0 AS placeholder")).filter("false")

    def build_column_stats(field: StructField) -> Column:
        value = F.col(quoted(field.name))
        data_type = field.dataType
        null_literal = F.lit(None)
        is_measure = isinstance(data_type, NumericType) and (
            measures is None or field.name in measures
        )
        numeric_value = value if is_measure else null_literal.cast("double")
        length = (
            F.length(value)
            if isinstance(data_type, StringType)
            else null_literal.cast("int")
        )
        timestamp = (value if isinstance(data_type, TIME_TYPES) else null_literal).cast(
            "timestamp_ntz"
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.min(numeric_value).cast("double").alias("min_number"),
            F.max(numeric_value).cast("double").alias("max_number"),
            F.avg(numeric_value.cast("double")).alias("mean_number"),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
            F.min(timestamp).alias("min_time"),
            F.max(timestamp).alias("max_time"),
        )

    summary = df.agg(F.array(*map(build_column_stats, df.schema)).alias("columns"))
    summary = summary.select(F.posexplode("columns").alias("place", "column")).select(
        "place", "column.*"
    )
    joined = summary.join(_distinct_counts(df), "place", "left")
    stat_columns = summary.columns[1:]
    return joined.select(
        *stat_columns[:3],
        zero_if_null("count").alias("distinct_count"),
        *stat_columns[3:],
    )


def _distinct_counts(df: DataFrame) -> DataFrame:
    """Count exact distinct values per column index (`place`), using one shuffle of narrow rows partitioned by value."""

    def build_value_sql(field: StructField) -> str:
        name = quoted(field.name)
        if isinstance(field.dataType, IntegralType):
            return f"bigint({name}), string(NULL)"
        if isinstance(field.dataType, TIME_TYPES):
            return f"unix_micros(timestamp({name})), string(NULL)"
        return f"bigint(NULL), string({name})"

    stack_args = ", ".join(
        f"{index}, {build_value_sql(field)}" for index, field in enumerate(df.schema)
    )
    unpivoted = df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (place, number, text)"
    )
    return (
        unpivoted.filter("number IS NOT NULL OR text IS NOT NULL")
        .distinct()
        .groupBy("place")
        .count()
    )


def build_daily_sketches(
    df: DataFrame, time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compute the non-null count and a mergeable HyperLogLog sketch for each date and column."""
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("filled_rows"),
            # The sketch ignores empty strings, so prefix every value.
            F.hll_sketch_agg(
                F.concat(F.lit("="), F.col(name).cast("string")), HLL_LG_CONFIG_K
            ).alias("sketch"),
        )
        for name in columns
    ]
    daily = df.groupBy(F.col(time_col).cast("date").alias("date")).agg(
        F.array(*summaries).alias("summaries")
    )
    return daily.select("date", F.inline("summaries"))


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct counts from stored sketches, merging those for the same date."""
    daily = sketches.groupBy("date", "column_name")
    daily = daily.agg(
        F.sum("filled_rows").alias("filled_rows"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    cumulative_window = Window.partitionBy("column_name").orderBy("date")
    return daily.select(
        "date",
        "column_name",
        "filled_rows",
        F.hll_sketch_estimate("sketch").alias("distinct_day"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "distinct_to_date"
        ),
    )


def detect_payload_drift(records: DataFrame) -> DataFrame:
    """Find JSON payload fields that are added, removed or change type between a topic's consecutive active days."""
    parsed = payloads.with_json_fields(records, "msg_value").dropna(subset="members")
    # Use explode_outer to keep days that contain only empty objects.
    fields = parsed.select(
        "topic",
        F.to_date("appended_at").alias("date"),
        F.explode_outer("members").alias("field_name", "value"),
    )
    field_types = fields.select(
        "topic", "date", "field_name", payloads.kind(F.col("value")).alias("kind")
    ).distinct()
    type_list = join_with_commas(
        F.sort_array(F.array_remove(F.collect_set("kind"), "null"))
    ).alias("kinds")
    daily_schemas = checkpoint_dataframe(
        field_types.groupBy("topic", "date", "field_name").agg(type_list)
    )

    previous_date = F.lag("date").over(Window.partitionBy("topic").orderBy("date"))
    date_pairs = (
        daily_schemas.select("topic", "date")
        .distinct()
        .withColumn("previous_date", previous_date)
        .dropna()
    )
    typed_fields = daily_schemas.dropna(subset="kinds")
    before = typed_fields.selectExpr(
        "topic", "date AS previous_date", "field_name", "kinds AS old_kinds"
    )
    after = typed_fields.withColumnRenamed("kinds", "new_kinds")
    join_keys = ["topic", "date", "field_name", "previous_date"]
    joined = date_pairs.join(before, ["topic", "previous_date"]).join(
        date_pairs.join(after, ["topic", "date"]), join_keys, "full"
    )
    old, new = F.col("old_kinds"), F.col("new_kinds")
    drift = first_matching_name(
        {"added": old.isNull(), "removed": new.isNull(), "retyped": old != new}
    )
    return joined.select(*join_keys, drift.alias("drift"), old, new).dropna(
        subset="drift"
    )


def detect_value_drift(
    df: DataFrame,
    key_col: str,
    time_col: str,
    value_col: str,
    max_null_rate_increase: Fraction = Fraction(3, 100),
    max_median_ratio: float = 4.0,
) -> DataFrame:
    """Compare each key's daily null rate and median absolute value with those of its previous active day."""
    value_counts = materialized(
        df.groupBy(
            key_col,
            F.col(time_col).cast("date").alias("date"),
            F.abs(value_col).alias("size"),
        ).count()
    )
    daily = value_counts.groupBy(key_col, "date").agg(
        F.sum("count").alias("row_count"),
        F.expr("sum(if(size IS NULL, count, 0))").alias("nulls"),
    )
    medians = exact_median(
        value_counts.filter(is_finite("size")), [key_col, "date"], "size", "median_size"
    )

    def lag(name: str) -> Column:
        return F.lag(name).over(Window.partitionBy(key_col).orderBy("date"))

    # Compare rates by cross-multiplying integers to avoid rounding errors at the threshold.
    count_type = "decimal(16,0)"
    null_count = F.col("nulls").cast(count_type)
    row_count = F.col("row_count").cast(count_type)
    prev_null_count = lag("nulls").cast(count_type)
    prev_row_count = lag("row_count").cast(count_type)
    numerator = null_count * prev_row_count - prev_null_count * row_count
    denominator = row_count * prev_row_count
    null_rate_drifted = (
        numerator * max_null_rate_increase.denominator
        > denominator * max_null_rate_increase.numerator
    )
    median_ratio = F.try_divide("median_size", lag("median_size"))
    return (
        daily.join(medians, [key_col, "date"], "left")
        .withColumn("null_rate", F.col("nulls") / F.col("row_count"))
        .select(
            key_col,
            "date",
            "row_count",
            "null_rate",
            "median_size",
            lag("date").alias("previous_date"),
            (F.col("null_rate") - lag("null_rate")).alias("null_rate_change"),
            median_ratio.alias("size_ratio"),
            is_true(
                null_rate_drifted
                | ~median_ratio.between(1 / max_median_ratio, max_median_ratio)
            ).alias("drifted"),
        )
    )
