"""Helpers for running vectorized functions over partitions of bounded size."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from millrace.llm.arrays import release_memory

Batches = Iterator[pa.RecordBatch]
# Each item holds one array per output column.
Results = Iterable[Sequence]
# To keep all cores busy, shards may be this many times smaller than their size limit.
SMALLEST_SHARE = 16


def compute_shard_count(spark: SparkSession, num_rows: int, rows_per_shard: int) -> int:
    """Return the shard count for `num_rows` rows, exceeding one shard per core only if the size limit requires it."""
    min_shards = num_rows / rows_per_shard
    return max(
        1,
        math.ceil(min_shards),
        min(
            spark.sparkContext.defaultParallelism,
            math.ceil(min_shards * SMALLEST_SHARE),
        ),
    )


def hash_shard(shards: int, *keys: Column | str) -> Column:
    """Return a `shard` column that distributes the values of `keys` evenly by hash."""
    return F.pmod(F.xxhash64(*keys), F.lit(shards)).cast("int").alias("shard")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Results], schema: StructType | str
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields column arrays instead of record batches."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        yield from (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(batches)
        )
        release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def map_shards(
    df: DataFrame, shards: int, func: Callable[[pa.RecordBatch], Results], schema: str
) -> DataFrame:
    """Repartition by `shard`, which must be in `[0, shards)`, and call `func` with each shard as a single batch."""

    def process_partition(batches: Batches) -> Results:
        if shard_batches := list(batches):
            yield from func(pa.concat_batches(shard_batches))

    return map_batches(df.repartitionById(shards, "shard"), process_partition, schema)


def join_shards(
    build_df: DataFrame,
    stream_df: DataFrame,
    shards: int,
    func: Callable[[pa.RecordBatch, Batches], Results],
    schema: str,
) -> DataFrame:
    """Join two DataFrames on `shard`, calling `func` with each shard's build-side rows and stream-side batches.

    Unlike a cogroup, this holds only the build side in memory, so the stream side can be arbitrarily large.
    Shards with no build-side rows produce no output.
    """

    def process_partition(batches: Batches) -> Results:
        build_batches, stream_head = [], []
        for batch in batches:
            build_batches.append(
                _unpack_struct(batch[: batch["visits"].false_count], "resident")
            )
            if batch["visits"].true_count:
                stream_head.append(batch[batch["visits"].false_count :])
                break
        if any(map(len, build_batches)):
            yield from func(
                pa.concat_batches(build_batches),
                (
                    _unpack_struct(batch, "visitor")
                    for batch in chain(stream_head, batches)
                ),
            )

    combined_df = (
        build_df.select(
            "shard", F.lit(False), _to_struct(build_df), _placeholder_struct(stream_df)
        )
        .union(
            stream_df.select(
                "shard",
                F.lit(True),
                _placeholder_struct(build_df),
                _to_struct(stream_df),
            )
        )
        .toDF("shard", "visits", "resident", "visitor")
    )
    return map_batches(
        combined_df.repartitionById(shards, "shard").sortWithinPartitions("visits"),
        process_partition,
        schema,
    )


def _to_struct(df: DataFrame) -> Column:
    return F.struct(*df.drop("shard").columns)


def _placeholder_struct(df: DataFrame) -> Column:
    """Build a `_to_struct` placeholder with empty arrays: Spark's Arrow conversion is quadratic on null array runs."""
    fields = df.drop("shard").schema
    values = [
        F.array() if isinstance(field.dataType, ArrayType) else F.lit(None)
        for field in fields
    ]
    return F.struct(
        *[
            value.cast(field.dataType).alias(field.name)
            for value, field in zip(values, fields)
        ]
    )


def _unpack_struct(batch: pa.RecordBatch, name: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(batch[name])
