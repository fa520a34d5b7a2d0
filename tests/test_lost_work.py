"""Tests for recovery from executor loss, which causes task retries and drops cached blocks and shuffle files."""

from pyspark import TaskContext

from millrace.operators.ordered import with_preceding_aggregates
from millrace.session import cached
from tests.support import assert_rows_equal


def drop_blocks_and_shuffle_files(spark) -> None:
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    shuffle_statuses = spark_env.mapOutputTracker().shuffleStatuses().valuesIterator()
    while shuffle_statuses.hasNext():
        shuffle_statuses.next().removeOutputsOnExecutor(spark_env.executorId())


def test_retried_task_writes_and_counts_rows_exactly_once(spark, new_table):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("failing on purpose")

    table = new_table(optimize_write=False)
    commit = table.append(
        spark.range(100, numPartitions=2).mapInArrow(fail_on_first_attempt, "id bigint")
    )
    assert (commit.row_count, commit.stats.files_written) == (100, 2)
    assert_rows_equal(table.read(), zip(range(100)))


def test_cached_df_is_recomputed_after_executor_loss(spark):
    with cached(spark.range(100).selectExpr("id div 10").distinct()) as cached_df:
        drop_blocks_and_shuffle_files(spark)
        assert_rows_equal(cached_df, zip(range(10)))


def test_sampled_range_boundaries_are_stable_after_executor_loss(spark, spread_out):
    df = with_preceding_aggregates(
        spark.range(5000).selectExpr("id", "1 AS one"),
        [],
        ["id"],
        sums={"before": "one"},
    )
    drop_blocks_and_shuffle_files(spark)
    assert df.filter("before = id").count() == 5000
