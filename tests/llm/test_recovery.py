"""Results that depend on sampled range boundaries or row numbers must be stable after shuffle file loss."""

from millrace.llm.packing import pack_sequences
from millrace.llm.url_rules import apply_url_rules
from tests.support import assert_rows_equal, create_df
from tests.test_lost_work import drop_blocks_and_shuffle_files


def assert_recovers_from_block_loss(df):
    expected = df.collect()
    drop_blocks_and_shuffle_files(df.sparkSession)
    assert_rows_equal(df, expected)


def test_sequence_packing_is_stable_after_block_loss(spark, spread_out):
    pieces_df = (
        spark.range(2000).repartition(5).selectExpr("id", "1 + id % 13 AS length")
    )
    assert_recovers_from_block_loss(pack_sequences(pieces_df, 32))


def test_url_range_partitioning_is_stable_after_block_loss(spark, spread_out):
    pages_df = spark.range(2000).selectExpr(
        "id AS page_id", "'http://' || id % 7 || '.example.org/' AS url"
    )
    rules_df = create_df(
        spark,
        "host string, path string, verdict string",
        [("3.example.org", "/", "block")],
    )
    assert_recovers_from_block_loss(
        apply_url_rules(pages_df, rules_df, rows_per_range=300)
    )
