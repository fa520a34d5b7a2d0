import pytest

from millrace.operators.hot_keys import build_hot_key_condition
from millrace.session import cached


@pytest.mark.parametrize("hot", ["-1", "NULL"])
def test_condition_matches_all_hot_key_rows_with_few_false_positives(spark, hot):
    with cached(
        spark.range(20_000).selectExpr("id", f"if(id <= 500, {hot}, id) AS key")
    ) as df:
        is_hot = build_hot_key_condition(df, ["key"], 500)
        hot_ids, other_ids = (
            {row.id for row in df.filter(condition).collect()}
            for condition in (is_hot, ~is_hot)
        )
    assert hot_ids >= set(range(501)) and len(hot_ids) < 600
    assert other_ids == set(range(20_000)) - hot_ids


@pytest.mark.parametrize("size", [0, 20_000])
def test_uniformly_distributed_keys_are_not_hot(spark, size):
    with cached(spark.range(size).selectExpr("id DIV 3 AS key")) as df:
        assert build_hot_key_condition(df, ["key"], 500) is None


def test_empty_key_list_treats_all_rows_as_one_group(spark):
    df = spark.range(20).filter("id % 2 = 0")
    assert build_hot_key_condition(df, [], 10) is None
    assert df.filter(build_hot_key_condition(df, [], 9)).count() == 10
