"""Shared helpers for embedding similarity search."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import is_finite, is_true


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding` from rows with a non-null id and only finite components.

    Rows are deduplicated by id, keeping the lexicographically greatest vector.
    """
    all_finite = F.forall("embedding", lambda component: is_true(is_finite(component)))
    valid_df = embeddings.select("vec_id", "embedding").filter(
        F.isnotnull("vec_id") & all_finite
    )
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )


def top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's `k` highest-scoring matches, ranked from 1; ties go to the smaller `vec_id`."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
