"""Deterministic, size-limited sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.words import sanitize_text


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_ids: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for at most `max_ids` ids, sampled by hash without shuffling the text.

    Null ids and null labels are ignored. If an id has several labels, the maximum is used.
    """
    valid_labels = labels.select("doc_id", F.col(label_col).alias("label")).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_ids)
    )
    return docs.select("doc_id", sanitize_text("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
