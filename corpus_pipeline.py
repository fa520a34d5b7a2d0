"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last return the
`documents` schema. Each stage's output is materialized as Parquet in the shared directory before the next stage runs.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import jobs
from millrace.llm.mixing import sample_mix
from millrace.llm.repeats import remove_repeats
from millrace.llm.simhash import drop_near_duplicates
from millrace.session import materialized, filter_unset_settings

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Default Arrow batches of full documents take tens of megabytes, and each task holds several copies off-heap.
ARROW_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
# Use a smaller word cache than standalone packing, since the four earlier stages have already raised executor memory use.
WORD_CACHE_SIZE = 1 << 16

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Decorate a stage to apply `ARROW_BATCH_CONFIG` to its session without overriding existing settings."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        for key, value in filter_unset_settings(spark, ARROW_BATCH_CONFIG).items():
            spark.conf.set(key, value)
        return stage(spark, docs, sf_dir)

    return wrapper


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the model scores as toxic. Null text is treated as empty; without labels, all rows are kept."""
    score = jobs.train_toxicity_model(spark, docs, sf_dir).score("text")
    return docs.select(DOCUMENT_COLUMNS).filter(score < jobs.TOXICITY_THRESHOLD)


@in_small_batches
def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


@in_small_batches
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages. Documents this leaves empty are dropped; those that had no text are kept."""
    deduped_df = remove_repeats(docs.select(DOCUMENT_COLUMNS))
    has_removals = F.size("removed") > 0
    n_chars = F.when(has_removals, F.length("text")).otherwise(F.col("n_chars"))
    return (
        deduped_df.withColumn("n_chars", n_chars)
        .filter(~has_removals | (F.col("text") != ""))
        .select(DOCUMENT_COLUMNS)
    )


@in_small_batches
def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample without replacement to match the target token proportions. Without labels, all rows are kept."""
    return sample_mix(jobs.plan_domain_mix(spark, docs, sf_dir, max_rate=1)).select(
        DOCUMENT_COLUMNS
    )


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its sequence and offset in that sequence. Null text yields only the end token."""
    return jobs.build_packing_manifest(docs, WORD_CACHE_SIZE)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_each),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = jobs.read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir))
    return docs
