"""Predefined jobs. Each runs one operator with its production settings on a full table in `data_dir`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.domains import fit_domain_classifier
from millrace.llm.language_model import score_texts, train_model
from millrace.llm.mixing import plan_mix
from millrace.llm.neighbour_graph import build_graph, search_graph
from millrace.llm.packing import pack_sequences
from millrace.llm.repeats import remove_repeats
from millrace.llm.simhash import find_near_duplicates
from millrace.llm.site_templates import extract_text
from millrace.llm.tokens import CACHED_WORDS, tokenize_and_split
from millrace.llm.top_k import exact_top_k, quantise_embeddings
from millrace.llm.toxicity import ToxicityModel, fit_toxicity
from millrace.llm.url_rules import ALLOW, BLOCK, apply_url_rules
from millrace.session import estimate_size_bytes, create_local_dataframe

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
URL_RULES = [
    {"verdict": ALLOW, "host": "org", "path": "/"},
    {"verdict": BLOCK, "host": "example.org", "path": "/es/"},
    {"verdict": BLOCK, "host": "example.org", "path": "/en/1"},
    {"verdict": ALLOW, "host": "com", "path": "/fr/"},
    {"verdict": BLOCK, "host": "com", "path": "/de/"},
]
# Target token shares for high-quality text in each language, and for low-quality text in any language.
DOMAIN_TARGETS = {"en": 0.5, "fr": 0.17, "de": 0.17, "es": 0.11, "low_quality": 0.05}
TOXICITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 2048
# A single file in this size range usually has one row group, which overloads the one task that reads it.
REPARTITION_BYTES_RANGE = range(4 << 20, 128 << 20)


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, which may be a file or a directory."""
    df = spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
    needs_repartition = (
        estimate_size_bytes(df) in REPARTITION_BYTES_RANGE and len(df.inputFiles()) == 1
    )
    return (
        df.repartition(spark.sparkContext.defaultParallelism)
        if needs_repartition
        else df
    )


def held_out(num_folds: int) -> Column:
    """Flag one of `num_folds` hash-based folds as held out from training. A null `doc_id` yields false."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train the toxicity model on three quarters of the labels, holding out the rest for evaluation."""
    return fit_toxicity(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out(4))
    )


def plan_domain_mix(
    spark: SparkSession, docs: DataFrame, data_dir: str, max_rate: float
) -> DataFrame:
    """Add sampling rates that meet `DOMAIN_TARGETS` to `docs`. Only labelled documents supply domain labels."""
    labels = read_corpus(spark, data_dir, "labels").join(
        docs.select("doc_id", "lang").distinct(), "doc_id"
    )
    domain = F.when(F.col("quality") == 0, "low_quality").when(
        F.col("quality") == 1, F.col("lang")
    )
    return plan_mix(
        docs,
        fit_domain_classifier(docs, labels.withColumn("domain", domain)),
        DOMAIN_TARGETS,
        max_rate,
    )


def build_packing_manifest(
    docs: DataFrame, word_cache_size: int = CACHED_WORDS
) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum in place of its token ids."""
    chunks = tokenize_and_split(docs, SEQUENCE_TOKENS, cached_words=word_cache_size)
    return pack_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's domain posterior and the sampling rate, capped at 4, that meets the target shares."""
    mix_plan = plan_domain_mix(
        spark, read_corpus(spark, data_dir, "documents"), data_dir, max_rate=4
    )
    return mix_plan.select(
        "doc_id", "source", "lang", "n_tokens", "posterior", "rate", "copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and verdict. Pages that match no rule are allowed."""
    rules = create_local_dataframe(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return apply_url_rules(
        read_corpus(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it reaches the rejection threshold."""
    docs = read_corpus(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id",
        held_out(4),
        train_toxicity_model(spark, docs, data_dir).score("text").alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with its length in code points."""
    texts = extract_text(read_corpus(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that duplicate earlier text in the corpus, and report each document's removed spans."""
    deduplicated = remove_repeats(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )
    removed_chars = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return deduplicated.withColumn("removed_chars", removed_chars)


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find the exact top 5 other embeddings by inner product after quantisation."""
    quantised = quantise_embeddings(read_corpus(spark, data_dir, "embeddings"))
    return exact_top_k(quantised.filter(F.col("vec_id") % 50 == 0), quantised, k=5)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its connected component (Hamming distance <= 3)."""
    components = find_near_duplicates(read_corpus(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document chunk with its position in a training sequence of at most 2,048 tokens."""
    return build_packing_manifest(read_corpus(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th embedding, find its 20 approximate nearest neighbours by graph search, excluding itself."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return search_graph(
        build_graph(embeddings), embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's unigram and trigram log10 probabilities, training on six sevenths of the corpus."""
    docs = read_corpus(spark, data_dir, "documents").select(
        "doc_id", held_out(7), "text"
    )
    return score_texts(docs, train_model(docs.filter(~F.col("held_out"))))


JOBS = [
    url_verdicts,
    page_texts,
    toxicity_scores,
    simhash_components,
    texts_without_repeats,
    language_model_scores,
    top_inner_products,
    nearest_neighbours,
    domain_mix,
    packed_pieces,
]
