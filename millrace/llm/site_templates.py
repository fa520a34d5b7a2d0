"""Extract the main text of web pages by removing the boilerplate repeated across each site."""

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.html_outline import Outline
from millrace.llm.url_rules import extract_host
from millrace.llm.words import apply_text_udf, sanitize_text
from millrace.session import broadcast_if_small, materialized


def learn_templates(
    pages: DataFrame,
    min_pages: int = 3,
    box_share: float = 0.05,
    prose_share: float = 0.8,
) -> DataFrame:
    """Return one row per `host` that has a `template`: the keys of the subtrees that recur across its pages.

    A box (non-prose subtree) must appear on at least `min_pages` pages and `box_share` of the host's pages. Real
    content can repeat too, so prose requires twice as many pages and `prose_share`. Pages are deduplicated by text,
    and those without a host are ignored. A template has at most 1 / `box_share` times as many subtrees as the host's
    average page.
    """
    outline = apply_text_udf(
        _extract_subtree_keys, "struct<content long, keys array<long>>", "html"
    )
    distinct_pages = (
        pages.select(extract_host("url").alias("host"), outline.alias("outline"))
        .filter(F.col("host") != "")
        .groupBy("host", "outline.content")
        .agg(F.max("outline.keys").alias("keys"))
    )
    # Append a null sentinel key to every page so that one aggregation counts both subtrees and pages.
    key_counts = materialized(
        distinct_pages.select(
            "host", F.explode(F.array_append("keys", F.lit(None))).alias("key")
        )
        .groupBy("host", "key")
        .count()
        .filter(F.col("count") >= min_pages)
    )
    page_counts = key_counts.filter(F.isnull("key")).select(
        "host", F.col("count").alias("pages")
    )
    prose_threshold = F.when(
        F.col("key") % 2 == 1,
        F.greatest(F.col("pages") * prose_share, F.lit(2 * min_pages)),
    )
    return (
        key_counts.filter(F.isnotnull("key"))
        .join(broadcast_if_small(page_counts), "host")
        .filter(F.col("count") >= prose_threshold.otherwise(F.col("pages") * box_share))
        .groupBy("host")
        .agg(F.collect_list("key").alias("template"))
    )


def extract_text(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Add `text`, the main content as a single line, to every row of `pages` (`url`, `html`), including duplicates.

    Removes the host's template and any elements marked up as boilerplate; the latter handles hosts with few pages
    and ads that change on every page. Character references are decoded and whitespace is collapsed. Null or malformed
    HTML yields whatever text it contains, possibly none. If `templates` is omitted, it is learned from `pages`.
    """
    host_templates = (
        materialized(learn_templates(pages)) if templates is None else templates
    )
    pages_with_host = pages.drop("text").select(
        extract_host("url").alias("host"), F.struct("*").alias("page")
    )
    joined = pages_with_host.join(
        broadcast_if_small(host_templates.select("host", "template")), "host", "left"
    )
    text = F.arrow_udf(_extract_main_texts, "string")(
        sanitize_text("page.html"), F.coalesce("template", F.array())
    )
    return joined.select("page.*", text.alias("text"))


def _extract_subtree_keys(pages: pa.Array) -> pa.Array:
    def hash_page(html: str) -> tuple[int, list[int]]:
        outline = Outline(html)
        return xxhash.xxh3_64_intdigest(outline.text().encode()) >> 1, sorted(
            set(map(outline.key, outline.subtrees()))
        )

    result_type = pa.struct({"content": pa.int64(), "keys": pa.list_(pa.int64())})
    return pa.array(map(hash_page, pages.to_pylist()), result_type)


def _extract_main_texts(pages: pa.Array, templates: pa.Array) -> pa.Array:
    key_sets = (set(template.values.to_numpy().tolist()) for template in templates)
    return pa.array(
        [
            Outline(html.as_py()).text(template)
            for html, template in zip(pages, key_sets)
        ],
        pa.string(),
    )
