"""Apply URL allow and block rules with a sort-merge range join.

With its labels reversed, a host and all its subdomains share a prefix (`org.example.`), so a rule covers one interval
of keys. URLs are range-partitioned by key, each rule is replicated to the partitions its interval overlaps, and a
sorted scan of each partition tracks the open intervals on a stack. Neither side is broadcast, and a skewed host is
spread across many partitions.
"""

import string
from bisect import bisect_right
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.llm.shards import Batches, Results, map_batches, compute_shard_count
from millrace.llm.words import sanitize_text

ALLOW, BLOCK = "allow", "block"
HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
SAMPLES_PER_RANGE = 100


def extract_host(url: Column | str) -> Column:
    """Extract the text from after the first `://` up to `/`, `?` or `#`, lowercasing A-Z; empty without `://`."""
    return _ascii_lower(F.regexp_extract(sanitize_text(url), HOST_PATH_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the text from after the host up to `?` or `#`; empty without `://`."""
    return F.regexp_extract(sanitize_text(url), HOST_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rows_per_range: int = 200_000,
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to every row of `pages` (`page_id`, `url`), including duplicates.

    A row of `rules` (`host`, `path`, `verdict`) matches its host and all subdomains if its path is a prefix of the
    URL's. `rule` is the longest matching host plus path; ties go to the longer host, then to the block rule. If
    nothing matches, as for a null URL, `rule` is null and the verdict is `default`. A null rule path is treated as
    empty, and rules without a host or with an unknown verdict are ignored. All columns of `pages` are shuffled, so
    drop unneeded ones first.
    """
    parsed = pages.drop("rule", "verdict").withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    # Hosts never contain `#`, so salting keeps a key inside the same intervals.
    salted_key = F.concat(
        _reverse_host("host"), F.lit("#"), F.hex(F.xxhash64("page_id", "url"))
    )
    urls = parsed.select(salted_key.alias("key"), F.struct("*").alias("page"))
    boundaries = _sample_range_boundaries(urls.select("key"), rows_per_range)

    def assign_range_ids(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries, key) for key in keys.to_pylist()], pa.int32()
        )

    range_id_udf = F.arrow_udf(assign_range_ids, "int")
    intervals = (
        rules.select(
            _ascii_lower("host").alias("host"),
            sanitize_text("path").alias("path"),
            "verdict",
        )
        .filter(F.col("host").rlike("^[^/?#]+$") & F.col("verdict").isin(ALLOW, BLOCK))
        .select(_reverse_host("host").alias("key"), F.struct("*").alias("rule"))
    )
    # Rule keys end in `.`, and `/` sorts immediately after it, which gives the interval's upper bound.
    overlapping_ranges = F.sequence(
        range_id_udf("key"), range_id_udf(F.regexp_replace("key", r"\.\z", "/"))
    )
    merged = (
        urls.withColumn("range", range_id_udf("key"))
        .unionByName(
            intervals.withColumn("range", F.explode(overlapping_ranges)),
            allowMissingColumns=True,
        )
        .repartitionById(len(boundaries) + 1, "range")
        .sortWithinPartitions("key")
    )
    schema = (
        StructType([merged.schema["page"]])
        .add("rule", "string")
        .add("verdict", "string")
    )
    verdict = F.coalesce("verdict", F.lit(default))
    return map_batches(merged, _match_rules, schema).select(
        "page.*", "rule", verdict.alias("verdict")
    )


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reverse_host(host: str) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sample_range_boundaries(keys: DataFrame, rows_per_range: int) -> list[str]:
    """Estimate the boundaries of evenly sized key ranges, using a fixed sample size per range."""
    row_count = keys.count()
    num_ranges = compute_shard_count(keys.sparkSession, row_count, rows_per_range)
    if num_ranges == 1:
        return []
    sample = sorted(
        key
        for (key,) in keys.sample(
            min(1.0, num_ranges * SAMPLES_PER_RANGE / row_count), seed=0
        ).collect()
    )
    return [sample[len(sample) * i // num_ranges] for i in range(1, num_ranges)]


@dataclass
class _HostRules:
    """Rules for one host: the verdict for each path prefix, and the distinct prefix lengths."""

    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    lengths: set[int] = field(default_factory=set)

    def add(self, path: str, verdict: str) -> None:
        if self.verdicts.get(path) != BLOCK:
            self.verdicts[path] = verdict
        self.lengths.add(len(path))

    def fits(self, path: str) -> list[tuple[int, int, str, str]]:
        """Return (rule length, host length, rule text, verdict) for each rule that matches `path`."""
        prefixes = {path[:length] for length in self.lengths} & self.verdicts.keys()
        return [
            (
                len(self.host + prefix),
                len(self.host),
                self.host + prefix,
                self.verdicts[prefix],
            )
            for prefix in prefixes
        ]


def _match_rules(batches: Batches) -> Results:
    stack: list[_HostRules] = []
    for batch in batches:
        best_matches = []
        paths = batch["page"].field("path").to_pylist()
        for key, rule, path in zip(
            batch["key"].to_pylist(), batch["rule"].to_pylist(), paths
        ):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if rule is None:
                best_matches.append(
                    max(
                        (match for interval in stack for match in interval.fits(path)),
                        default=(None,) * 4,
                    )
                )
                continue
            if not stack or stack[-1].key != key:
                stack.append(_HostRules(key, rule["host"]))
            stack[-1].add(rule["path"], rule["verdict"])
        yield batch["page"].drop_null(), [match[2] for match in best_matches], [
            match[3] for match in best_matches
        ]
