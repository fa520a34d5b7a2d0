"""Reliable Spark pipelines that load event data from topics into Bronze, Silver and Gold tables."""

from millrace.operators.layout import cluster, compact
from millrace.operators.medallion import (
    append_bronze,
    bronze_table,
    overwrite_gold,
    upsert_silver,
)
from millrace.operators.merge import MergeSpec, merge_into
from millrace.session import build_session, configure
from millrace.sources.commits import Stamp
from millrace.sources.versioned import VersionedTable

__all__ = [
    "MergeSpec",
    "Stamp",
    "VersionedTable",
    "append_bronze",
    "bronze_table",
    "build_session",
    "cluster",
    "compact",
    "configure",
    "merge_into",
    "overwrite_gold",
    "upsert_silver",
]
