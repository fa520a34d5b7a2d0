"""Catalog of built-in jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import (
    bronze,
    gold,
    history,
    learning,
    live_flows,
    merges,
    nightly,
    publishing,
    quality,
    silver,
    stream_analytics,
    stream_loads,
    topic_health,
    upkeep,
)

Job = Callable[[SparkSession, str], DataFrame]
JOB_MODULES = (
    publishing,
    topic_health,
    bronze,
    silver,
    merges,
    history,
    gold,
    nightly,
    quality,
    learning,
    stream_loads,
    stream_analytics,
    live_flows,
    upkeep,
)


def discover_jobs() -> dict[str, Job]:
    """Return all functions in the job modules that are decorated with `@job`, keyed by name."""
    members = [member for module in JOB_MODULES for member in vars(module).values()]
    return {
        member.__name__: member
        for member in members
        if getattr(member, "is_job", None) is True
    }
