"""Score trade events as they arrive."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.domain.reviews import ALERT_THRESHOLD
from millrace.operators.incremental import read_pending_changes
from millrace.operators.medallion import auto_compacted
from millrace.sources.commits import Stamp
from millrace.sources.versioned import VersionedTable
from millrace.streaming.runner import Sink, batch_sink
from millrace.streaming.tables import append_deduplicated


class Scorer(Protocol):
    """A model that adds a `score` column row by row, such as a `LogisticModel` or a `PipelineScorer`."""

    def transform(self, df: DataFrame) -> DataFrame: ...


@dataclass(frozen=True)
class PipelineScorer:
    """Scores rows with a fitted Spark ML pipeline whose last stage is a binary classifier."""

    pipeline: PipelineModel

    def transform(self, df: DataFrame) -> DataFrame:
        return self.pipeline.transform(df).withColumn(
            "score", vector_to_array(F.col("probability"))[1]
        )


def scoring_sink(
    events: DataFrame,
    model: Scorer,
    scores: VersionedTable,
    alerts: VersionedTable | None = None,
) -> Sink:
    """Write each event's score exactly once to `scores`, and also to `alerts` if it is at least `ALERT_THRESHOLD`.

    The output includes `received_date`, the recommended partition column for `scores`.
    """
    scored = model.transform(events).select(
        "event_id",
        "trade_id",
        "score",
        (F.col("score") >= ALERT_THRESHOLD).alias("alert"),
        F.to_date("received_at").alias("received_date"),
    )

    def process_batch(batch_df: DataFrame, stamp: Stamp) -> None:
        append_deduplicated(scores, batch_df, ["event_id"], stamp)
        if alerts is not None:
            new_scores, alerts_stamp = read_pending_changes(scores, alerts)
            auto_compacted(
                alerts,
                alerts.append(
                    new_scores.filter("alert").select(*batch_df.columns), alerts_stamp
                ),
            )

    return batch_sink(scored, process_batch)
