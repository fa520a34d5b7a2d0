"""Long-running multi-table streaming pipelines, run by replaying stored input into their landing directories."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from millrace.domain.reviews import DEPLOYED_MODEL, MODEL_INPUTS
from millrace.plans.schedule import job, create_replay, create_table
from millrace.sources.inputs import read_input
from millrace.streaming.exposure import ExposurePipeline
from millrace.streaming.surveillance import SurveillancePipeline


@job
def stream_medallion_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each desk's risk exposure as topic records stream through Bronze, Silver and Gold.

    Gold consumes the trade and position change feeds, so amendments, cancellations and revaluations retract earlier
    values without a full recompute. Returns one row per desk and currency; trades without a valuation have a null
    currency. `refresh_exposure` runs the same pipeline on persistent directories.
    """
    replay = create_replay(spark, "exposure")
    pipeline = ExposurePipeline(spark, replay.folder)
    replay.run(
        pipeline.sink(
            replay.inbox(read_input(spark, data_dir, "topic_records"), "appended_at")
        )
    )
    return pipeline.exposure()


@job
def stream_trade_surveillance(
    spark: SparkSession,
    data_dir: str,
    quiet_for: timedelta = timedelta(milliseconds=200),
) -> DataFrame:
    """Join bookings to quotes, score them with a saved model, and emit each desk's hourly windows as they close.

    Returns one row per desk and clock hour, with counts of total, quoted and outside-spread bookings and the
    maximum score. The final windows close once the sources have been idle for `quiet_for`.
    """
    replay = create_replay(spark, "surveillance")
    model_table = create_table(spark, "review-model")
    DEPLOYED_MODEL.save(model_table)
    events = read_input(spark, data_dir, "trade_events").select(
        *MODEL_INPUTS, "instrument", "price", "received_at"
    )
    sources = [
        replay.inbox(df, keeps_state=True)
        for df in (events, read_input(spark, data_dir, "market_quotes"))
    ]
    pipeline = SurveillancePipeline(
        spark, *sources, model_table.path, replay.folder, replay.checkpoint
    )
    replay.run(pipeline.sink())
    pipeline.run(quiet_for, until_quiet=True)
    return pipeline.desk_hours.read()
