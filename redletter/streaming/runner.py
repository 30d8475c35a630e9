"""Runner for streaming queries that write micro-batches to lake tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from redletter.operators.skew import repartition_small_scan
from redletter.sources.lake import CHECKPOINTS, Lake
from redletter.sources.scratch import scratch_scope


def start_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    lake: Lake,
    checkpoint_name: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its label to ``write_batch``.

    The query resumes from ``checkpoint_name``. On restart, Spark replays the uncommitted batch with
    the same rows and label. Tables skip or overwrite a label they have already written, so writes
    are idempotent and each batch takes effect exactly once. Without a ``trigger_interval``, such as
    ``"1 minute"``, the query stops after processing all available data.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            write_batch(repartition_small_scan(batch_df), f"{query_id}-{batch_id}")

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option(
        "checkpointLocation", lake.path(CHECKPOINTS, checkpoint_name)
    ).start()
