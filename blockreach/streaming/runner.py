"""Run streaming queries with ``foreachBatch`` handlers that write to keyed tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from blockreach.session import discarding_intermediates, materialize


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    location: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its batch id, at a trigger interval such as ``"1 minute"``.

    Without an interval, the query processes all available data and stops. After a failure Spark retries the last
    batch with the same id, and a keyed table then overwrites the output of the first attempt.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch: handlers reuse it, but its stateful operators must run exactly once and to completion.
        with discarding_intermediates(batch_df.sparkSession):
            handler(materialize(batch_df), batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=f"{location}/checkpoint")
