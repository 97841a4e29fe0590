"""Helpers for starting streaming queries with a processing-time or available-now trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rankcast.sources.storage import cached


def start(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint under ``folder``.

    Args:
        interval: Trigger interval, such as '1 minute'. If None, the query processes all available
            data and then stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Like :func:`start`, but pass each micro-batch's new or updated rows to ``write_batch``."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch exactly once. Spark only commits state when the batch is computed, so this
        # is needed even if ``write_batch`` skips a batch it has already written.
        with cached(batch):
            write_batch(batch, batch_id)

    return start(
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        folder,
        interval,
    )
