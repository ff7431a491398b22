"""Helper for starting streaming queries that update tables through ``foreachBatch``.

Spark may replay a micro-batch after a restart, so every batch handler in this package is idempotent.
No query uses a watermark, because corrections must be applied no matter how late they arrive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], object],
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch and checkpoints to ``checkpoint_dir``.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one, it
    processes all available data and terminates.
    """
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(lambda batch_df, _: process_batch(batch_df)).start()
