"""Helpers for starting and monitoring streaming queries.

Every ``start_*`` function in this package takes a trigger interval, ``every``. None processes the
available data and stops; an interval such as ``"2 seconds"`` keeps the query running. Spark's state
store partition count is fixed by ``spark.sql.shuffle.partitions`` when a query first starts.
"""

import logging
import time
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from changewake import storage

log = logging.getLogger(__name__)


def _writer(stream: DataFrame, checkpoint: str, every: str | None) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_parquet_append(
    stream: DataFrame, folder: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append the stream to a Parquet folder with exactly-once semantics.

    A new checkpoint requires an unused output folder. Otherwise, Spark would treat the first
    batches as retries and silently skip them, or hide the existing files from readers.
    """
    spark = stream.sparkSession
    if not storage.list_names(spark, f"{checkpoint}/offsets") and storage.has_data(
        spark, folder
    ):
        raise FileExistsError(
            f"{folder} was not written under the checkpoint {checkpoint}"
        )
    return _writer(stream, checkpoint, every).format("parquet").start(folder)


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``batch_handler`` with each micro-batch and its name.

    Batch names are stable across retries and unique across checkpoints, so a job started from a
    new checkpoint is not mistaken for a retry.
    """
    spark = stream.sparkSession
    writer_id_path = f"{checkpoint}/_writer.json"
    writer_id = storage.read_json(spark, writer_id_path)
    if writer_id is None:
        writer_id = uuid.uuid4().hex
        storage.write_json(spark, writer_id_path, writer_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        batch_handler(batch_df, f"batch-{writer_id}-{batch_id:010d}")
        log.info(
            "batch %d of %s took %.2f s",
            batch_id,
            checkpoint,
            time.monotonic() - start_time,
        )

    return (
        _writer(stream, checkpoint, every)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )


def parse_batch_number(batch_name: str) -> int:
    """Extract the zero-based batch ID from a name generated by ``start_foreach_batch``."""
    return int(batch_name.rpartition("-")[2])


def iter_batch_progress(query: StreamingQuery) -> Iterator[StreamingQueryProgress]:
    """Yield progress for each non-empty batch as it completes, until the query terminates."""
    last_batch_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(timeout=1)
        for progress in query.recentProgress:
            if progress.batchId > last_batch_id and progress.numInputRows:
                last_batch_id = progress.batchId
                yield progress
