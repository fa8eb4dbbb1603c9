"""Process a backlog in size-limited batches and log per-batch progress metrics."""

import json
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from changewake import schemas, storage
from changewake.operators.latency import PROCESSING_TARGET_MS
from changewake.session import temporary_settings
from changewake.sources.topic import KafkaTopic, read_topic
from changewake.streaming.replication import start_stager
from changewake.streaming.runner import iter_batch_progress

# Ten seconds of records at the throughput that replication is sized for.
DEFAULT_RECORD_LIMIT = 10_000

BATCH_LOG_SCHEMA = (
    "batch_id long, input_records long, duration_ms long, records_per_sec double, "
    "remaining_records long, meets_target boolean"
)

# Each batch lists Spark's file source and sink metadata logs. By default these retain superseded
# entries for ten minutes, long enough for a catch-up to add thousands.
_FILE_LOG_CLEANUP_SETTINGS = {
    "spark.sql.streaming.fileSource.log.cleanupDelay": "1min",
    "spark.sql.streaming.fileSink.log.cleanupDelay": "1min",
}

# Each batch commits four small files by renaming them. On a local file system, Spark's default
# checkpoint file manager spawns several processes per rename without improving atomicity. On other
# file systems the default is safer.
_CHECKPOINT_MANAGER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}


def catch_up(
    spark: SparkSession, topic: str, stage: str, checkpoint: str, log: str, limit: int
) -> DataFrame:
    """Stage the backlog in batches capped by ``limit`` (see ``stream_topic``) and return the log.

    ``remaining_records`` is the lag after each batch: the topic's initial record count minus all
    records that ``log`` shows as read. The log must therefore stay paired with its checkpoint.
    Entries that an interrupted run failed to write are first recovered from that checkpoint.
    """
    storage.make_folder(spark, log)
    already_read = (
        read_batch_log(spark, log).groupBy().sum("input_records").first()[0] or 0
    )
    remaining = read_topic(spark, topic).count() - already_read

    def iter_batch_metrics() -> Iterator[tuple[int, int, int]]:
        yield from _unlogged_batches(spark, topic, checkpoint, log)
        for progress in iter_batch_progress(
            start_stager(spark, topic, stage, checkpoint, limit=limit)
        ):
            yield progress.batchId, progress.numInputRows, progress.batchDuration

    with temporary_settings(spark, _commit_settings(spark, stage, checkpoint)):
        for batch_id, record_count, duration_ms in iter_batch_metrics():
            remaining = max(remaining - record_count, 0)
            entry = {
                "batch_id": batch_id,
                "input_records": record_count,
                "duration_ms": duration_ms,
                "records_per_sec": 1000 * record_count / max(duration_ms, 1),
                "remaining_records": remaining,
                "meets_target": duration_ms < PROCESSING_TARGET_MS,
            }
            storage.write_json(spark, _entry_path(log, batch_id), entry)
    return read_batch_log(spark, log)


def _commit_settings(spark: SparkSession, *folders: str) -> dict[str, str]:
    """Return settings that reduce batch commit overhead, excluding any the caller already set."""
    all_local = all(storage.is_local(spark, folder) for folder in folders)
    settings = _FILE_LOG_CLEANUP_SETTINGS | (
        _CHECKPOINT_MANAGER_SETTINGS if all_local else {}
    )
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


def _entry_path(log: str, number: int) -> str:
    return f"{log}/batch-{number:010d}.json"


def _unlogged_batches(
    spark: SparkSession, topic: str, checkpoint: str, log: str
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(batch_id, record_count, duration_ms)`` for each committed batch not in the log."""
    commit_files = storage.list_names(spark, f"{checkpoint}/commits")
    count_records = (
        _count_batch_offsets if KafkaTopic.parse(topic) else _count_batch_file_records
    )
    for batch_id in sorted(int(name) for name in commit_files if name.isdigit()):
        if not storage.exists(spark, _entry_path(log, batch_id)):
            start_ms = storage.modified_ms(spark, f"{checkpoint}/offsets/{batch_id}")
            end_ms = storage.modified_ms(spark, f"{checkpoint}/commits/{batch_id}")
            yield batch_id, count_records(
                spark, checkpoint, batch_id
            ), end_ms - start_ms


def _count_batch_file_records(spark: SparkSession, checkpoint: str, number: int) -> int:
    source_log = spark.read.schema("path string, batchId long").json(
        f"{checkpoint}/sources/0"
    )
    files = {
        unquote(row.path)
        for row in source_log.filter(source_log.batchId == number).collect()
    }
    return spark.read.schema(schemas.TOPIC_RECORD).parquet(*files).count()


def _count_batch_offsets(spark: SparkSession, checkpoint: str, number: int) -> int:
    def sum_offsets(offset_file: str) -> int:
        topic_offsets = json.loads(
            storage.read_bytes(spark, f"{checkpoint}/{offset_file}").splitlines()[-1]
        )
        return sum(sum(offsets.values()) for offsets in topic_offsets.values())

    return sum_offsets(f"offsets/{number}") - sum_offsets(
        f"offsets/{number - 1}" if number else "sources/0/0"
    )


def read_batch_log(spark: SparkSession, log: str) -> DataFrame:
    """Return one row per batch across all catch-up runs that wrote to ``log``."""
    return spark.read.schema(BATCH_LOG_SCHEMA).json(log).orderBy("batch_id")
