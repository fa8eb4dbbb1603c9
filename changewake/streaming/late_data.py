"""Deduplication with bounded state. It drops late rows, so replication itself does not use it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changewake import schemas, storage
from changewake.functions.times import EPOCH, timestamp_literal, utc_date
from changewake.operators.changes import filter_with_event_time, with_event_time
from changewake.session import temporary_settings
from changewake.sinks.folders import append_once, read_batches
from changewake.streaming.runner import parse_batch_number, start_foreach_batch

DEDUPLICATED = schemas.struct(schemas.STAGED, evt_time=schemas.TIMESTAMP)
_LOG_ENTRY_SCHEMA = (
    "batch_id long, batch_day date, watermark_ms long, "
    "input_rows long, untimed_rows long, late_rows long, kept_rows long"
)

# To support stateful operators that buffer rows, Spark filters late rows using the previous batch's
# watermark. This job buffers nothing, so it can use the current watermark and does not need no-data
# micro-batches to advance it.
_WATERMARK_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def drop_copies(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row per ``key``, which must include the stream's watermark column.

    Spark shuffles all duplicates of a row to one task. To avoid skew from hot keys, a salted first
    pass deduplicates within each input partition, at the cost of doubling the state.
    """
    partition_deduped = stream.withColumn(
        "salt", F.spark_partition_id()
    ).dropDuplicates([*key, "salt"])
    return partition_deduped.drop("salt").dropDuplicates(list(key))


def start_deduplication(
    staged: DataFrame,
    folder: str,
    *,
    every: str | None = None,
    delay: str = "10 minutes",
) -> StreamingQuery:
    """Emit the first occurrence of each change, dropping late rows and rows with no event time.

    A row is late if it is ``delay`` or more behind the latest event time of all earlier batches.
    IDs are evicted from state once that watermark passes them, as further duplicates would be late
    anyway. Each batch logs its row counts before it commits, so an interruption loses no metrics.
    """
    spark = staged.sparkSession
    changes = (
        filter_with_event_time(staged)
        .select(*DEDUPLICATED.names)
        .withWatermark("evt_time", delay)
    )
    deduplicated = drop_copies(changes, ["change_id", "evt_time"]).withColumn(
        "kept", F.lit(True)
    )
    input_rows = with_event_time(staged).selectExpr(
        "evt_time", "processed_at", "false AS kept"
    )

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        with storage.cached(batch):
            _log_batch_metrics(
                batch, f"{folder}/late_rows", parse_batch_number(batch_name), delay
            )
            append_once(
                batch.filter("kept").drop("kept"), f"{folder}/changes", batch_name
            )

    storage.make_folder(spark, f"{folder}/changes")
    storage.make_folder(spark, f"{folder}/late_rows")
    combined = deduplicated.unionByName(input_rows, allowMissingColumns=True)
    with temporary_settings(spark, _WATERMARK_SETTINGS):
        return start_foreach_batch(
            combined, process_batch, f"{folder}/checkpoint", every
        )


def _log_batch_metrics(
    batch: DataFrame, log_dir: str, batch_id: int, delay: str
) -> None:
    """Log a batch's row counts and its watermark, which is derived from the previous log entry."""
    spark = batch.sparkSession
    event_time = F.col("evt_time")
    is_input_row = ~F.col("kept")
    previous = storage.read_json(
        spark, f"{log_dir}/batch-{batch_id - 1:010d}.json", {"newest_ms": 0}
    )
    delay_ms = F.unix_millis(timestamp_literal(EPOCH) + F.lit(delay).cast("interval"))
    watermark_ms = F.greatest(previous["newest_ms"] - delay_ms, F.lit(0))
    metrics = batch.agg(
        F.lit(batch_id).alias("batch_id"),
        utc_date(F.min("processed_at")).cast("string").alias("batch_day"),
        watermark_ms.alias("watermark_ms"),
        F.count_if(is_input_row).alias("input_rows"),
        F.count_if(event_time.isNull()).alias("untimed_rows"),
        F.count_if(event_time <= F.timestamp_millis(watermark_ms)).alias("late_rows"),
        F.count_if("kept").alias("kept_rows"),
        F.greatest(
            F.unix_millis(F.max(event_time)), F.lit(previous["newest_ms"])
        ).alias("newest_ms"),
    )
    storage.write_json(
        spark, f"{log_dir}/batch-{batch_id:010d}.json", metrics.first().asDict()
    )


def read_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Read all deduplicated rows written so far."""
    return read_batches(spark, f"{folder}/changes", DEDUPLICATED)


def read_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read each batch's watermark and counts of null-event-time, late, kept and duplicate rows."""
    entries = spark.read.schema(_LOG_ENTRY_SCHEMA).json(f"{folder}/late_rows")
    return (
        entries.withColumn("watermark_ms", F.timestamp_millis("watermark_ms"))
        .withColumnRenamed("watermark_ms", "watermark")
        .withColumn(
            "repeated_rows", F.expr("input_rows - untimed_rows - late_rows - kept_rows")
        )
    )
