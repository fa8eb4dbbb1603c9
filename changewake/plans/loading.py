"""Warehouse loads from the staging layer, and end-to-end replication from the change feed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewake import schemas
from changewake.functions.times import DAY, timestamp_literal, period_number, utc_date
from changewake.operators.changes import deduplicate_staged_changes
from changewake.operators.ingest import PAYLOAD_COLUMNS
from changewake.plans.capture import EXAMPLE_SECRET
from changewake.sinks.warehouse import import_warehouse, upsert_changes
from changewake.sources.dataset import Dataset
from changewake.sources.replay import replay, replay_by_timestamp
from changewake.sources.stage import read_stage, stream_stage
from changewake.sources.warehouse import read_warehouse
from changewake.storage import create_run_folder
from changewake.streaming import late_data
from changewake.streaming.replication import (
    FILES_PER_BATCH,
    PAYLOAD_FIELDS,
    ReplicationPipeline,
    start_loader,
    start_stager,
)
from changewake.streaming.runner import start_parquet_append

_CHANGE_COLUMNS = ("change_id", "op", "order_id", "amount", "is_high_value", "evt_ts")


def incremental_parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the staging layer incrementally across several restarts and return all rows read."""
    run_dir = create_run_folder(spark, "stage-scan")
    for stage_path in replay_by_timestamp(
        Dataset(spark, folder).staged, "processed_at"
    ):
        staged = stream_stage(spark, stage_path)
        start_parquet_append(
            staged, f"{run_dir}/rows", f"{run_dir}/checkpoint"
        ).awaitTermination()
    return read_stage(spark, f"{run_dir}/rows")


def dedup_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the entire staging layer to one row per change."""
    return deduplicate_staged_changes(Dataset(spark, folder).staged)


def watermark_late_data(
    spark: SparkSession, folder: str, *, delay: str = "10 minutes"
) -> DataFrame:
    """Deduplicate changes with a watermark, using one micro-batch per day."""
    deduplicated = late_data.read_deduplicated(
        spark, _deduplicate_by_day(Dataset(spark, folder), delay)
    )
    return deduplicated.select(
        "change_id", "evt_time", utc_date("processed_at").alias("batch_day")
    )


def late_rows_per_batch(
    spark: SparkSession, folder: str, *, delay: str = "10 minutes"
) -> DataFrame:
    """Return each daily batch's watermark and its null-timestamp, late, kept and duplicate counts."""
    run_dir = _deduplicate_by_day(Dataset(spark, folder), delay)
    return late_data.read_late_rows(spark, run_dir).drop("batch_id")


def _deduplicate_by_day(data: Dataset, delay: str) -> str:
    run_dir = create_run_folder(data.spark, "deduplication")
    for stage_path in replay(data.staged, period_number("processed_at", DAY)):
        staged = stream_stage(data.spark, stage_path)
        late_data.start_deduplication(staged, run_dir, delay=delay).awaitTermination()
    return run_dir


def derive_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return each change's event time, sequence number and date from a date-partitioned copy."""
    warehouse = import_warehouse(
        Dataset(spark, folder).warehouse, create_run_folder(spark, "warehouse")
    )
    return warehouse.read().select(
        "change_id", "evt_ts", "evt_time", "evt_seq", "evt_date"
    )


def upsert_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all staged changes into a copy of the warehouse in a single batch."""
    data = Dataset(spark, folder)
    warehouse = import_warehouse(data.warehouse, create_run_folder(spark, "warehouse"))
    upsert_changes(warehouse, deduplicate_staged_changes(data.staged))
    return warehouse.read().select(*schemas.STAGED.names)


def warehouse_upsert_load(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert staged changes into a copy of the warehouse with the streaming loader."""
    data = Dataset(spark, folder)
    run_dir = create_run_folder(spark, "load")
    warehouse = import_warehouse(data.warehouse, f"{run_dir}/warehouse")
    for stage_path in replay_by_timestamp(data.staged, "processed_at"):
        start_loader(
            spark, stage_path, warehouse.path, f"{run_dir}/checkpoint"
        ).awaitTermination()
    return warehouse.read().select(*schemas.LOADED.names)


def end_to_end_replication(spark: SparkSession, folder: str) -> DataFrame:
    """Publish, stage and load the change feed into a new warehouse."""
    return _replicate(Dataset(spark, folder)).select(
        *_CHANGE_COLUMNS, "evt_time", "evt_seq"
    )


def replicate_with_payload(
    spark: SparkSession,
    folder: str,
    *,
    secret: str = EXAMPLE_SECRET,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Replicate the change feed with business ID, user, status and currency, masking the IDs."""
    options = {"fields": PAYLOAD_FIELDS, "secret": secret, "max_files": max_files}
    return _replicate(Dataset(spark, folder), **options).select(
        *_CHANGE_COLUMNS, *PAYLOAD_COLUMNS
    )


def _replicate(data: Dataset, **options) -> DataFrame:
    run_dir = create_run_folder(data.spark, "replication")
    paths = {
        name: f"{run_dir}/{name}"
        for name in ("topic", "stage", "warehouse", "checkpoints")
    }
    for feed in replay_by_timestamp(data.feed, "captured_at"):
        ReplicationPipeline(data.spark, feed, **paths, **options).drain()
    return read_warehouse(data.spark, paths["warehouse"])


def checkpoint_recovery(
    spark: SparkSession,
    folder: str,
    *,
    stop_at: datetime = datetime(2024, 2, 26, tzinfo=UTC),
) -> DataFrame:
    """Return each loaded change and its staged row count after recovering from checkpoints.

    The staging and loading jobs stop at ``stop_at``, restart to process the remaining records,
    then restart again with no new input.
    """
    run_dir = create_run_folder(spark, "recovery")
    stage_path = f"{run_dir}/stage"
    warehouse_path = f"{run_dir}/warehouse"
    after_stop = F.col("published_at") >= timestamp_literal(stop_at)
    for topic in replay(Dataset(spark, folder).records, after_stop, periods=range(3)):
        start_stager(
            spark, topic, stage_path, f"{run_dir}/staging", by_arrival=True
        ).awaitTermination()
        start_loader(
            spark, stage_path, warehouse_path, f"{run_dir}/loading", by_arrival=True
        ).awaitTermination()
    staged_counts = (
        read_stage(spark, stage_path)
        .groupBy("change_id")
        .agg(F.count("*").alias("staged_copies"))
    )
    return (
        read_warehouse(spark, warehouse_path)
        .select(*_CHANGE_COLUMNS)
        .join(staged_counts, "change_id", "left")
    )
