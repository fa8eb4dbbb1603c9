"""CLI commands for the jobs. Each takes a SparkSession and its input and output locations."""

from collections.abc import Callable
from datetime import UTC, date, datetime
from pathlib import Path
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changewake.functions.amounts import HIGH_VALUE_THRESHOLD
from changewake.functions.times import EPOCH, to_epoch_day, timestamp_literal
from changewake.jobs import backfill, compaction, exports, maintenance, reporting
from changewake.jobs.resync import resync_from_export
from changewake.models.cancellation import CancellationModel, get_placed_orders
from changewake.operators.reports import get_changes_by_business_id
from changewake.schemas import LOADED
from changewake.sinks.table import DailyTable
from changewake.sinks.topic import DEFAULT_PARTITIONS
from changewake.sinks.warehouse import import_warehouse
from changewake.sources.dataset import read_documents
from changewake.sources.feed import read_feed, stream_feed
from changewake.sources.stage import read_stage, stream_stage
from changewake.sources.topic import read_topic, stream_topic
from changewake.sources.warehouse import query_warehouse, read_warehouse
from changewake.storage import materialize
from changewake.streaming import (
    activity,
    alerts,
    joins,
    late_data,
    orders,
    replication,
    sessions,
)
from changewake.streaming.catch_up import catch_up
from changewake.streaming.quarantine import start_stager_with_quarantine

FeedFormat = Literal["parquet", "json"]


class LiveJob(NamedTuple):
    """Functions that open a streaming job's source, start its query and read its output."""

    source: Callable[[SparkSession, str], DataFrame]
    start: Callable[..., StreamingQuery]
    read: Callable[[SparkSession, str], DataFrame]


LIVE_JOBS = {
    "current-orders": LiveJob(
        stream_topic, orders.start_current_orders, orders.read_current_orders
    ),
    "stalled-orders": LiveJob(
        stream_topic, orders.start_stalled_orders, orders.read_stalled_orders
    ),
    "activity-windows": LiveJob(
        stream_topic, activity.start_activity_windows, activity.read_activity_windows
    ),
    "high-value-alerts": LiveJob(
        stream_topic, alerts.start_high_value_alerts, alerts.read_high_value_alerts
    ),
    "error-rate-alerts": LiveJob(
        stream_topic, alerts.start_error_rate_alerts, alerts.read_error_rate_alerts
    ),
    "edit-sessions": LiveJob(
        stream_stage, sessions.start_edit_sessions, sessions.read_edit_sessions
    ),
    "live-totals": LiveJob(
        stream_feed, orders.start_live_totals, orders.read_live_totals
    ),
}


def _read_secret(path: Path | None) -> str | None:
    return path.read_text().removesuffix("\n") if path else None


def _read_properties(path: Path | None) -> dict[str, str]:
    lines = map(str.strip, path.read_text().splitlines()) if path else []
    pairs = (line.partition("=") for line in lines if line and not line.startswith("#"))
    return {name.strip(): value.strip() for name, _, value in pairs}


def _fields(payload: bool) -> tuple[replication.ReplicatedField, ...]:
    return replication.PAYLOAD_FIELDS if payload else ()


def publish(
    spark: SparkSession,
    feed: str,
    topic: str,
    checkpoint: str,
    *,
    every: str | None = None,
    feed_format: FeedFormat = "parquet",
    quarantine: str | None = None,
    secret_file: Path | None = None,
    partitions: int = DEFAULT_PARTITIONS,
    limit: int = replication.FILES_PER_BATCH,
) -> StreamingQuery:
    """Publish change feed events to a topic, pseudonymizing IDs if a secret is given."""
    read_opts = {"feed_format": feed_format, "quarantine": quarantine, "limit": limit}
    write_opts = {
        "every": every,
        "secret": _read_secret(secret_file),
        "partitions": partitions,
    }
    return replication.start_publisher(
        spark, feed, topic, checkpoint, **read_opts, **write_opts
    )


def stage_topic(
    spark: SparkSession,
    topic: str,
    stage: str,
    checkpoint: str,
    *,
    every: str | None = None,
    by_arrival: bool = False,
    payload: bool = False,
    threshold: float = HIGH_VALUE_THRESHOLD,
    limit: int | None = None,
) -> StreamingQuery:
    """Append valid topic records to the stage, optionally including payload fields."""
    options = {
        "every": every,
        "by_arrival": by_arrival,
        "limit": limit,
        "fields": _fields(payload),
    }
    return replication.start_stager(
        spark, topic, stage, checkpoint, threshold=threshold, **options
    )


def load(
    spark: SparkSession,
    stage: str,
    warehouse: str,
    checkpoint: str,
    *,
    every: str | None = None,
    by_arrival: bool = False,
    payload: bool = False,
    limit: int | None = None,
) -> StreamingQuery:
    """Upsert newly staged rows into the warehouse. Use the same flags as for staging."""
    options = {
        "every": every,
        "by_arrival": by_arrival,
        "limit": limit,
        "fields": _fields(payload),
    }
    return replication.start_loader(spark, stage, warehouse, checkpoint, **options)


def replicate(
    spark: SparkSession,
    feed: str,
    topic: str,
    stage: str,
    warehouse: str,
    checkpoints: str,
    *,
    every: str | None = None,
    feed_format: FeedFormat = "parquet",
    payload: bool = False,
    quarantine: str | None = None,
    max_files: int = replication.FILES_PER_BATCH,
    max_records: int = replication.RECORDS_PER_BATCH,
    secret_file: Path | None = None,
    kafka_properties: Path | None = None,
) -> None:
    """Run the publish, stage and load steps together. If one fails, the others are stopped."""
    pipeline = replication.ReplicationPipeline(
        *(spark, feed, topic, stage, warehouse, checkpoints),
        feed_format=feed_format,
        fields=_fields(payload),
        quarantine=quarantine,
        max_files=max_files,
        max_records=max_records,
        secret=_read_secret(secret_file),
        client=_read_properties(kafka_properties),
    )
    if every is None:
        pipeline.drain()
        return
    spark.streams.resetTerminated()
    with pipeline.running(every):
        spark.streams.awaitAnyTermination()


def sql(spark: SparkSession, warehouse: str, statement: str) -> DataFrame:
    """Run a SQL statement against the warehouse, exposed as orders_analytics."""
    return query_warehouse(spark, warehouse, statement)


def find_order(
    spark: SparkSession,
    warehouse: str,
    business_id: str,
    *,
    secret_file: Path | None = None,
) -> DataFrame:
    """List an order's changes by plaintext business ID. The warehouse must have payload fields."""
    return get_changes_by_business_id(
        read_warehouse(spark, warehouse), business_id, _read_secret(secret_file)
    )


def live(
    spark: SparkSession,
    job: Literal[*LIVE_JOBS],
    source: str,
    folder: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming job that maintains a live table.

    The source is the stage for edit-sessions, the feed for live-totals, and the topic otherwise.
    """
    return LIVE_JOBS[job].start(
        LIVE_JOBS[job].source(spark, source), folder, every=every
    )


def show_live(spark: SparkSession, job: Literal[*LIVE_JOBS], folder: str) -> DataFrame:
    """Read a live job's output table from a folder."""
    return LIVE_JOBS[job].read(spark, folder)


def measure_latency(
    spark: SparkSession,
    topic: str,
    stage: str,
    folder: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Measure per-record processing latency with a stream-stream join of the topic and stage."""
    topic_df = stream_topic(spark, topic)
    staged_df = stream_stage(spark, stage)
    return joins.start_processing_latency(topic_df, staged_df, folder, every=every)


def enrich(
    spark: SparkSession,
    stage: str,
    documents: str,
    folder: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Enrich staged rows with business ID, user and currency from a collection export."""
    staged_df = stream_stage(spark, stage)
    documents_df = read_documents(spark, documents)
    return joins.start_enrichment(staged_df, documents_df, folder, every=every)


def deduplicate(
    spark: SparkSession,
    stage: str,
    folder: str,
    *,
    every: str | None = None,
    delay: str = "10 minutes",
) -> DataFrame:
    """Deduplicate staged rows using a watermark and report late rows per batch."""
    staged_df = stream_stage(spark, stage)
    late_data.start_deduplication(
        staged_df, folder, every=every, delay=delay
    ).awaitTermination()
    return late_data.read_late_rows(spark, folder)


def import_extract(spark: SparkSession, extract: str, warehouse: str) -> None:
    """Import a Parquet extract of an existing warehouse. Timestamps may be stored as strings."""
    cast_columns = {
        field.name: F.col(field.name).cast(field.dataType) for field in LOADED
    }
    import_warehouse(spark.read.parquet(extract).withColumns(cast_columns), warehouse)


def quarantine(spark: SparkSession, topic: str, folder: str) -> DataFrame:
    """Quarantine rejected topic records and count them by reason."""
    return (
        reporting.quarantine_rejected(read_topic(spark, topic), folder)
        .groupBy("reason")
        .count()
    )


def check_stage(spark: SparkSession, stage: str, folder: str) -> DataFrame:
    """Write the staged rows that fail a data quality check and count the failures."""
    return reporting.check_stage(read_stage(spark, stage), folder)


def repair(spark: SparkSession, topic: str, stage: str, quarantine: str) -> DataFrame:
    """Stage the changes that can be recovered from rejected records."""
    return backfill.repair_and_replay(read_topic(spark, topic), stage, quarantine)


def resume(
    spark: SparkSession, topic: str, commit_log: str, group: str, stage: str
) -> None:
    """Stage a stopped consumer group's backlog in one batch and commit its new offsets."""
    backfill.resume_from_offsets(read_topic(spark, topic), commit_log, group, stage)


def widen(spark: SparkSession, topic: str, warehouse: str) -> None:
    """Add payload fields to the warehouse schema and backfill them from retained topic records."""
    backfill.evolve_schema_and_backfill(read_topic(spark, topic), warehouse)


def bootstrap_replica(
    spark: SparkSession, documents: str, replica: str, exported_at: datetime
) -> None:
    """Initialize a replica from a collection export."""
    backfill.bootstrap_replica(read_documents(spark, documents), replica, exported_at)


def merge_replica(
    spark: SparkSession,
    feed: str,
    replica: str,
    exported_at: datetime,
    *,
    feed_format: FeedFormat = "parquet",
) -> None:
    """Merge the changes made since the export into the replica."""
    backfill.merge_into_replica(
        read_feed(spark, feed, feed_format), replica, exported_at
    )


def summarize(spark: SparkSession, warehouse: str, summary: str) -> None:
    """Refresh the warehouse's daily summary table."""
    maintenance.refresh_summary(DailyTable.open(spark, warehouse), summary)


def archive_topic(spark: SparkSession, topic: str, folder: str) -> None:
    """Archive the latest topic record for each key."""
    compaction.archive_topic(read_topic(spark, topic), folder)


def compact_stage(
    spark: SparkSession, stage: str, compacted: str, *, target_mb: int = 256
) -> DataFrame:
    """Compact newly staged files into a separate folder and report its daily statistics."""
    compaction.compact_stage(spark, stage, compacted, target_mb * 2**20)
    return compaction.describe_stage(spark, compacted)


def compact_warehouse(
    spark: SparkSession,
    warehouse: str,
    first: date,
    last: date,
    *,
    target_mb: int = 128,
) -> DataFrame:
    """Compact the warehouse partitions in an event date range and report file counts."""
    table = DailyTable.open(spark, warehouse)
    days = table.days_between(to_epoch_day(first), to_epoch_day(last))
    return maintenance.compact_warehouse(table, days, target_mb * 2**20)


def resync(
    spark: SparkSession, warehouse: str, documents: str, exported_at: datetime
) -> DataFrame:
    """Load corrections from a source export and list the orders that still differ."""
    table = DailyTable.open(spark, warehouse)
    return resync_from_export(table, read_documents(spark, documents), exported_at)


def tier(
    spark: SparkSession,
    warehouse: str,
    hot: str,
    warm: str,
    cold: str,
    *,
    today: date | None = None,
    hot_days: int = 7,
    warm_days: int = 30,
) -> None:
    """Split the warehouse into hot, warm and cold storage by age."""
    tier_paths = {"hot": hot, "warm": warm, "cold": cold}
    today = today or datetime.now(UTC).date()
    warehouse_df = read_warehouse(spark, warehouse)
    maintenance.split_into_tiers(warehouse_df, tier_paths, today, hot_days, warm_days)


def purge(
    spark: SparkSession, warehouse: str, cutoff: datetime, audit: str
) -> DataFrame:
    """Purge the history of orders deleted before the cutoff."""
    return maintenance.purge_deleted_history(
        DailyTable.open(spark, warehouse), cutoff, audit
    )


def export(spark: SparkSession, warehouse: str, folder: str) -> None:
    """Export the warehouse to a new folder as compressed CSV, and verify the files."""
    exports.export_csv(read_warehouse(spark, warehouse), folder)
    exports.read_export(spark, folder)


def export_changes(
    spark: SparkSession, warehouse: str, folder: str, *, first_since: datetime = EPOCH
) -> DataFrame:
    """Export the net changes to the live orders since the last export."""
    return exports.export_net_changes(
        read_warehouse(spark, warehouse), folder, first_since
    )


def train_risk(
    spark: SparkSession, topic: str, model: str, known_until: datetime
) -> None:
    """Train and save a cancellation risk model on orders with outcomes known by a given time."""
    orders_df = materialize(get_placed_orders(read_topic(spark, topic)))
    CancellationModel.fit(orders_df, known_until).save(model)


def score_risk(
    spark: SparkSession, topic: str, model: str, since: datetime
) -> DataFrame:
    """Score the orders created since a given time with a saved model."""
    new_orders_df = get_placed_orders(read_topic(spark, topic)).filter(
        F.col("created_at") >= timestamp_literal(since)
    )
    return CancellationModel.load(spark, model).score(materialize(new_orders_df))


COMMANDS = {
    "replicate": replicate,
    "publish": publish,
    "stage": stage_topic,
    "stage-and-quarantine": start_stager_with_quarantine,
    "load": load,
    "report": reporting.run_reports,
    "sql": sql,
    "find-order": find_order,
    "live": live,
    "show-live": show_live,
    "measure-latency": measure_latency,
    "enrich": enrich,
    "deduplicate": deduplicate,
    "catch-up": catch_up,
    "import": import_extract,
    "quarantine": quarantine,
    "check-stage": check_stage,
    "repair": repair,
    "resume": resume,
    "widen": widen,
    "resync": resync,
    "bootstrap-replica": bootstrap_replica,
    "merge-replica": merge_replica,
    "summarize": summarize,
    "archive-topic": archive_topic,
    "compact-stage": compact_stage,
    "compact-warehouse": compact_warehouse,
    "tier": tier,
    "purge": purge,
    "export": export,
    "export-changes": export_changes,
    "train-risk": train_risk,
    "score-risk": score_risk,
}
