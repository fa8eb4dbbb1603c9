"""Replay a dataset's history through the streaming jobs and return their output."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from changewake.sources.dataset import Dataset
from changewake.sources.files import stream_folder
from changewake.sources.replay import replay_by_timestamp
from changewake.storage import create_run_folder
from changewake.streaming import activity, alerts, joins, orders, sessions


def stream_current_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Track order state from the topic, handling duplicates, out-of-order events and deletes."""
    run_dir = _replay_through_job(
        orders.start_current_orders, Dataset(spark, folder).records, "published_at"
    )
    return orders.read_current_orders(spark, run_dir)


def stream_live_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running totals of active orders by currency and status from the change feed."""
    run_dir = _replay_through_job(
        orders.start_live_totals, Dataset(spark, folder).feed, "captured_at"
    )
    return orders.read_live_totals(spark, run_dir)


def stream_stalled_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders that were neither completed nor cancelled within a day."""
    run_dir = _replay_through_job(
        orders.start_stalled_orders, Dataset(spark, folder).records, "published_at"
    )
    return orders.read_stalled_orders(spark, run_dir)


def stream_activity_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate hourly activity per operation, deduplicating redelivered records."""
    run_dir = _replay_through_job(
        activity.start_activity_windows, Dataset(spark, folder).records, "published_at"
    )
    return activity.read_activity_windows(spark, run_dir)


def stream_edit_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each order's staged changes."""
    run_dir = _replay_through_job(
        sessions.start_edit_sessions, Dataset(spark, folder).staged, "processed_at"
    )
    return sessions.read_edit_sessions(spark, run_dir)


def stream_high_value_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert each time an order becomes high value."""
    run_dir = _replay_through_job(
        alerts.start_high_value_alerts, Dataset(spark, folder).records, "published_at"
    )
    return alerts.read_high_value_alerts(spark, run_dir)


def stream_error_rate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the one-hour sliding windows whose rejection rate breaches the alert threshold."""
    records = Dataset(spark, folder).records
    run_dir = _replay_through_job(
        alerts.start_error_rate_alerts, records, "published_at"
    )
    return alerts.read_error_rate_alerts(spark, run_dir)


def stream_enrich_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each staged row with its order's business ID, user and currency."""
    data = Dataset(spark, folder)

    def start_query(staged: DataFrame, run_dir: str) -> StreamingQuery:
        return joins.start_enrichment(staged, data.documents, run_dir)

    enriched = joins.read_enriched(
        spark, _replay_through_job(start_query, data.staged, "processed_at")
    )
    return enriched.drop("is_high_value", "processed_at")


def stream_processing_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each record's topic-to-staging latency with a stream-stream join."""
    data = Dataset(spark, folder)
    run_dir = create_run_folder(spark, "live")
    streams = _replay_as_streams(data.records, "published_at"), _replay_as_streams(
        data.staged, "processed_at"
    )
    for records, staged in zip(*streams, strict=True):
        joins.start_processing_latency(records, staged, run_dir).awaitTermination()
    return joins.read_processing_latency(spark, run_dir)


def _replay_as_streams(rows: DataFrame, timestamp_col: str) -> Iterator[DataFrame]:
    for input_dir in replay_by_timestamp(rows, timestamp_col):
        yield stream_folder(rows.sparkSession, input_dir, rows.schema)


def _replay_through_job(
    start: Callable[[DataFrame, str], StreamingQuery],
    rows: DataFrame,
    timestamp_col: str,
) -> str:
    """Replay ``rows`` through a streaming job and return its state and output directory."""
    run_dir = create_run_folder(rows.sparkSession, "live")
    for stream in _replay_as_streams(rows, timestamp_col):
        start(stream, run_dir).awaitTermination()
    return run_dir
