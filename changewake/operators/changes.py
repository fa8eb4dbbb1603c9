"""Deduplicate change events from layers with at-least-once delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewake.functions.evaluation import evaluate_once
from changewake.functions.times import event_seq, event_time, utc_date
from changewake.operators.capture import identify_changes
from changewake.operators.ingest import parse_valid_events
from changewake.scaling.keys import max_row_per_key
from changewake.schemas import ARRIVAL_ORDER, STAGING_ORDER


def with_event_time(events: DataFrame) -> DataFrame:
    """Derive ``evt_time``, ``evt_seq`` and ``evt_date`` from ``evt_ts``, unless all are present."""
    if {"evt_time", "evt_seq", "evt_date"} <= set(events.columns):
        return events
    return _with_time_columns(events, event_time(F.col("evt_ts")))


def filter_with_event_time(events: DataFrame) -> DataFrame:
    """Return rows with a non-null event time, deriving the time columns if needed."""
    if "evt_time" not in events.columns:
        events = _with_time_columns(events, evaluate_once(event_time(F.col("evt_ts"))))
    return events.filter(F.col("evt_time").isNotNull())


def _with_time_columns(events: DataFrame, evt_time: Column) -> DataFrame:
    return events.withColumn("evt_time", evt_time).withColumns(
        {"evt_seq": event_seq(F.col("evt_ts")), "evt_date": utc_date("evt_time")}
    )


def deduplicate_feed_changes(feed: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``change_id`` and ``columns`` from the latest capture of each document change.

    Unused columns are pruned before the shuffle.
    """
    changes = with_event_time(
        identify_changes(feed.filter(F.col("document_key").isNotNull()))
    )
    captures = changes.select("change_id", "captured_at", *columns)
    return max_row_per_key(captures, ["change_id"], ["captured_at"]).drop("captured_at")


def deduplicate_topic_changes(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``change_id`` and ``columns`` from the latest valid record of each change."""
    deliveries = with_event_time(parse_valid_events(records)).select(
        "change_id", *ARRIVAL_ORDER, *columns
    )
    return max_row_per_key(deliveries, ["change_id"], ARRIVAL_ORDER).drop(
        *ARRIVAL_ORDER
    )


def deduplicate_staged_changes(staged: DataFrame) -> DataFrame:
    """Return the latest staged row for each change, regardless of how late duplicates arrive."""
    return max_row_per_key(staged, ["change_id"], STAGING_ORDER)
