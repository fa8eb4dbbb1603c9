"""Hourly activity aggregates that stay exact regardless of how late a change arrives.

Counting distinct changes without a watermark would require unbounded streaming state, so
previously seen changes are tracked in a narrow log table on disk instead.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changewake import storage
from changewake.functions.amounts import finite_or_null
from changewake.functions.times import HOUR, floor_time
from changewake.operators.changes import filter_with_event_time
from changewake.operators.ingest import parse_valid_events
from changewake.schemas import BOOLEAN, DATE, DOUBLE, LONG, STRING, TIMESTAMP, struct
from changewake.sinks.table import DailyTable
from changewake.streaming.runner import start_foreach_batch

_WINDOW_KEY_SCHEMA = struct(window_start=TIMESTAMP, op=STRING, evt_date=DATE)
_COUNTS_SCHEMA = struct(records=LONG, changes=LONG, high_value_changes=LONG)
_WINDOW_STATE_SCHEMA = struct(
    _WINDOW_KEY_SCHEMA, _COUNTS_SCHEMA, max_amount=DOUBLE, batch=STRING
)
_SEEN_CHANGE_KEY = ["change_id", *_WINDOW_KEY_SCHEMA.names]
_SEEN_CHANGE_SCHEMA = struct(
    _WINDOW_KEY_SCHEMA, change_id=STRING, high=BOOLEAN, batch=STRING
)


def start_activity_windows(
    records: DataFrame, folder: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain the record count, distinct change count and max amount per event hour and operation.

    Each batch looks up only its own changes in the log and updates the windows incrementally.
    """
    spark = records.sparkSession
    events = filter_with_event_time(parse_valid_events(records)).withColumn(
        "window_start", floor_time("evt_time", HOUR)
    )
    events = events.select(*_SEEN_CHANGE_KEY, "amount", "is_high_value")
    seen_log = DailyTable.ensure(
        spark, f"{folder}/sightings", _SEEN_CHANGE_SCHEMA, _SEEN_CHANGE_KEY, "evt_date"
    )
    windows = DailyTable.ensure(
        spark,
        f"{folder}/windows",
        _WINDOW_STATE_SCHEMA,
        _WINDOW_KEY_SCHEMA.names,
        "evt_date",
    )

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        batch_changes = batch.groupBy(*_SEEN_CHANGE_KEY).agg(
            F.lit(batch_name).alias("batch"),
            F.count("*").alias("records"),
            F.max("is_high_value").alias("high"),
            F.max(finite_or_null("amount")).alias("max_amount"),
        )
        with storage.cached(batch_changes):
            seen_changes = seen_log.matching(batch_changes).filter(
                F.col("batch") != batch_name
            )
            windows.merge(
                _compute_window_increments(batch_changes, seen_changes),
                partial(_apply_increments_idempotently, batch_name),
            )
            seen_log.append(batch_changes)

    return start_foreach_batch(events, process_batch, f"{folder}/checkpoint", every)


def _compute_window_increments(
    batch_changes: DataFrame, seen_changes: DataFrame
) -> DataFrame:
    """Compute a batch's increments per window without double-counting previously seen changes."""
    previous_flags = seen_changes.groupBy(*_SEEN_CHANGE_KEY).agg(
        F.max("high").alias("was_high")
    )
    became_high_value = F.col("high") & ~F.col("was_high").eqNullSafe(True)
    return (
        batch_changes.join(previous_flags, _SEEN_CHANGE_KEY, "left")
        .groupBy(*_WINDOW_KEY_SCHEMA.names)
        .agg(
            F.sum("records").alias("records"),
            F.count_if(F.col("was_high").isNull()).alias("changes"),
            F.count_if(became_high_value).alias("high_value_changes"),
            F.max("max_amount").alias("max_amount"),
        )
    )


def _apply_increments_idempotently(
    batch: str, windows: DataFrame, increments: DataFrame
) -> DataFrame:
    """Add the increments to the windows, skipping windows last updated by this same batch."""
    already_updated = windows.filter(F.col("batch") == batch)
    return (
        increments.join(already_updated, _WINDOW_KEY_SCHEMA.names, "left_anti")
        .unionByName(windows.drop("batch"))
        .groupBy(*_WINDOW_KEY_SCHEMA.names)
        .agg(
            *(F.sum(name).alias(name) for name in _COUNTS_SCHEMA.names),
            F.max("max_amount").alias("max_amount"),
            F.lit(batch).alias("batch"),
        )
    )


def read_activity_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the hourly aggregates as of the latest batch."""
    return DailyTable.open(spark, f"{folder}/windows").read().drop("evt_date", "batch")
