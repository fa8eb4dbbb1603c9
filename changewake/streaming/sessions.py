"""Incremental sessionization of order edits that stays exact with arbitrarily late data.

Each batch merges new edits into the affected stored sessions, so its cost does not grow with
session length. Three state logs hold the sessions, the processed edits, and the rare changes with
conflicting event times. Edits are written last, so a retry identifies the same edits as new.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changewake import storage
from changewake.functions.ids import is_delete
from changewake.functions.times import HOUR, MINUTE, period_number, add_duration
from changewake.operators.changes import filter_with_event_time
from changewake.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, struct
from changewake.sinks.state import StateLog
from changewake.streaming.runner import start_foreach_batch

SESSION_GAP = 30 * MINUTE

_CHANGE_KEY = ["change_id", "order_id"]
_EDIT_SCHEMA = struct(change_id=STRING, order_id=STRING, evt_time=TIMESTAMP)
_SESSION_KEY = ["order_id", "first_change_at"]
# A session merged into an earlier one is stored as a tombstone with edits = 0.
_SESSION_SCHEMA = struct(
    order_id=STRING,
    first_change_at=TIMESTAMP,
    last_change_at=TIMESTAMP,
    edits=LONG,
    has_delete=BOOLEAN,
)


def start_edit_sessions(
    staged: DataFrame,
    folder: str,
    *,
    every: str | None = None,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Sessionize each order's changes; inactivity longer than ``gap`` starts a new session."""
    spark = staged.sparkSession
    sessions = StateLog.ensure(
        spark, f"{folder}/sessions", _SESSION_SCHEMA, _SESSION_KEY
    )
    processed_edits = StateLog.ensure(
        spark, f"{folder}/edits", _EDIT_SCHEMA, _EDIT_SCHEMA.names
    )
    timestamp_conflicts = StateLog.ensure(
        spark, f"{folder}/retimed", _EDIT_SCHEMA, _EDIT_SCHEMA.names
    )

    def update_sessions(batch_df: DataFrame, batch_name: str) -> None:
        deduplicated = batch_df.groupBy(*_EDIT_SCHEMA.names).agg(
            F.max(is_delete()).alias("has_delete")
        )
        with (
            storage.cached(deduplicated) as edits,
            storage.cached(
                processed_edits.matching(edits.select(*_CHANGE_KEY))
            ) as known_edits,
        ):
            flagged_edits = edits.join(
                known_edits.withColumn("known", F.lit(True)), _EDIT_SCHEMA.names, "left"
            )
            partial_sessions = _build_partial_sessions(flagged_edits, gap)
            stored_sessions = sessions.matching(edits.select("order_id")).filter(
                "edits > 0"
            )
            timestamp_conflicts.put(
                _find_timestamp_conflicts(
                    known_edits.union(edits.select(*_EDIT_SCHEMA.names))
                ),
                batch_name,
            )
            sessions.put(
                _merge_sessions(partial_sessions, stored_sessions, gap), batch_name
            )
            processed_edits.put(flagged_edits.filter("known IS NULL"), batch_name)

    changes = filter_with_event_time(staged).select(*_EDIT_SCHEMA.names, "op")
    return start_foreach_batch(changes, update_sessions, f"{folder}/checkpoint", every)


def _find_timestamp_conflicts(edits: DataFrame) -> DataFrame:
    has_conflict = (F.min("evt_time") < F.max("evt_time")).alias("moved")
    return edits.join(
        edits.groupBy(*_CHANGE_KEY).agg(has_conflict).filter("moved"),
        _CHANGE_KEY,
        "left_semi",
    )


def _build_partial_sessions(edits: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate edits by order and ``gap``-sized window, bounding the rows per hot key."""
    return edits.groupBy(
        "order_id", period_number("evt_time", gap).alias("period")
    ).agg(
        F.min("evt_time").alias("first_change_at"),
        F.max("evt_time").alias("last_change_at"),
        F.count_if(F.col("known").isNull()).alias("edits"),
        F.max("has_delete").alias("has_delete"),
    )


def _merge_sessions(
    partial_sessions: DataFrame, stored_sessions: DataFrame, gap: timedelta
) -> DataFrame:
    """Return new and updated sessions, plus tombstones for stored sessions merged into them."""
    start = F.col("first_change_at")
    is_stored = F.col("period").isNull()
    order_window = Window.partitionBy("order_id").orderBy(start, "period")
    previous_end = F.max("last_change_at").over(
        order_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = partial_sessions.unionByName(
        stored_sessions, allowMissingColumns=True
    ).withColumn(
        "opens", F.coalesce(start > add_duration(previous_end, gap), F.lit(True))
    )
    sessions = (
        intervals.withColumn(
            "opened", F.max(F.when(F.col("opens"), start)).over(order_window)
        )
        .groupBy("order_id", "opened")
        .agg(
            F.max("last_change_at").alias("last_change_at"),
            F.sum("edits").alias("edits"),
            F.max("has_delete").alias("has_delete"),
            F.collect_set(F.when(is_stored | F.col("opens"), start)).alias("starts"),
            F.min(is_stored).alias("untouched"),
        )
    )
    return (
        sessions.filter("NOT untouched")
        .withColumn("first_change_at", F.explode("starts"))
        .withColumn(
            "edits", F.when(start == F.col("opened"), F.col("edits")).otherwise(0)
        )
    )


def read_edit_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sessions as of the latest batch, including open sessions."""
    sessions = StateLog.open(spark, f"{folder}/sessions").read().filter("edits > 0")
    timestamp_conflicts = StateLog.open(spark, f"{folder}/retimed").read()
    hour_buckets = F.sequence(
        *(period_number(bound, HOUR) for bound in ("first_change_at", "last_change_at"))
    )
    duplicate_counts = (
        sessions.withColumn("hour", F.explode(hour_buckets))
        .join(
            timestamp_conflicts.withColumn("hour", period_number("evt_time", HOUR)),
            ["order_id", "hour"],
        )
        .filter("evt_time BETWEEN first_change_at AND last_change_at")
        .groupBy(*_SESSION_KEY)
        .agg((F.count("*") - F.count_distinct("change_id")).alias("surplus"))
    )
    change_count = (F.col("edits") - F.zeroifnull("surplus")).alias("changes")
    sessions_with_counts = sessions.join(duplicate_counts, _SESSION_KEY, "left")
    return sessions_with_counts.select(
        *_SESSION_KEY, "last_change_at", change_count, "has_delete"
    )
