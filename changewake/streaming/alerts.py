"""Streaming alerts on the topic for high-value orders and high record rejection rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changewake import storage
from changewake.functions.amounts import HIGH_VALUE_THRESHOLD, is_high_value
from changewake.functions.ids import is_delete
from changewake.functions.times import utc_date
from changewake.operators.changes import filter_with_event_time
from changewake.operators.ingest import open_records, parse_valid_events
from changewake.operators.quality import rejection_metrics
from changewake.scaling.keys import max_row_per_key
from changewake.scaling.sequences import Sequences, max_before
from changewake.schemas import (
    ARRIVAL_ORDER,
    CHANGE_ORDER,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    struct,
)
from changewake.sinks.folders import append_once, read_batches
from changewake.sinks.state import StateLog
from changewake.sinks.table import DailyTable
from changewake.streaming.runner import start_foreach_batch

HIGH_VALUE_ALERT = struct(
    topic_partition=LONG,
    msg_offset=LONG,
    order_id=STRING,
    change_id=STRING,
    evt_time=TIMESTAMP,
    amount=DOUBLE,
    previous_amount=DOUBLE,
)


def start_high_value_alerts(
    records: DataFrame,
    folder: str,
    *,
    every: str | None = None,
    threshold: float = HIGH_VALUE_THRESHOLD,
) -> StreamingQuery:
    """Emit one alert each time an order's amount reaches ``threshold`` from below.

    A record is accepted only if it is newer than every record already received for its order, so
    duplicates and stale changes do not trigger alerts. The state holds each order's last accepted
    record. It is saved after the batch's alerts are written, and a retry does not duplicate them.
    """
    spark = records.sparkSession
    amount_events = (
        filter_with_event_time(parse_valid_events(records))
        .filter(is_delete() | F.col("amount").isNotNull())
        .withColumn("amount", F.when(~is_delete(), F.col("amount")))
        .select("order_id", *ARRIVAL_ORDER, *CHANGE_ORDER, "amount")
    )
    state = StateLog.ensure(
        spark, f"{folder}/orders", amount_events.schema, ["order_id"], CHANGE_ORDER
    )
    storage.make_folder(spark, f"{folder}/alerts")
    is_high = is_high_value(F.col("amount"), threshold)
    was_high = is_high_value(F.col("previous_amount"), threshold)

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        with storage.cached(batch), storage.cached(
            _filter_advancing_records(batch, state)
        ) as accepted:
            alerts = accepted.filter(is_high & ~was_high).select(
                *HIGH_VALUE_ALERT.names
            )
            append_once(alerts, f"{folder}/alerts", batch_name)
            state.put(max_row_per_key(accepted, ["order_id"], CHANGE_ORDER), batch_name)

    return start_foreach_batch(
        amount_events, process_batch, f"{folder}/checkpoint", every
    )


def _filter_advancing_records(batch: DataFrame, state: StateLog) -> DataFrame:
    """Return records newer than their order's last accepted record, adding ``previous_amount``.

    The last accepted record is the latest change so far, with ties broken by earliest arrival.
    """
    state_rows = state.matching(batch.select("order_id")).withColumn(
        "is_new", F.lit(False)
    )
    new_rows = batch.withColumn("is_new", F.lit(True))
    combined = state_rows.unionByName(new_rows).withColumn(
        "change", F.struct(*CHANGE_ORDER)
    )
    tiebreaker = F.expr(
        "(NOT is_new, -unix_micros(published_at), -topic_partition, -msg_offset)"
    )
    return (
        Sequences.of(new_rows, ["order_id"], ["is_new", *ARRIVAL_ORDER])
        .annotate(
            combined, previous=max_before(F.struct("change", tiebreaker, "amount"))
        )
        .filter("is_new AND (previous IS NULL OR previous.change < change)")
        .select(*batch.columns, F.col("previous.amount").alias("previous_amount"))
    )


def read_high_value_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read all alerts emitted so far. Alerts are never retracted."""
    return read_batches(spark, f"{folder}/alerts", HIGH_VALUE_ALERT)


def start_error_rate_alerts(
    records: DataFrame,
    folder: str,
    *,
    every: str | None = None,
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> StreamingQuery:
    """Maintain a table of the sliding windows whose rejection rate misses the target.

    The state is two counters per window, small enough to retain indefinitely, so late records are
    always counted. A window is removed from the table if they bring its rate back under the target.
    """
    windows = (
        open_records(records)
        .groupBy(F.window("published_at", length, slide))
        .agg(*rejection_metrics())
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .withColumn("window_date", utc_date("window_start"))
        .drop("window")
    )
    alerts_table = DailyTable.ensure(
        records.sparkSession,
        f"{folder}/windows",
        windows.schema,
        ["window_start"],
        "window_date",
    )

    def process_batch(updated_windows: DataFrame, _batch_name: str) -> None:
        alerts_table.merge(
            updated_windows,
            lambda _existing, incoming: incoming.filter(~F.col("meets_target")),
        )

    return start_foreach_batch(windows, process_batch, f"{folder}/checkpoint", every)


def read_error_rate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the windows that miss the rejection rate target as of the latest batch."""
    windows = DailyTable.open(spark, f"{folder}/windows").read()
    return windows.select(
        "window_start", "window_end", "total", "rejected", "rejected_pct"
    )
