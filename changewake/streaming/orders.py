"""Order state tables, maintained incrementally from a stream.

State is persisted to storage rather than executor memory, so it can cover the full order history
and late records are never dropped. Deleted orders are retained as tombstones, so an out-of-order
update cannot restore them. Each micro-batch writes only the orders that it changes.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changewake import storage
from changewake.functions.amounts import finite_or_null, parse_amount
from changewake.functions.ids import COMPLETED, is_delete, is_insert
from changewake.functions.times import DAY, add_duration
from changewake.operators.capture import identify_changes, project_payload
from changewake.operators.changes import filter_with_event_time, with_event_time
from changewake.operators.ingest import parse_valid_events
from changewake.scaling.keys import max_row_per_key
from changewake.schemas import ARRIVAL_ORDER, CHANGE_ORDER
from changewake.sinks.state import StateLog
from changewake.streaming.runner import start_foreach_batch

_ORDER_KEY = ["order_id"]
_TOTALS_KEY = ["currency", "status", "exponent"]


def start_current_orders(
    records: DataFrame, folder: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest change per order. Among duplicates, the last to arrive wins."""
    order_by = [*CHANGE_ORDER, *ARRIVAL_ORDER]
    changes = with_event_time(parse_valid_events(records)).select(
        *_ORDER_KEY, *order_by, "op", "user_id", "status", "amount", "currency"
    )
    orders = StateLog.ensure(
        records.sparkSession, f"{folder}/orders", changes.schema, _ORDER_KEY, order_by
    )

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        orders.put(max_row_per_key(batch_df, _ORDER_KEY, order_by), batch_name)

    return start_foreach_batch(changes, upsert_batch, f"{folder}/checkpoint", every)


def read_current_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's state as of the latest batch, including tombstones."""
    orders = StateLog.open(spark, f"{folder}/orders").read()
    return orders.select(
        "order_id",
        "change_id",
        "op",
        is_delete().alias("is_deleted"),
        "user_id",
        "status",
        "amount",
        "currency",
        "evt_time",
        "evt_seq",
    )


def start_live_totals(
    feed: DataFrame, folder: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain the count and total amount of non-deleted orders by currency and status.

    Each batch retracts its orders' previous states from the totals and adds their new states.
    Totals are written before order state, and a retried batch does not write them again.
    """
    spark = feed.sparkSession
    order_by = [*CHANGE_ORDER, "captured_at"]
    changes = (
        identify_changes(feed.filter(F.col("document_key").isNotNull()))
        .filter(is_delete() | F.col("full_document").isNotNull())
        .transform(project_payload)
        .transform(with_event_time)
        .withColumn("amount", parse_amount(F.col("payload.amount")))
        .select(
            *_ORDER_KEY, *order_by, "op", "payload.currency", "payload.status", "amount"
        )
    )
    orders = StateLog.ensure(
        spark, f"{folder}/orders", changes.schema, _ORDER_KEY, order_by
    )
    totals = StateLog.ensure(
        spark,
        f"{folder}/totals",
        _compute_order_contributions(changes, 1).schema,
        _TOTALS_KEY,
    )

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        with (
            storage.cached(
                max_row_per_key(batch_df, _ORDER_KEY, order_by)
            ) as latest_changes,
            storage.cached(
                orders.matching(latest_changes.select(*_ORDER_KEY))
            ) as old_states,
        ):
            new_states = max_row_per_key(
                old_states.unionByName(latest_changes), _ORDER_KEY, order_by
            )
            deltas = (
                _compute_order_contributions(new_states, 1)
                .union(_compute_order_contributions(old_states, -1))
                .withColumn("moved", F.lit(True))
            )
            sum_exprs = (
                F.sum(column).alias(column) for column in ("live_orders", "units")
            )
            combined = deltas.unionByName(totals.read(), allowMissingColumns=True)
            new_totals = combined.groupBy(*_TOTALS_KEY).agg(
                *sum_exprs, F.max("moved").alias("moved")
            )
            totals.put(new_totals.filter("moved"), batch_name)
            orders.put(latest_changes, batch_name)

    return start_foreach_batch(changes, upsert_batch, f"{folder}/checkpoint", every)


def _compute_order_contributions(states: DataFrame, sign: int) -> DataFrame:
    """Return each non-deleted order's signed contribution to the totals.

    Amounts are encoded as ``units * 2 ** exponent`` with integer ``units``. Integer sums are exact,
    so retracting a very large amount causes no precision loss in the smaller ones.
    """
    amount = F.coalesce(finite_or_null("amount"), F.lit(0.0))
    exponent = F.greatest(F.floor(F.log2(F.abs(amount))) - 54, F.lit(-1074))
    units = (amount / F.pow(2.0, exponent)).cast("long") * sign
    return states.filter(~is_delete()).select(
        "currency",
        "status",
        exponent.alias("exponent"),
        F.lit(sign).cast("long").alias("live_orders"),
        units.cast("decimal(38, 0)").alias("units"),
    )


def read_live_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the totals as of the latest batch, omitting groups with no remaining orders."""
    totals = StateLog.open(spark, f"{folder}/totals").read().filter("live_orders > 0")
    amount = F.col("units").cast("double") * F.pow(2.0, "exponent")
    return totals.groupBy("currency", "status").agg(
        F.sum("live_orders").alias("live_orders"), F.sum(amount).alias("live_amount")
    )


def start_stalled_orders(
    records: DataFrame, folder: str, *, every: str | None = None
) -> StreamingQuery:
    """Track each order's earliest creation and settlement times, and the maximum event time."""
    spark = records.sparkSession
    clock_path = f"{folder}/clock.json"
    milestones = F.array(
        F.when(is_insert(), "created_at"),
        F.when(is_delete() | (F.col("status") == COMPLETED), "settled_at"),
    )
    events = filter_with_event_time(parse_valid_events(records)).select(
        *_ORDER_KEY, "evt_time", milestones.alias("reached")
    )
    key_columns = [*_ORDER_KEY, "milestone"]
    schema = _earliest_milestones(events).schema
    orders = StateLog.ensure(
        spark, f"{folder}/orders", schema, key_columns, ["earliness"]
    )

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        with storage.cached(batch_df):
            orders.put(_earliest_milestones(batch_df), batch_name)
            previous_max = F.lit(storage.read_json(spark, clock_path))
            max_event_micros = batch_df.agg(
                F.greatest(F.max(F.unix_micros("evt_time")), previous_max)
            ).first()[0]
        storage.write_json(spark, clock_path, max_event_micros)

    return start_foreach_batch(events, upsert_batch, f"{folder}/checkpoint", every)


def _earliest_milestones(events: DataFrame) -> DataFrame:
    milestones = events.withColumn("milestone", F.explode(F.array_compact("reached")))
    earliness = F.max(-F.unix_micros("evt_time")).alias("earliness")
    return milestones.groupBy(*_ORDER_KEY, "milestone").agg(earliness)


def read_stalled_orders(
    spark: SparkSession, folder: str, patience: timedelta = DAY
) -> DataFrame:
    """Return orders not completed or cancelled within ``patience``, as of the latest batch.

    Deadlines are compared with the maximum event time across all orders, so an order can time out
    without receiving another record, and a late record can remove it from the result. Orders
    settled after their deadline remain in the result.
    """
    max_event_micros = F.lit(storage.read_json(spark, f"{folder}/clock.json"))
    milestone_time = F.timestamp_micros(-F.col("earliness"))
    deadline = F.col("deadline")
    milestone_exprs = [
        F.max(F.when(F.col("milestone") == name, milestone_time)).alias(name)
        for name in ("created_at", "settled_at")
    ]
    orders = (
        StateLog.open(spark, f"{folder}/orders")
        .read()
        .groupBy(*_ORDER_KEY)
        .agg(*milestone_exprs)
    )
    return (
        orders.withColumn("deadline", add_duration("created_at", patience))
        .filter(F.unix_micros(deadline) < max_event_micros)
        .filter(F.coalesce(F.col("settled_at") > deadline, F.lit(True)))
        .select("order_id", "created_at", "deadline", "settled_at")
    )
