"""Business metrics for orders: status transitions, outcomes and per-user summaries.

These operators read from the topic because staging drops the status, user and currency.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changewake.functions.amounts import (
    HIGH_VALUE_THRESHOLD,
    finite_or_null,
    finite_sum,
)
from changewake.functions.ids import COMPLETED, is_blank, is_delete, is_insert
from changewake.functions.times import seconds_between, add_duration, utc_date
from changewake.operators.changes import (
    filter_with_event_time,
    deduplicate_topic_changes,
)
from changewake.operators.state import last_change_where
from changewake.scaling.keys import max_row_per_key
from changewake.scaling.percentiles import exact_percentiles
from changewake.scaling.sequences import (
    Sequences,
    annotate,
    first_after,
    last_before,
    min_before,
)
from changewake.schemas import CHANGE_ORDER
from changewake.storage import materialize

DELETED_STATUS = "(deleted)"
OUTCOME_WINDOW = timedelta(hours=72)

_CHANGE_COLUMNS = ("order_id", "evt_time", "evt_seq", "op")


def extract_status_transitions(records: DataFrame) -> DataFrame:
    """Return one row per order status transition, with the time spent in the previous status."""
    state = (
        F.when(is_delete(), DELETED_STATUS).otherwise(F.col("status")).alias("state")
    )
    changes = deduplicate_topic_changes(
        records, "order_id", "evt_time", "evt_seq", state
    )
    changes = materialize(filter_with_event_time(changes).filter(~is_blank("state")))
    histories = Sequences.of(changes, ["order_id"], CHANGE_ORDER)
    status_changes = histories.annotate(
        changes, previous=last_before(F.col("state"))
    ).filter(~F.col("previous").eqNullSafe(F.col("state")))
    return (
        histories.annotate(
            status_changes, next=first_after(F.struct("state", "evt_time"))
        )
        .filter(F.col("next").isNotNull())
        .select(
            "order_id",
            F.col("state").alias("from_status"),
            F.col("next.state").alias("to_status"),
            seconds_between("evt_time", "next.evt_time").alias("stay_sec"),
        )
    )


def summarize_status_transitions(records: DataFrame) -> DataFrame:
    """Compute transition and order counts, and mean and median dwell time, per status pair."""
    group_columns = ["from_status", "to_status"]
    transitions = materialize(extract_status_transitions(records))
    totals = transitions.groupBy(*group_columns).agg(
        F.count("*").alias("moves"),
        F.count_distinct("order_id").alias("order_count"),
        F.avg("stay_sec").alias("avg_sec"),
    )
    return totals.join(
        exact_percentiles(transitions, group_columns, "stay_sec", {"median_sec": 0.5}),
        group_columns,
    )


def compute_order_outcomes(
    records: DataFrame, *insert_columns: str, window: timedelta = OUTCOME_WINDOW
) -> DataFrame:
    """Return ``created_at``, ``completed_at`` and ``cancelled`` for each inserted order.

    Only outcomes within ``window`` of creation count. ``insert_columns`` are taken from the
    order's first insert.
    """
    is_completion = (~is_delete() & F.col("status").eqNullSafe(COMPLETED)).alias(
        "completes"
    )
    lifecycle_events = materialize(
        filter_with_event_time(
            deduplicate_topic_changes(
                records, *_CHANGE_COLUMNS, is_completion, *insert_columns
            )
        )
        .filter(is_insert() | is_delete() | F.col("completes"))
        .withColumn("follows_insert", ~is_insert())
    )
    inserted_at = F.when(is_insert(), F.col("evt_time"))
    first_insert = F.min(F.when(is_insert(), F.struct(*CHANGE_ORDER, *insert_columns)))
    inserts_first_order = ["evt_time", "follows_insert"]
    return (
        annotate(
            lifecycle_events,
            ["order_id"],
            inserts_first_order,
            born=min_before(inserted_at),
        )
        .filter(F.col("evt_time") <= add_duration(F.least("born", inserted_at), window))
        .groupBy("order_id")
        .agg(
            first_insert.alias("insert"),
            F.min(F.when(F.col("completes"), F.col("evt_time"))).alias("completed_at"),
            F.bool_or(is_delete()).alias("cancelled"),
        )
        .select(
            "order_id",
            F.col("insert.evt_time").alias("created_at"),
            "completed_at",
            "cancelled",
            *(f"insert.{name}" for name in insert_columns),
        )
    )


def build_outcome_cohorts(
    records: DataFrame, window: timedelta = OUTCOME_WINDOW
) -> DataFrame:
    """Aggregate order outcomes within ``window`` and median completion time by creation date."""
    orders = compute_order_outcomes(records, window=window).select(
        utc_date("created_at").alias("created_date"),
        seconds_between("created_at", "completed_at").alias("completion_sec"),
        "cancelled",
    )
    is_completed = F.col("completion_sec").isNotNull()
    is_cancelled = F.col("cancelled")
    return exact_percentiles(
        materialize(orders),
        ["created_date"],
        "completion_sec",
        {"median_completion_sec": 0.5},
        counts={
            "created": F.lit(True),
            "completed": is_completed,
            "cancelled": is_cancelled,
            "undecided": ~is_completed & ~is_cancelled,
        },
    )


def summarize_user_orders(records: DataFrame) -> DataFrame:
    """Summarize active, completed and cancelled orders by user and currency.

    Deletes carry no user id, so each order is attributed using its latest change that has one.
    """
    image_columns = ["user_id", "currency", "status", "amount"]
    orders = (
        deduplicate_topic_changes(records, *_CHANGE_COLUMNS, *image_columns)
        .groupBy("order_id")
        .agg(
            last_change_where(
                ~is_delete() & ~is_blank("user_id"), *image_columns
            ).alias("image"),
            last_change_where(F.lit(True), "op").alias("last"),
        )
        .filter(F.col("image").isNotNull())
    )
    is_active = ~is_delete("last.op")
    return orders.groupBy("image.user_id", "image.currency").agg(
        F.count_if(is_active).alias("live_orders"),
        F.count_if(is_active & (F.col("image.status") == COMPLETED)).alias(
            "completed_orders"
        ),
        F.count_if(~is_active).alias("cancelled_orders"),
        finite_sum(F.when(is_active, F.col("image.amount"))).alias("live_amount"),
        F.max("last.evt_time").alias("last_change_at"),
    )


def top_live_orders(
    records: DataFrame, top_n: int = 100, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return the ``top_n`` active high-value orders by amount for each currency.

    Spark applies the rank limit within each partition before shuffling by currency.
    """
    changes = deduplicate_topic_changes(
        records, *_CHANGE_COLUMNS, "user_id", "status", "amount", "currency"
    )
    rank_window = Window.partitionBy("currency").orderBy(F.desc("amount"), "order_id")
    return (
        max_row_per_key(changes, ["order_id"], CHANGE_ORDER)
        .filter(~is_delete() & (finite_or_null("amount") >= threshold))
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .withColumn("rank_no", F.col("rank_no").cast("long"))
        .select(
            "currency",
            "rank_no",
            "order_id",
            "change_id",
            "user_id",
            "status",
            "amount",
        )
    )
