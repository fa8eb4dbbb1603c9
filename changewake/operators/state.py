"""Current and point-in-time order state, derived from the change history.

The latest change per order is selected before deletes are filtered out. Filtering first would make
a deleted order reappear with its previous values.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changewake.functions.amounts import finite_sum
from changewake.functions.ids import is_delete
from changewake.functions.times import as_utc, timestamp_literal
from changewake.operators.changes import filter_with_event_time, with_event_time
from changewake.scaling.keys import max_row_per_key
from changewake.schemas import CHANGE_ORDER
from changewake.storage import materialize


def last_change_where(condition: Column, *columns: str) -> Column:
    """Aggregate to the latest change matching ``condition``, as a struct including ``columns``."""
    return F.max(F.when(condition, F.struct(*CHANGE_ORDER, *columns)))


def latest_state(warehouse: DataFrame) -> DataFrame:
    """Return each order's latest changes by event time and sequence, including ties and deletes.

    Changes without an event time are excluded. Spark applies the rank filter within each input
    partition before the shuffle, so only the top-ranked rows of a long history are shuffled.
    """
    newest_first = Window.partitionBy("order_id").orderBy(
        F.desc("evt_time"), F.desc("evt_seq")
    )
    return (
        filter_with_event_time(warehouse)
        .withColumn("rank", F.rank().over(newest_first))
        .filter(F.col("rank") == 1)
        .select("change_id", "order_id", "op", "amount", "processed_at")
    )


def get_last_change_times(warehouse: DataFrame) -> DataFrame:
    """Return each order's latest event time and sequence, or nulls if it has no event times."""
    sort_key = F.when(F.col("evt_time").isNotNull(), F.struct("evt_time", "evt_seq"))
    latest = (
        with_event_time(warehouse)
        .groupBy("order_id")
        .agg(F.max(sort_key).alias("moment"))
    )
    return latest.select("order_id", "moment.*")


def current_orders(warehouse: DataFrame) -> DataFrame:
    """Return the latest change for each order, excluding orders whose latest change is a delete."""
    changes = with_event_time(warehouse).select(
        "order_id", "change_id", "op", "amount", "is_high_value", "evt_time", "evt_seq"
    )
    return max_row_per_key(changes, ["order_id"], CHANGE_ORDER).filter(~is_delete())


def orders_as_of(warehouse: DataFrame, timestamps: Collection[datetime]) -> DataFrame:
    """Return the orders that existed just before each timestamp, using one scan and one shuffle."""
    if not timestamps:
        raise ValueError("at least one moment is needed")
    cutoffs = [timestamp_literal(ts) for ts in sorted(set(map(as_utc, timestamps)))]
    states = [
        F.struct(
            as_of.alias("as_of"),
            last_change_where(F.col("evt_time") < as_of, "op", "amount").alias("last"),
        )
        for as_of in cutoffs
    ]
    return (
        filter_with_event_time(warehouse)
        .filter(F.col("evt_time") < cutoffs[-1])
        .groupBy("order_id")
        .agg(F.array(*states).alias("states"))
        .select("order_id", F.inline("states"))
        .filter(~is_delete("last.op"))
        .select(
            "as_of",
            "order_id",
            "last.change_id",
            "last.op",
            "last.amount",
            "last.evt_time",
        )
    )


def compute_net_changes(warehouse: DataFrame, since: datetime) -> DataFrame:
    """Compute net inserts, updates and deletes relative to the state loaded before ``since``."""
    states = (
        with_event_time(warehouse)
        .groupBy("order_id")
        .agg(
            last_change_where(
                F.col("loaded_at") < timestamp_literal(since), "op", "amount"
            ).alias("old"),
            last_change_where(F.lit(True), "op", "amount").alias("new"),
        )
    )
    old, new = (
        F.when(~is_delete(f"{side}.op"), F.col(side)) for side in ("old", "new")
    )
    change_type = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return states.filter(~old["change_id"].eqNullSafe(new["change_id"])).select(
        "order_id",
        change_type.alias("net_change"),
        old["change_id"].alias("old_change_id"),
        old["amount"].alias("old_amount"),
        new["change_id"].alias("new_change_id"),
        new["amount"].alias("new_amount"),
    )


def daily_order_book(warehouse: DataFrame) -> DataFrame:
    """Compute the end-of-day count and value of live orders for each day with changes.

    Orders are aggregated by validity interval rather than exploded into days, so the remaining
    work depends only on the number of days. Amounts are never subtracted, so a very large amount
    leaves no floating-point error after its interval ends.
    """
    intervals = materialize(_aggregate_state_intervals(warehouse))
    measures = intervals.columns[2:]
    days = intervals.select("evt_date").distinct()
    days = days.withColumn(
        "day_no", F.row_number().over(Window.orderBy(F.desc("evt_date")))
    )

    def build_day_lookup(date_col: str, number_col: str) -> DataFrame:
        return days.select(
            F.col("evt_date").alias(date_col), F.col("day_no").alias(number_col)
        )

    # Days are numbered from 1 in descending date order, so an end of 0 marks an open interval.
    end_window = Window.partitionBy("begins").orderBy("ends")
    covered_days = F.sequence(
        F.col("ends") + 1, F.coalesce(F.lead("ends").over(end_window), "begins")
    )
    return (
        intervals.join(build_day_lookup("evt_date", "begins"), "evt_date")
        .join(build_day_lookup("until_date", "ends"), "until_date", "left")
        .fillna({"ends": 0})
        .select(
            covered_days.alias("days"),
            *(F.sum(name).over(end_window).alias(name) for name in measures),
        )
        .withColumn("day_no", F.explode("days"))
        .groupBy("day_no")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .join(days, "day_no")
        .select("evt_date", *measures)
    )


def _aggregate_state_intervals(warehouse: DataFrame) -> DataFrame:
    """Aggregate end-of-day order states by validity interval ``[evt_date, until_date)``."""
    changes = filter_with_event_time(warehouse).select(
        "order_id", "evt_date", *CHANGE_ORDER, "op", "amount", "is_high_value"
    )
    # The window input is one row per order and day, however often the order changed.
    date_window = Window.partitionBy("order_id").orderBy("evt_date")
    is_live = ~is_delete()
    return (
        max_row_per_key(changes, ["order_id", "evt_date"], CHANGE_ORDER)
        .withColumn("until_date", F.lead("evt_date").over(date_window))
        .groupBy("evt_date", "until_date")
        .agg(
            F.count_if(is_live).alias("live_orders"),
            F.count_if(is_live & F.col("is_high_value")).alias("high_value_orders"),
            finite_sum(F.when(is_live, F.col("amount"))).alias("live_amount"),
        )
    )
