"""Warehouse reports. The grain is one row per change, so an order can be counted many times."""

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changewake.functions.amounts import finite_sum
from changewake.functions.times import micros_between
from changewake.operators.changes import with_event_time
from changewake.operators.state import latest_state
from changewake.scaling.joins import lookup_join
from changewake.storage import materialize


def op_counts(warehouse: DataFrame) -> DataFrame:
    """Count changes for each operation present in the warehouse."""
    return warehouse.groupBy("op").count()


def op_counts_sorted(warehouse: DataFrame) -> DataFrame:
    """Return ``op_counts`` sorted by operation, ascending."""
    return op_counts(warehouse).orderBy("op")


def filter_high_value_changes(warehouse: DataFrame) -> DataFrame:
    """Return the changes flagged as high value during staging."""
    return warehouse.filter("is_high_value").select(
        "order_id", "amount", "op", "evt_ts"
    )


def high_value_orders(warehouse: DataFrame) -> DataFrame:
    """Return high-value changes by descending event time and sequence, with null times last."""
    newest_first = [F.desc("evt_time"), F.desc("evt_seq"), "change_id"]
    return filter_high_value_changes(with_event_time(warehouse).orderBy(*newest_first))


def latest_state_limit(warehouse: DataFrame, rows: int = 10) -> DataFrame:
    """Return the first ``rows`` rows of ``latest_state``, sorted by order id and change id."""
    return (
        latest_state(warehouse)
        .orderBy("order_id", "change_id")
        .limit(rows)
        .drop("change_id")
    )


def avg_load_latency(warehouse: DataFrame) -> DataFrame:
    """Compute mean event-to-load seconds from the exact sum, rounding once to two decimals."""
    latency = micros_between("evt_time", "loaded_at").cast("decimal(20, 0)")
    totals = with_event_time(warehouse).agg(
        F.sum(latency).alias("micros"), F.count(latency).alias("n")
    )
    centiseconds = F.expr(
        "bigint(sign(micros)) * ((abs(micros) + 5000 * n) div (10000 * n))"
    )
    return totals.select((centiseconds / 100).alias("avg_latency_sec"))


def get_changes_by_business_id(
    warehouse: DataFrame, business_id: str, secret: str | None = None
) -> DataFrame:
    """Return all changes, including deletes, to documents that ever had ``business_id``.

    The warehouse must retain the payload fields. If it is masked, pass the masking ``secret``.
    """
    if secret and business_id:
        business_id = hashlib.sha256((secret + business_id).encode()).hexdigest()
    keys = warehouse.filter(F.col("business_order_id") == business_id).select(
        "order_id"
    )
    return lookup_join(warehouse, materialize(keys.distinct()), ["order_id"], "inner")


def warehouse_totals(warehouse: DataFrame) -> DataFrame:
    """Return the change count, distinct order count and total amount.

    The amount is summed across changes and currencies, so it is not revenue.
    """
    return warehouse.agg(
        F.count("*").alias("total_events"),
        F.count_distinct("order_id").alias("unique_orders"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"),
    )


def order_event_count(warehouse: DataFrame, order_id: str) -> DataFrame:
    """Count the changes stored for one document key; the count is 0 for an unknown key."""
    return warehouse.filter(F.col("order_id") == order_id).agg(
        F.lit(order_id).alias("order_id"), F.count("*").alias("event_count")
    )


def daily_summary(warehouse: DataFrame, *also_by: str) -> DataFrame:
    """Count all and high-value changes, and sum finite amounts, per event date and operation."""
    return (
        with_event_time(warehouse)
        .groupBy("evt_date", "op", *also_by)
        .agg(
            F.count("*").alias("changes"),
            F.count_if("is_high_value").alias("high_value_changes"),
            finite_sum("amount").alias("total_amount"),
        )
    )


def build_activity_rollup(warehouse: DataFrame) -> DataFrame:
    """Extend ``daily_summary`` with distinct order counts and all subtotals, labeled by ``grain``.

    Each order's first row is flagged per day, per operation and overall. This makes distinct counts
    additive, so the cube runs on a pre-aggregated table with one row per day and operation.
    """

    def is_first_row(*partition_cols: str) -> Column:
        window = Window.partitionBy("order_id", *partition_cols).orderBy(
            "evt_date", "op"
        )
        return F.row_number().over(window) == 1

    first_row_flags = {
        "all": is_first_row(),
        "day": is_first_row("evt_date"),
        "op": is_first_row("op"),
    }
    additive_measures = ["changes", "high_value_changes", "total_amount"]
    day_op_totals = (
        daily_summary(warehouse, "order_id")
        .repartition("order_id")
        .withColumns({f"in_{grain}": flag for grain, flag in first_row_flags.items()})
        .groupBy("evt_date", "op")
        .agg(
            *(F.sum(name).alias(name) for name in additive_measures),
            *(
                F.count_if(f"in_{grain}").alias(f"in_{grain}")
                for grain in first_row_flags
            ),
            F.count("*").alias("in_day_op"),
        )
    )
    grains = ["day_op", "day", "op", "all"]
    level = F.grouping_id().cast("int")
    rollup = day_op_totals.cube("evt_date", "op").agg(
        F.get(F.lit(grains), level).alias("grain"),
        F.get(F.array(*(F.sum(f"in_{grain}") for grain in grains)), level).alias(
            "unique_orders"
        ),
        *(F.sum(name).alias(name) for name in additive_measures),
    )
    # cube() emits no grand total for empty input, so union in a placeholder row.
    placeholder_total = warehouse.sparkSession.range(1).select(
        F.lit("all").alias("grain")
    )
    measures = ["changes", "unique_orders", "high_value_changes", "total_amount"]
    return (
        rollup.unionByName(placeholder_total, allowMissingColumns=True)
        .groupBy("grain", "evt_date", "op")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in measures))
    )


def sample_order_histories(
    warehouse: DataFrame, fraction: float = 0.05, seed: int = 0
) -> DataFrame:
    """Sample complete order histories deterministically by hashing the order id and ``seed``."""
    normalized_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("long"), "order_id"), 11)
        / 2**53
    )
    return warehouse.filter(normalized_hash < fraction).select(
        "change_id", "order_id", "op", "amount", "evt_ts"
    )
