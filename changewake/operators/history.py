"""Order change history: sequence numbers, SCD2 versions, deletions and lifecycle violations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewake.functions.ids import is_delete, is_insert
from changewake.functions.times import seconds_between
from changewake.operators.changes import (
    filter_with_event_time,
    deduplicate_topic_changes,
    with_event_time,
)
from changewake.scaling.sequences import (
    WindowLookup,
    Sequences,
    annotate,
    first_after,
    last_before,
    sum_before,
)
from changewake.schemas import CHANGE_ORDER
from changewake.storage import materialize


def apply_history_lookups(changes: DataFrame, **lookups: WindowLookup) -> DataFrame:
    """Add a column per lookup, computed over preceding or following changes to the same order."""
    return annotate(changes, ["order_id"], CHANGE_ORDER, **lookups)


def number_order_changes(warehouse: DataFrame) -> DataFrame:
    """Assign 1-based sequence numbers to each order's changes, in event order."""
    return apply_history_lookups(
        with_event_time(warehouse), earlier=sum_before(F.lit(1))
    ).select(
        "change_id",
        "order_id",
        (F.col("earlier") + 1).alias("seq_no"),
        "op",
        "amount",
        "evt_time",
        "evt_seq",
    )


def find_lifecycle_violations(warehouse: DataFrame) -> DataFrame:
    """Find invalid operation sequences, which suggest missing changes or incorrect timestamps.

    Changes without an event time are ignored.
    """
    violation = (
        F.when(F.col("previous_op").isNull() & ~is_insert(), "no_insert")
        .when(~is_delete("previous_op") & is_insert(), "repeated_insert")
        .when(is_delete("previous_op") & ~is_insert(), "after_delete")
    )
    # Sample split points from all rows; filtering out nulls first would read every event time.
    histories = Sequences.of(with_event_time(warehouse), ["order_id"], CHANGE_ORDER)
    return (
        histories.annotate(
            filter_with_event_time(warehouse), previous_op=last_before(F.col("op"))
        )
        .select("change_id", "order_id", "evt_time", "op", "previous_op")
        .withColumn("violation", violation)
        .filter(F.col("violation").isNotNull())
    )


def audit_deletions(warehouse: DataFrame) -> DataFrame:
    """Return each delete with the order's prior amount, its lifetime and whether it reappeared."""
    history = apply_history_lookups(
        with_event_time(warehouse),
        prior=last_before(F.when(~is_delete(), F.struct("change_id", "amount"))),
        insert=last_before(F.when(is_insert(), F.struct("evt_time"))),
        comeback=first_after(F.when(~is_delete(), True)),
    )
    return history.filter(is_delete()).select(
        "change_id",
        "order_id",
        F.col("evt_time").alias("deleted_at"),
        F.col("prior.change_id").alias("prior_change_id"),
        F.col("prior.amount").alias("prior_amount"),
        seconds_between("insert.evt_time", "evt_time").alias("lifetime_sec"),
        F.col("comeback").isNotNull().alias("revived"),
    )


def order_versions(records: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension of order status, amount and currency.

    A version opens when those values change or a deleted order reappears, and closes at the
    order's next version or delete. Inserts and updates with a null payload are skipped.
    """
    tracked_columns = ["status", "amount", "currency"]
    is_usable = (is_delete() | F.col("payload").isNotNull()).alias("usable")
    changes = deduplicate_topic_changes(
        records, "order_id", "evt_time", "evt_seq", "op", *tracked_columns, is_usable
    )
    changes = materialize(filter_with_event_time(changes).filter("usable"))

    histories = Sequences.of(changes, ["order_id"], CHANGE_ORDER)
    post_image = F.struct(is_delete().alias("deleted"), *tracked_columns)
    boundaries = histories.annotate(changes, previous=last_before(post_image)).filter(
        ~F.col("previous").eqNullSafe(post_image)
    )
    versions = histories.annotate(
        boundaries,
        earlier=sum_before((~is_delete()).cast("int")),
        valid_to=first_after(F.col("evt_time")),
    )
    return versions.filter(~is_delete()).select(
        "order_id",
        (F.col("earlier") + 1).alias("version_no"),
        "change_id",
        *tracked_columns,
        F.col("evt_time").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
