"""Check replication guarantees: no data loss, no duplicates and in-sequence delivery per order."""

from datetime import datetime, timedelta
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewake.functions.ids import is_delete
from changewake.functions.times import (
    HOUR,
    timestamp_literal,
    seconds_between,
    add_duration,
)
from changewake.operators.capture import identify_changes
from changewake.operators.changes import filter_with_event_time, with_event_time
from changewake.operators.ingest import parse_valid_events
from changewake.scaling.keys import max_row_per_key, min_row_per_key
from changewake.scaling.sequences import annotate, max_before
from changewake.schemas import ARRIVAL_ORDER, CHANGE_ORDER, STAGING_ORDER
from changewake.storage import materialize

# Pipeline layers, from upstream to downstream, mapped to their arrival timestamp columns.
LAYER_TIMESTAMP_COLUMNS = {
    "feed": "captured_at",
    "topic": "published_at",
    "stage": "processed_at",
    "warehouse": "loaded_at",
}

_union = partial(DataFrame.unionByName, allowMissingColumns=True)


def reconcile_delivery(
    feed: DataFrame,
    records: DataFrame,
    staged: DataFrame,
    warehouse: DataFrame,
    grace_period: timedelta = HOUR,
) -> DataFrame:
    """Find changes that are present in one layer and due in the next, but missing from it.

    A change is due if it was first seen within the downstream layer's time range, and at least
    ``grace_period`` before that range ends. All three hops are reconciled in a single shuffle.
    """
    tables = {"feed": feed, "topic": records, "stage": staged, "warehouse": warehouse}
    changes_by_layer = tables | {
        "feed": identify_changes(feed.filter(F.col("document_key").isNotNull())),
        "topic": parse_valid_events(records),
    }
    arrivals = [
        changes_by_layer[layer].select("change_id", F.col(timestamp_col).alias(layer))
        for layer, timestamp_col in LAYER_TIMESTAMP_COLUMNS.items()
    ]

    def is_due(first_seen: Column, layer: str) -> Column:
        bounds = F.struct(
            F.min(LAYER_TIMESTAMP_COLUMNS[layer]).alias("start"),
            F.max(LAYER_TIMESTAMP_COLUMNS[layer]).alias("end"),
        )
        time_range = tables[layer].agg(bounds).scalar()
        return first_seen.between(
            time_range["start"], add_duration(time_range["end"], -grace_period)
        )

    hops = [
        F.struct(
            F.lit(f"{upstream}_to_{downstream}").alias("hop"),
            F.col(upstream).alias("first_seen"),
            F.col(f"{upstream}_rows").alias("deliveries"),
            (F.col(downstream).isNull() & is_due(F.col(upstream), downstream)).alias(
                "lost"
            ),
        )
        for upstream, downstream in pairwise(LAYER_TIMESTAMP_COLUMNS)
    ]
    return (
        reduce(_union, arrivals)
        .groupBy("change_id")
        .agg(
            *(F.min(layer).alias(layer) for layer in LAYER_TIMESTAMP_COLUMNS),
            *(
                F.count(layer).alias(f"{layer}_rows")
                for layer in LAYER_TIMESTAMP_COLUMNS
            ),
        )
        .select("change_id", F.array(*hops).alias("hops"))
        .select("change_id", F.inline("hops"))
        .filter("lost")
        .select("hop", "change_id", "first_seen", "deliveries")
    )


def reconcile_source(
    documents: DataFrame,
    records: DataFrame,
    staged: DataFrame,
    warehouse: DataFrame,
    exported_at: datetime,
) -> DataFrame:
    """Find orders that differ between a source snapshot and the replicated changes."""
    return find_drifted_orders(
        documents, merge_layer_changes(records, staged, warehouse), exported_at
    )


def find_drifted_orders(
    documents: DataFrame, changes: DataFrame, exported_at: datetime
) -> DataFrame:
    """Find orders whose snapshot state differs from their latest change before ``exported_at``."""
    prior_changes = (
        filter_with_event_time(changes)
        .filter(F.col("evt_time") < timestamp_literal(exported_at))
        .select(
            "order_id", *CHANGE_ORDER, "op", F.col("amount").alias("replica_amount")
        )
    )
    replica = max_row_per_key(prior_changes, ["order_id"], CHANGE_ORDER)
    source = documents.select(
        F.col("doc_id").alias("order_id"),
        F.col("amount").alias("source_amount"),
        "doc_id",
    )
    in_source = F.col("doc_id").isNotNull()
    in_replica = F.coalesce(~is_delete(), F.lit(False))
    mismatch_type = (
        F.when(in_source & ~in_replica, "missing_in_replica")
        .when(in_replica & ~in_source, "missing_in_source")
        .when(
            in_replica & ~F.equal_null("source_amount", "replica_amount"),
            "amount_differs",
        )
    )
    return (
        replica.join(source, "order_id", "full")
        .withColumn("problem", mismatch_type)
        .filter(F.col("problem").isNotNull())
        .select("order_id", "problem", "source_amount", "replica_amount", "change_id")
    )


def merge_layer_changes(
    records: DataFrame, staged: DataFrame, warehouse: DataFrame
) -> DataFrame:
    """Return one row per change, taken from the most upstream layer that contains it."""
    columns = ["change_id", "evt_ts", "op", "order_id", "amount", "is_high_value"]
    layer_dfs = [
        warehouse.select(*columns),
        staged.select(*columns, "processed_at"),
        parse_valid_events(records).select(*columns, *ARRIVAL_ORDER),
    ]
    ranked_dfs = (
        df.withColumn("nearness", F.lit(rank)) for rank, df in enumerate(layer_dfs)
    )
    return max_row_per_key(
        reduce(_union, ranked_dfs),
        ["change_id"],
        ["nearness", *ARRIVAL_ORDER, *STAGING_ORDER],
    )


def build_redelivery_report(records: DataFrame) -> DataFrame:
    """Report changes published more than once. If ``variants`` > 1, the duplicates conflict."""
    return (
        parse_valid_events(records)
        .groupBy("change_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct(
                F.struct("op", "order_id", "evt_ts", "status", "amount")
            ).alias("variants"),
            F.min("published_at").alias("first_published_at"),
            F.max("published_at").alias("last_published_at"),
        )
        .filter(F.col("deliveries") > 1)
    )


def find_ordering_violations(records: DataFrame) -> DataFrame:
    """Find changes first delivered after a newer change to the same order."""
    deliveries = with_event_time(parse_valid_events(records)).select(
        "order_id", *ARRIVAL_ORDER, *CHANGE_ORDER
    )
    first_deliveries = materialize(
        filter_with_event_time(
            min_row_per_key(deliveries, ["change_id"], ARRIVAL_ORDER)
        )
    )
    event_position = F.struct("evt_time", "evt_seq")
    return (
        annotate(
            first_deliveries,
            ["order_id"],
            ARRIVAL_ORDER,
            newest=max_before(event_position),
        )
        .filter(F.col("newest") > event_position)
        .select(
            "change_id",
            "order_id",
            "topic_partition",
            "msg_offset",
            "evt_time",
            seconds_between("evt_time", "newest.evt_time").alias("behind_sec"),
        )
    )
