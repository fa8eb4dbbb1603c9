"""Backfill jobs for consumer backlogs, repaired records, new columns and the replica."""

import hashlib
import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewake import schemas, storage
from changewake.functions.amounts import parse_amount
from changewake.functions.ids import is_delete
from changewake.functions.times import timestamp_literal, add_duration
from changewake.operators import ingest
from changewake.operators.changes import deduplicate_feed_changes
from changewake.scaling.joins import lookup_join
from changewake.scaling.keys import max_row_per_key
from changewake.schemas import ARRIVAL_ORDER, CHANGE_ORDER
from changewake.sinks.folders import atomic_folder, publish
from changewake.sinks.state import StateLog
from changewake.sinks.table import DailyTable
from changewake.sinks.warehouse import upsert_changes, open_warehouse
from changewake.sources.dataset import read_commits
from changewake.sources.stage import read_stage

PAYLOAD_EXTENSION = schemas.struct(
    **dict.fromkeys(ingest.PAYLOAD_COLUMNS, schemas.STRING)
)

_REPLICA_ORDER_COLUMNS = (*CHANGE_ORDER, "read_at")


def resume_from_offsets(
    topic_df: DataFrame, commit_log: str, group: str, stage: str
) -> None:
    """Stage a consumer group's unread records, then append its new offsets to ``commit_log``.

    The batch name is derived from the starting commits, and the end offsets are stored with the
    batch. If a run fails between the two steps, the next run commits without staging duplicates.
    """
    spark = topic_df.sparkSession
    _require_batch_stage(spark, stage)
    storage.make_folder(spark, stage)
    storage.make_folder(spark, commit_log)
    commits_df = read_commits(spark, commit_log).filter(
        F.col("consumer_group") == group
    )
    offsets_df = storage.materialize(
        max_row_per_key(
            commits_df, ["topic_partition"], ["committed_at", "next_offset"]
        )
    )
    offsets_hash = offsets_df.agg(F.bit_xor(F.xxhash64(*offsets_df.columns))).first()[0]
    batch_name = (
        "backlog-" + hashlib.sha256(f"{group} {offsets_hash}".encode()).hexdigest()[:16]
    )

    if not storage.exists(spark, f"{stage}/{batch_name}"):
        backlog_df = storage.materialize(_get_unread_offsets(topic_df, offsets_df))
        if backlog_df.isEmpty():
            return
        unread_df = lookup_join(
            topic_df, backlog_df, ["topic_partition"], "inner"
        ).filter("msg_offset >= first_offset AND msg_offset < next_offset")
        staged_df = ingest.stamp_and_project(
            ingest.parse_valid_events(unread_df), keep=ARRIVAL_ORDER
        )
        with atomic_folder(spark, stage, batch_name) as tmp_path:
            staged_df.write.parquet(tmp_path)
            backlog_df.withColumn("consumer_group", F.lit(group)).write.parquet(
                f"{tmp_path}/_read/ends"
            )
    # Write a single file so that the offsets of all partitions are committed atomically.
    end_offsets_df = read_commits(spark, f"{stage}/{batch_name}/_read/ends").coalesce(1)
    end_offsets_df.write.mode("append").parquet(commit_log)


def _get_unread_offsets(topic_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Return each partition's unread offset range and a commit time later than its last commit."""
    offset_bounds_df = topic_df.groupBy("topic_partition").agg(
        F.min("msg_offset").alias("oldest"), F.max("msg_offset").alias("newest")
    )
    min_commit_time = add_duration("committed_at", timedelta(microseconds=1))
    return (
        offset_bounds_df.join(offsets_df, "topic_partition", "left")
        .select(
            "topic_partition",
            F.coalesce("next_offset", "oldest").alias("first_offset"),
            (F.col("newest") + 1).alias("next_offset"),
            F.greatest(F.current_timestamp(), min_commit_time).alias("committed_at"),
        )
        .filter("first_offset < next_offset")
    )


def _require_batch_stage(spark: SparkSession, stage: str) -> None:
    if storage.exists(spark, f"{stage}/_spark_metadata"):
        raise ValueError(
            f"a stream writes {stage}; its readers would not see other files there"
        )


def repair_and_replay(topic_df: DataFrame, stage: str, quarantine: str) -> DataFrame:
    """Repair rejected records, stage the recovered changes and return the newly staged rows.

    Records that are still invalid after repair are written to ``quarantine``. Changes that are
    already staged or have a valid topic record are skipped.
    """
    _require_batch_stage(topic_df.sparkSession, stage)
    # Parse the topic once, keeping only the ID for valid records and all columns for rejected ones.
    rejected_record = F.when(
        ingest.rejection_reason().isNotNull(), F.struct(*topic_df.columns)
    )
    validation_df = storage.materialize(
        ingest.open_records(topic_df).select(
            "change_id", rejected_record.alias("rejected")
        )
    )
    is_valid = F.col("rejected").isNull()
    rejected_df = ingest.open_records(
        validation_df.filter(~is_valid).select("rejected.*")
    )
    repaired_df = ingest.repair_events(rejected_df)
    publish(ingest.get_rejected_records(repaired_df), quarantine)

    events_df = ingest.enrich_events(ingest.validate_events(repaired_df))
    candidates_df = max_row_per_key(
        ingest.stamp_and_project(events_df, keep=ARRIVAL_ORDER),
        ["change_id"],
        ARRIVAL_ORDER,
    )
    storage.make_folder(topic_df.sparkSession, stage)
    staged_ids_df = read_stage(topic_df.sparkSession, stage).select("change_id")
    existing_ids_df = (
        validation_df.filter(is_valid)
        .select("change_id")
        .union(staged_ids_df)
        .distinct()
    )
    return publish(candidates_df.join(existing_ids_df, "change_id", "left_anti"), stage)


def evolve_schema_and_backfill(topic_df: DataFrame, warehouse: str) -> DailyTable:
    """Add business ID, user, status and currency columns, backfilled from retained topic payloads.

    Only daily partitions with a replayed change are rewritten. Elsewhere the new columns are null.
    """
    table = open_warehouse(topic_df.sparkSession, warehouse, PAYLOAD_EXTENSION)
    extra_columns = [*PAYLOAD_EXTENSION.names, *ARRIVAL_ORDER]
    staged_df = ingest.stamp_and_project(
        ingest.parse_valid_events(topic_df), keep=extra_columns
    )
    upsert_changes(table, max_row_per_key(staged_df, ["change_id"], ARRIVAL_ORDER))
    return table


def bootstrap_replica(
    documents_df: DataFrame, path: str, exported_at: datetime
) -> None:
    """Initialize a replica from a collection export.

    Exported rows sort just before the changes made at ``exported_at``, so exactly the changes
    missing from the export can overwrite them.
    """
    snapshot_df = documents_df.select(
        "doc_id",
        "order_id",
        "user_id",
        "status",
        "amount",
        "currency",
        F.lit(None).cast("string").alias("change_id"),
        timestamp_literal(exported_at).alias("evt_time"),
        F.lit(None).cast("long").alias("evt_seq"),
        F.lit(False).alias("is_deleted"),
        F.lit(None).cast("timestamp").alias("read_at"),
    )
    replica = StateLog.ensure(
        documents_df.sparkSession,
        path,
        snapshot_df.schema,
        ["doc_id"],
        _REPLICA_ORDER_COLUMNS,
    )
    replica.put(snapshot_df, f"export-{uuid.uuid4().hex}")


def merge_into_replica(feed_df: DataFrame, path: str, exported_at: datetime) -> None:
    """Apply the changes made since the export, tolerating duplicate and out-of-order events.

    Only changed documents are written. A delete writes a tombstone with null values, which
    ``read_replica`` filters out.
    """
    document = F.when(~is_delete(), F.col("full_document"))
    changes_df = deduplicate_feed_changes(
        feed_df,
        F.col("order_id").alias("doc_id"),
        *(
            document[name].alias(name)
            for name in ("order_id", "user_id", "status", "currency")
        ),
        parse_amount(document["amount"]).alias("amount"),
        "evt_time",
        "evt_seq",
        F.col("captured_at").alias("read_at"),
        is_delete().alias("is_deleted"),
        (is_delete() | document.isNotNull()).alias("usable"),
    )
    applicable_df = changes_df.filter(
        F.col("usable") & (F.col("evt_time") >= timestamp_literal(exported_at))
    )
    latest_df = max_row_per_key(applicable_df.drop("usable"), ["doc_id"], CHANGE_ORDER)
    StateLog.open(feed_df.sparkSession, path).put(
        latest_df, f"changes-{uuid.uuid4().hex}"
    )


def read_replica(spark: SparkSession, path: str) -> DataFrame:
    """Read non-deleted documents. ``change_id`` is null for those unchanged since the export."""
    active_df = StateLog.open(spark, path).read().filter(~F.col("is_deleted"))
    return active_df.select(
        "doc_id", "order_id", "user_id", "status", "amount", "currency", "change_id"
    )
