"""Backfill, export and maintenance jobs, each run on a copy of the dataset's tables."""

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewake import schemas
from changewake.functions.ids import decode_utf8
from changewake.jobs import backfill, compaction, erasure, exports, maintenance, resync
from changewake.operators import lineage
from changewake.operators.changes import deduplicate_staged_changes
from changewake.operators.delivery import merge_layer_changes
from changewake.operators.ingest import stamp_and_project
from changewake.sinks.folders import publish
from changewake.sinks.table import DailyTable
from changewake.sinks.warehouse import import_warehouse, upsert_changes, open_warehouse
from changewake.sources.dataset import Dataset
from changewake.storage import create_run_folder

EXAMPLE_EXPORT_TIME = datetime(2024, 3, 6, tzinfo=UTC)
EXAMPLE_USER = "b84e27d3-0c6f-4a95-8e72-19d5f3a6c0b7"


def snapshot_bootstrap_merge(
    spark: SparkSession, folder: str, *, exported_at: datetime = EXAMPLE_EXPORT_TIME
) -> DataFrame:
    """Bootstrap a replica of the collection from its snapshot, then merge subsequent changes."""
    data = Dataset(spark, folder)
    replica_path = create_run_folder(spark, "replica")
    backfill.bootstrap_replica(data.documents, replica_path, exported_at)
    backfill.merge_into_replica(data.feed, replica_path, exported_at)
    return backfill.read_replica(spark, replica_path)


def widen_warehouse_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Add business ID, user, status and currency to the warehouse, backfilled from the topic."""
    data = Dataset(spark, folder)
    warehouse_path = create_run_folder(spark, "warehouse")
    import_warehouse(data.warehouse, warehouse_path)
    backfilled = backfill.evolve_schema_and_backfill(
        data.records, warehouse_path
    ).read()
    return backfilled.select(
        *schemas.STAGED.names, *backfill.PAYLOAD_EXTENSION.names
    ).drop("processed_at")


def incremental_summary_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally refresh the warehouse's daily summary after upserting staged changes."""
    data = Dataset(spark, folder)
    run_dir = create_run_folder(spark, "summary")
    warehouse = import_warehouse(data.warehouse, f"{run_dir}/warehouse")
    maintenance.refresh_summary(warehouse, f"{run_dir}/summary")
    upsert_changes(warehouse, deduplicate_staged_changes(data.staged))
    maintenance.refresh_summary(warehouse, f"{run_dir}/summary")
    return DailyTable.open(spark, f"{run_dir}/summary").read()


def net_changes_export(
    spark: SparkSession,
    folder: str,
    *,
    since: datetime = datetime(2024, 2, 5, tzinfo=UTC),
) -> DataFrame:
    """Export the net inserts, updates and deletes needed to sync a replica of the active orders."""
    warehouse = Dataset(spark, folder).warehouse
    return exports.export_net_changes(
        warehouse, create_run_folder(spark, "net-changes"), since
    )


def warehouse_bulk_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the warehouse to compressed CSV, then read it back and verify it."""
    export_path = create_run_folder(spark, "export")
    exports.export_csv(Dataset(spark, folder).warehouse, export_path)
    return exports.read_export(spark, export_path)


def topic_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the topic into an archive that keeps only the latest record per key."""
    archive = compaction.archive_topic(
        Dataset(spark, folder).records, create_run_folder(spark, "archive")
    )
    return archive.select(
        "topic_partition",
        "msg_offset",
        decode_utf8("msg_key").alias("key_text"),
        "published_at",
        F.octet_length("msg_value").cast("long").alias("value_bytes"),
        "superseded",
    )


def tiered_retention(
    spark: SparkSession,
    folder: str,
    *,
    today: date = date(2024, 2, 12),
    hot_days: int = 7,
    warm_days: int = 30,
) -> DataFrame:
    """Split changes into hot, warm and cold storage, and return each change with its tier."""
    run_dir = create_run_folder(spark, "tiers")
    tier_paths = {tier: f"{run_dir}/{tier}" for tier in maintenance.TIERS}
    warehouse = Dataset(spark, folder).warehouse
    maintenance.split_into_tiers(warehouse, tier_paths, today, hot_days, warm_days)
    tiered_changes = maintenance.read_tiers(spark, tier_paths)
    return tiered_changes.select(
        "change_id", "tier", "evt_date", "op", "order_id", "amount"
    )


def purge_deleted_history(
    spark: SparkSession,
    folder: str,
    *,
    cutoff: datetime = datetime(2024, 1, 29, tzinfo=UTC),
) -> DataFrame:
    """Return the warehouse after purging the history of orders cancelled before ``cutoff``."""
    run_dir = create_run_folder(spark, "purge")
    warehouse = import_warehouse(
        Dataset(spark, folder).warehouse, f"{run_dir}/warehouse"
    )
    maintenance.purge_deleted_history(warehouse, cutoff, f"{run_dir}/audit")
    return warehouse.read().select(*schemas.LOADED.names)


def user_erasure(
    spark: SparkSession, folder: str, *, users: Collection[str] = (EXAMPLE_USER,)
) -> DataFrame:
    """Erase the users' orders from every table and return deleted and retained counts for each."""
    data = Dataset(spark, folder)
    run_dir = create_run_folder(spark, "erasure")
    source_dfs = {
        "order_documents": data.documents,
        "change_feed": data.feed,
        "topic_records": data.records,
        "staged_events": data.staged,
        "orders_analytics": data.warehouse,
    }
    tables = {
        name: erasure.write_daily_table(name, source_dfs[name], f"{run_dir}/{name}")
        for name in source_dfs
    }
    return erasure.erase_users(tables, users, f"{run_dir}/erasure")


def resync_from_export(
    spark: SparkSession, folder: str, *, exported_at: datetime = EXAMPLE_EXPORT_TIME
) -> DataFrame:
    """Resync a warehouse of all replicated changes and return the corrections with order state."""
    data = Dataset(spark, folder)
    run_dir = create_run_folder(spark, "resync")
    warehouse = open_warehouse(spark, f"{run_dir}/warehouse")
    changes = merge_layer_changes(data.records, data.staged, data.warehouse)
    upsert_changes(warehouse, stamp_and_project(changes))
    publish(
        resync.resync_from_export(warehouse, data.documents, exported_at),
        f"{run_dir}/differing",
    )
    return resync.get_corrections_with_state(warehouse.read(), exported_at)


def change_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Write a lineage table that traces each change across layers and flags altered changes."""
    data = Dataset(spark, folder)
    lineage_df = lineage.build_change_lineage(
        data.feed, data.records, data.staged, data.warehouse
    )
    return publish(
        lineage_df.sortWithinPartitions("change_id"),
        create_run_folder(spark, "lineage"),
    )
