"""Warehouse maintenance: summary refresh, file compaction, storage tiering and history purging."""

from collections.abc import Collection, Mapping
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewake import storage
from changewake.functions.ids import is_delete
from changewake.functions.times import to_epoch_day, timestamp_literal, utc_date
from changewake.jobs.erasure import require_no_working_copies
from changewake.operators.changes import with_event_time
from changewake.operators.reports import daily_summary
from changewake.scaling.joins import null_safe_join, lookup_join
from changewake.scaling.keys import max_row_per_key
from changewake.schemas import CHANGE_ORDER
from changewake.sinks.checksums import compute_daily_checksums, find_mismatched_days
from changewake.sinks.derived import refresh_derived
from changewake.sinks.folders import publish
from changewake.sinks.table import NULL_PARTITION, DailyTable

# Coldest first, so an ageing row is written to its new tier before it is removed from the old one.
TIERS = ("cold", "warm", "hot")


def refresh_summary(warehouse: DailyTable, path: str) -> set[str]:
    """Refresh the daily summary at ``path`` and return the days that were updated."""
    return refresh_derived(warehouse, path, ["evt_date", "op"], daily_summary)


def compact_warehouse(
    warehouse: DailyTable,
    days: Collection[str] | None = None,
    target_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Compact the small files in the given daily partitions (all by default).

    Partitions already at or below the target file count for their size are skipped. Returns
    ``evt_date, files_before, files_after``.
    """
    warehouse.recover()
    before = storage.materialize(_get_daily_file_stats(warehouse, days))
    target_files = F.ceil(F.col("bytes") / target_bytes)
    partition = F.coalesce(F.col("evt_date").cast("string"), F.lit(NULL_PARTITION))
    if targets := dict(
        before.filter(F.col("files") > target_files)
        .select(partition, target_files)
        .collect()
    ):
        num_files = F.map_from_arrays(
            F.lit(list(targets)), F.lit(list(targets.values()))
        )[partition]
        warehouse.rearrange(set(targets), F.pmod(F.xxhash64("change_id"), num_files))
    after = _get_daily_file_stats(warehouse, days).select(
        "evt_date", F.col("files").alias("files_after")
    )
    counts_before = before.select("evt_date", F.col("files").alias("files_before"))
    return storage.materialize(
        null_safe_join(counts_before, after, ["evt_date"], "inner")
    )


def _get_daily_file_stats(
    warehouse: DailyTable, days: Collection[str] | None
) -> DataFrame:
    stored_days = (
        warehouse.days() if days is None else warehouse.days().intersection(days)
    )
    df = (
        warehouse.read(stored_days)
        if stored_days
        else warehouse.read().filter(F.lit(False))
    )
    files = df.select(
        "evt_date", "_metadata.file_name", "_metadata.file_size"
    ).distinct()
    aggregations = F.count("*").alias("files"), F.sum("file_size").alias("bytes")
    return files.groupBy("evt_date").agg(*aggregations)


def split_into_tiers(
    warehouse: DataFrame,
    locations: Mapping[str, str],
    today: date,
    hot_days: int = 7,
    warm_days: int = 30,
) -> None:
    """Sync each of the ``TIERS`` at ``locations`` to exactly the warehouse rows in its age range.

    Age is measured from the event date, or from the load date for rows without an event time. A
    rerun writes only the days that have changed or moved to another tier.
    """
    dated_df = with_event_time(warehouse).withColumn(
        "age_date", F.coalesce("evt_date", utc_date("loaded_at"))
    )
    checksums_by_tier = {tier: {} for tier in TIERS}
    for day, checksum in compute_daily_checksums(dated_df, F.col("age_date")).items():
        age = to_epoch_day(today) - to_epoch_day(day)
        tier = "hot" if age <= hot_days else "warm" if age <= warm_days else "cold"
        checksums_by_tier[tier][day] = checksum
    for tier in TIERS:
        _sync_tier(locations[tier], dated_df, checksums_by_tier[tier])


def _sync_tier(path: str, df: DataFrame, expected_checksums: dict[str, dict]) -> None:
    spark = df.sparkSession
    checksums_path = f"{path}/_checksums.json"
    table = DailyTable.ensure(spark, path, df.schema, ["change_id"], "age_date")
    stored_checksums = storage.read_json(spark, checksums_path, {})
    if stale_days := find_mismatched_days(expected_checksums, stored_checksums):
        storage.write_json(
            spark,
            checksums_path,
            stored_checksums | dict.fromkeys(stale_days, "being written"),
        )
        event_filter, age_filter = (
            F.col(name).cast("string").isin(stale_days & expected_checksums.keys())
            for name in ("evt_date", "age_date")
        )
        # The age filter selects the rows; the event filter only enables partition pruning.
        table.replace_days(
            stale_days,
            df.filter(F.coalesce(event_filter, F.lit(True))).filter(age_filter),
        )
        storage.write_json(spark, checksums_path, expected_checksums)


def read_tiers(spark: SparkSession, locations: Mapping[str, str]) -> DataFrame:
    """Return the union of all tiers. Filtering on ``tier`` prunes the other locations."""
    tier_dfs = [
        DailyTable.open(spark, locations[name]).read().withColumn("tier", F.lit(name))
        for name in TIERS
    ]
    return reduce(DataFrame.unionByName, tier_dfs)


def purge_deleted_history(
    warehouse: DailyTable, cutoff: datetime, audit_folder: str
) -> DataFrame:
    """Purge the history of orders deleted before ``cutoff`` and return the audit records.

    The final delete is kept as a tombstone, so a late-arriving change cannot restore the order. The
    audit is written before anything is deleted, and only affected partitions are rewritten. The job
    fails at the end if a crashed writer has left rows behind in the table's folder.
    """
    warehouse.recover()
    warehouse_df = warehouse.read()
    changes = warehouse_df.select("order_id", *CHANGE_ORDER, "op")
    orders_to_purge = (
        max_row_per_key(
            changes, ["order_id"], CHANGE_ORDER, removed_rows=F.count("*") - 1
        )
        .filter(
            is_delete()
            & (F.col("evt_time") < timestamp_literal(cutoff))
            & (F.col("removed_rows") > 0)
        )
        .select(
            "order_id",
            F.col("change_id").alias("tombstone_id"),
            F.col("evt_time").alias("deleted_at"),
            "removed_rows",
        )
    )
    audit = publish(orders_to_purge, audit_folder)
    histories = lookup_join(warehouse_df, audit, ["order_id"], "inner")
    warehouse.delete(histories.filter("change_id != tombstone_id"))
    require_no_working_copies(warehouse)
    return audit
