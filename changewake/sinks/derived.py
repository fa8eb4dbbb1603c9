"""Incremental refresh of derived tables by daily partition."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewake import storage
from changewake.sinks.checksums import find_mismatched_days
from changewake.sinks.table import DailyTable


def refresh_derived(
    source: DailyTable,
    path: str,
    key: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    extra_days: Collection[str] = (),
) -> set[str]:
    """Recompute the days that changed in ``source``, plus ``extra_days``, and return those days.

    Changes are detected by comparing each partition's files with those at the last refresh, so it
    does not matter which job changed the source or whether a previous refresh was interrupted.
    Partitions are recomputed in full, which prevents double counting and drift in sums.
    """
    spark = source.spark
    manifest_path = f"{path}/_source_files.json"
    fingerprints = _partition_fingerprints(source)
    previous_fingerprints = storage.read_json(spark, manifest_path, {})
    stale_days = find_mismatched_days(fingerprints, previous_fingerprints).union(
        extra_days
    )
    derived_df = transform(source.read(stale_days))
    table = DailyTable.ensure(spark, path, derived_df.schema, key, source.day)
    if stale_days:
        table.replace_days(stale_days, derived_df)
        storage.write_json(spark, manifest_path, fingerprints)
    return stale_days


def _partition_fingerprints(table: DailyTable) -> dict[str, str]:
    """Hash each partition's file names. No files are opened, and only the hashes are collected."""
    files_df = table.spark.read.load(table.path, "binaryFile", recursiveFileLookup=True)
    partition_dir, file_name = (
        F.element_at(F.split("path", "/"), index) for index in (-2, -1)
    )
    files_by_day = files_df.groupBy(F.substring_index(partition_dir, "=", -1))
    return dict(files_by_day.agg(F.hex(F.bit_xor(F.xxhash64(file_name)))).collect())
