"""Upserts into Parquet tables partitioned by day.

Rows with new keys are appended. Only partitions that contain an updated key are rewritten, using
Spark's dynamic partition overwrite. The overwrite is not atomic, so its input is first staged under
``_redo``, letting the next writer complete it after a failure. Concurrent writers are unsupported.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changewake import storage
from changewake.functions.times import to_epoch_day
from changewake.scaling.joins import build_range_filter
from changewake.session import create_literal_df

log = logging.getLogger(__name__)

# Spark's partition value for rows with a null day. Other values are formatted as yyyy-MM-dd.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Resolver = Callable[[DataFrame, DataFrame], DataFrame]
"""Takes the matched existing rows and the incoming changes, and returns the rows to keep."""


@dataclass
class DailyTable:
    """A Parquet table partitioned by the date column ``day``."""

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    day: str

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return storage.exists(spark, f"{path}/_table.json")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "DailyTable":
        """Open an existing table using the metadata stored in its folder."""
        metadata = storage.read_json(spark, f"{path}/_table.json")
        if metadata is None:
            raise FileNotFoundError(f"there is no table at {path}")
        return cls(
            spark,
            path,
            StructType.fromJson(metadata["schema"]),
            metadata["key"],
            metadata["day"],
        )

    @classmethod
    def ensure(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        day: str,
    ) -> "DailyTable":
        """Open a table for writing, creating it if needed and adding any missing columns.

        Schema evolution does not rewrite data; new columns are null for existing rows.
        """
        existing_fields = []
        if cls.exists(spark, path):
            existing_table = cls.open(spark, path)
            if (list(existing_table.key), existing_table.day) != (list(key), day):
                raise ValueError(
                    f"{path} is keyed by {existing_table.key} and split by {existing_table.day}"
                )
            existing_fields = existing_table.schema.fields
        elif storage.has_data(spark, path):
            raise FileExistsError(
                f"{path} holds other data; a new table needs an empty folder"
            )
        existing_names = {field.name for field in existing_fields}
        new_fields = [
            field for field in schema.toNullable() if field.name not in existing_names
        ]
        table = cls(
            spark, path, StructType(existing_fields + new_fields), list(key), day
        )
        if new_fields:
            metadata = {
                "schema": table.schema.jsonValue(),
                "key": table.key,
                "day": day,
            }
            storage.write_json(spark, f"{path}/_table.json", metadata)
        table.recover()
        return table

    def days(self) -> set[str]:
        """Return the table's partition values."""
        return self._days_in(self.path)

    def days_between(self, start_day: int, end_day: int) -> set[str]:
        """Return the partition values between two epoch days (see ``to_epoch_day``), inclusive."""
        return {
            day
            for day in self.days() - {NULL_PARTITION}
            if start_day <= to_epoch_day(day) <= end_day
        }

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only ``days`` without listing files in other partitions."""
        if days is None:
            return (
                self.spark.read.schema(self.schema)
                .parquet(self.path)
                .select(*self.schema.names)
            )
        return self._read_days(self.path, self.days().intersection(days))

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the existing rows whose key appears in ``df``, which is read twice.

        Change IDs and document keys increase over time and files are sorted by them, so filtering
        on a batch's key ranges skips most of a large table using file statistics alone.
        """
        candidates_df = self.read().filter(build_range_filter(df, self.key[0]))
        return candidates_df.join(df.select(*self.key), self.key, "left_semi")

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for duplicate keys."""
        self._writer(self._clustered(df)).mode("append").parquet(self.path)

    def merge(self, changes_df: DataFrame, resolver: Resolver) -> None:
        """Replace the existing rows that match ``changes_df`` by key with ``resolver``'s output.

        ``changes_df`` must have one row per key. Keys that ``resolver`` omits are deleted.
        """
        self.recover()
        if not self.days():
            self.append(resolver(self.read([]), changes_df))
            return
        with storage.cached(changes_df):
            affected_days = self.days_of(self.matching(changes_df))
            matched_df = self.read(affected_days).join(
                changes_df.select(*self.key), self.key, "left_semi"
            )
            self._rewrite(affected_days, changes_df, resolver(matched_df, changes_df))

    def upsert(self, changes_df: DataFrame, newest_by: Sequence[str] = ()) -> None:
        """Insert or update rows by key. Columns missing from ``changes_df`` keep their values.

        With ``newest_by``, only a newer row replaces an existing one and rewrites its partition.
        """
        self.recover()
        missing_columns = [
            name for name in self.schema.names if name not in changes_df.columns
        ]
        if not self.days() or not (newest_by or missing_columns):
            self.merge(changes_df, lambda _existing_df, incoming_df: incoming_df)
            return
        sort_key = F.struct(*newest_by) if newest_by else F.lit(None).cast("int")
        with storage.cached(changes_df):
            existing_df = self.matching(changes_df).select(
                *self.key,
                *missing_columns,
                F.struct(sort_key.alias("rank"), self.day).alias("_stored"),
            )
            is_newer = F.coalesce(sort_key > F.col("_stored.rank"), F.lit(True))
            with storage.cached(
                changes_df.join(existing_df, self.key, "left").filter(is_newer)
            ) as upserts_df:
                affected_days = self.days_of(
                    upserts_df.filter("_stored IS NOT NULL").select("_stored.*")
                )
                self._rewrite(affected_days, upserts_df, upserts_df.drop("_stored"))

    def delete(self, deletes_df: DataFrame) -> None:
        """Delete the given rows, which must have been read from this table."""
        self.recover()
        with storage.cached(deletes_df.select(*self.key, self.day)) as keys_df:
            self._rewrite(self.days_of(keys_df), keys_df, self.read([]))

    def replace_days(self, days: Collection[str], df: DataFrame) -> None:
        """Delete the existing rows in ``days`` and write ``df``, which may read from this table."""
        self.recover()
        if replaced_days := self.days().intersection(days):
            self._replace(replaced_days, self._clustered(df))
        else:
            self.append(df)

    def rearrange(self, days: set[str], partition_expr: Column) -> None:
        """Rewrite ``days`` with one file per ``partition_expr`` value, validating the row count."""
        df = self.read(days)
        self._replace(days, df.repartition(self.day, partition_expr), df.count())

    def recover(self) -> None:
        """Reload the schema and complete any interrupted rewrite left by a previous writer.

        The staged files are moved into the table, so no duplicate copy of a row remains.
        """
        self.schema = self.open(self.spark, self.path).schema
        for name in storage.list_names(self.spark, f"{self.path}/_redo"):
            redo_path = f"{self.path}/_redo/{name}"
            if pending_days := storage.read_json(
                self.spark, f"{redo_path}/_pending.json"
            ):
                log.warning("finishing the interrupted rewrite in %s", redo_path)
                if not storage.exists(self.spark, f"{redo_path}/_emptied.json"):
                    self._empty(pending_days)
                    storage.write_json(self.spark, f"{redo_path}/_emptied.json", True)
                self._take_over(redo_path, self._days_in(redo_path))

    def days_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``."""
        partition_value = F.coalesce(
            F.col(self.day).cast("string"), F.lit(NULL_PARTITION)
        )
        return {row[0] for row in df.select(partition_value).distinct().collect()}

    def _rewrite(
        self, days: set[str], deletes_df: DataFrame, inserts_df: DataFrame
    ) -> None:
        unchanged_df = self.read(days).join(
            deletes_df.select(*self.key), self.key, "left_anti"
        )
        self.replace_days(
            days, unchanged_df.unionByName(inserts_df, allowMissingColumns=True)
        )

    def _replace(
        self, days: set[str], df: DataFrame, expected_count: int | None = None
    ) -> None:
        redo_folder = storage.DraftFolder(self.spark, f"{self.path}/_redo")
        try:
            self._writer(df).parquet(redo_folder.path)
            if expected_count is not None:
                staged_count = self._read_days(
                    redo_folder.path, self._days_in(redo_folder.path)
                ).count()
                if staged_count != expected_count:
                    raise RuntimeError(
                        f"{self.path} would get {staged_count} rows for {expected_count}"
                    )
        except Exception:
            redo_folder.discard()
            raise
        storage.write_json(
            self.spark, f"{redo_folder.path}/_pending.json", sorted(days)
        )
        self._apply(redo_folder.path, days)
        redo_folder.discard()
        log.info("rewrote %d days of %s", len(days), self.path)

    def _apply(self, redo_path: str, replaced_days: set[str]) -> None:
        staged_days = self._days_in(redo_path)
        if staged_days & replaced_days:
            writer = self._writer(
                self._read_days(redo_path, staged_days & replaced_days)
            ).mode("overwrite")
            writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)
        # Dynamic overwrite skips partitions that receive no rows, so truncate them explicitly.
        self._empty(replaced_days - staged_days)
        self._take_over(redo_path, staged_days - replaced_days)

    def _empty(self, days: Collection[str]) -> None:
        for day in days:
            writer = self._writer(self.read([])).option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(f"{self.path}/{self.day}={day}", mode="overwrite")

    def _take_over(self, redo_path: str, days: set[str]) -> None:
        storage.move_partitions(
            self.spark, redo_path, self.path, (f"{self.day}={day}" for day in days)
        )
        storage.write_json(self.spark, f"{redo_path}/_pending.json", [])

    def _days_in(self, folder: str) -> set[str]:
        return storage.partition_values(self.spark, folder, self.day)

    def _read_days(self, folder: str, days: Collection[str]) -> DataFrame:
        paths = [f"{folder}/{self.day}={day}" for day in sorted(days)]
        if not paths:
            return create_literal_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", folder)
        return reader.parquet(*paths).select(*self.schema.names)

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by day to avoid small files. Unlike repartitioning, this splits large days."""
        null_columns = {
            name: F.lit(None) for name in self.schema.names if name not in df.columns
        }
        return df.withColumns(null_columns).to(self.schema).hint("rebalance", self.day)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a partitioned writer, sorting by key so file statistics enable data skipping."""
        return df.sortWithinPartitions(self.day, *self.key).write.partitionBy(self.day)
