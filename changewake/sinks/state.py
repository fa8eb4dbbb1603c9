"""Append-only keyed state in which each batch writes only the rows it changes.

Each batch appends its rows to a separate folder, and readers select the latest row per key. The
current rows are periodically compacted into a new numbered version, which receives subsequent
batches. Older versions are no longer read. Concurrent writers are not supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changewake import schemas, storage
from changewake.scaling.joins import build_range_filter
from changewake.scaling.keys import max_row_per_key
from changewake.sinks.folders import (
    append_once,
    latest_version,
    publish_version,
    read_batches,
    list_versions,
)

BATCHES_PER_FOLD = 500


@dataclass(frozen=True)
class StateLog:
    """A log whose current row per key is the maximum by ``order``. The last write breaks ties."""

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    order: Sequence[str]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "StateLog":
        metadata = storage.read_json(spark, f"{path}/_state.json")
        if metadata is None:
            raise FileNotFoundError(f"there is no state at {path}")
        return cls(
            spark,
            path,
            **metadata | {"schema": StructType.fromJson(metadata["schema"])},
        )

    @classmethod
    def ensure(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        order: Sequence[str] = (),
    ) -> "StateLog":
        """Open the state log at ``path``, creating an empty one if it does not exist."""
        if not storage.exists(spark, f"{path}/_state.json"):
            if storage.has_data(spark, path):
                raise FileExistsError(
                    f"{path} holds other data; new state needs an empty folder"
                )
            metadata = {
                "schema": schema.toNullable().jsonValue(),
                "key": key,
                "order": order,
            }
            storage.write_json(spark, f"{path}/_state.json", metadata)
        if not list_versions(spark, path):
            publish_version(
                spark, path, lambda temp_path: storage.make_folder(spark, temp_path)
            )
        return cls.open(spark, path)

    def read(self) -> DataFrame:
        return self._current(self._entries())

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys_df``, whose columns are a prefix of the key."""
        candidates_df = self._entries().filter(build_range_filter(keys_df, self.key[0]))
        return self._current(
            candidates_df.join(keys_df.distinct(), keys_df.columns, "left_semi")
        )

    def put(self, rows: DataFrame, batch: str) -> None:
        """Append ``rows``, unless the named batch has already been written."""
        *_, current_version = versions = list_versions(self.spark, self.path)
        if any(
            storage.exists(self.spark, f"{version}/{batch}")
            for version in versions[-2:]
        ):
            return
        batch_index = sum(
            not name.startswith("_")
            for name in storage.list_names(self.spark, current_version)
        )
        append_once(self._as_entries(rows, batch_index), current_version, batch)
        if batch_index >= BATCHES_PER_FOLD:
            compaction_writer = self._as_entries(
                self.read().repartitionByRange(*self.key), 0
            ).write
            publish_version(
                self.spark,
                self.path,
                lambda temp_path: compaction_writer.parquet(f"{temp_path}/folded"),
            )

    def _as_entries(self, rows: DataFrame, turn: int) -> DataFrame:
        """Add the batch index ``turn`` and sort by key so file statistics enable data skipping."""
        entries_df = rows.to(self.schema).withColumn("_turn", F.lit(turn).cast("long"))
        return entries_df.sortWithinPartitions(*self.key)

    def _entries(self) -> DataFrame:
        schema = schemas.struct(self.schema, _turn=schemas.LONG)
        return read_batches(self.spark, latest_version(self.spark, self.path), schema)

    def _current(self, entries_df: DataFrame) -> DataFrame:
        return max_row_per_key(entries_df, self.key, [*self.order, "_turn"]).select(
            self.schema.names
        )
