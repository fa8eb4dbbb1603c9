"""Erase a user's orders from every store, including stores without a user ID column."""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewake import schemas, storage
from changewake.functions.ids import is_blank
from changewake.functions.times import utc_date
from changewake.operators.capture import identify_changes
from changewake.operators.ingest import open_records
from changewake.scaling.joins import lookup_join
from changewake.session import create_literal_df
from changewake.sinks.folders import atomic_folder
from changewake.sinks.table import DailyTable

AUDIT = schemas.struct(
    table_name=schemas.STRING, erased_rows=schemas.LONG, kept_rows=schemas.LONG
)


class IncompleteErasureError(RuntimeError):
    """Raised when rows targeted for erasure may remain in a table or its temporary files."""


class StoreLayout(NamedTuple):
    """A store's timestamp, order key and user ID columns, and the function that parses its rows."""

    clock: str
    keys: Sequence[str]
    user: str | None = None
    open: Callable[[DataFrame], DataFrame] = lambda df: df


STORE_LAYOUTS = {
    "order_documents": StoreLayout("last_updated", ["doc_id"], "user_id"),
    "change_feed": StoreLayout(
        "captured_at", ["order_id"], "full_document.user_id", identify_changes
    ),
    "topic_records": StoreLayout(
        "published_at", ["key_text", "order_id"], "payload.user_id", open_records
    ),
    "staged_events": StoreLayout("processed_at", ["order_id"]),
    "orders_analytics": StoreLayout("loaded_at", ["order_id"]),
}


def write_daily_table(name: str, df: DataFrame, path: str) -> DailyTable:
    """Write a store listed in ``STORE_LAYOUTS`` as a date-partitioned table.

    This lets an erasure rewrite only the affected partitions.
    """
    dated_df = df.withColumn("stored_date", utc_date(STORE_LAYOUTS[name].clock))
    key_columns = df.columns[:1]
    table = DailyTable.ensure(
        df.sparkSession, path, dated_df.schema, key_columns, "stored_date"
    )
    table.append(dated_df)
    return table


def erase_users(
    stores: Mapping[str, DailyTable], user_ids: Collection[str], folder: str
) -> DataFrame:
    """Erase rows that match ``user_ids`` or share a key with a match, and return the audit counts.

    Use a separate ``folder`` per request. The hashed keys to erase are saved there first, so an
    interrupted run resumes with the same keys even after the rows with the user ID are deleted.
    The audit record is written last, once no matching rows or temporary copies remain.
    """
    spark = next(iter(stores.values())).spark
    for table in stores.values():
        table.recover()
    if not storage.exists(spark, f"{folder}/request"):
        with atomic_folder(spark, folder, "request") as tmp_path:
            _find_erasure_keys(stores, user_ids).write.parquet(f"{tmp_path}/keys")
            row_counts = {name: table.read().count() for name, table in stores.items()}
            storage.write_json(spark, f"{tmp_path}/rows.json", row_counts)
    erasure_keys_df = spark.read.parquet(f"{folder}/request/keys")
    initial_counts = storage.read_json(spark, f"{folder}/request/rows.json")
    audit_rows = []
    for name, table in stores.items():
        retained_count = _erase_from_table(
            table, STORE_LAYOUTS[name], user_ids, erasure_keys_df
        )
        audit_rows.append(
            dict(
                zip(
                    AUDIT.names,
                    (name, initial_counts[name] - retained_count, retained_count),
                )
            )
        )
    storage.write_json(spark, f"{folder}/audit.json", audit_rows)
    return create_literal_df(spark, audit_rows, AUDIT)


def _find_erasure_keys(
    stores: Mapping[str, DailyTable], user_ids: Collection[str]
) -> DataFrame:
    key_dfs = [
        layout.open(stores[name].read())
        .filter(F.col(layout.user).isin(*user_ids))
        .select(F.explode(F.array(*layout.keys)).alias("key"))
        for name, layout in STORE_LAYOUTS.items()
        if layout.user and name in stores
    ]
    keys_df = reduce(DataFrame.union, key_dfs).filter(~is_blank("key")).distinct()
    return keys_df.select(
        F.sha2("key", 256).alias("key_hash"), F.lit(True).alias("listed")
    )


def _erase_from_table(
    table: DailyTable,
    layout: StoreLayout,
    user_ids: Collection[str],
    erasure_keys_df: DataFrame,
) -> int:
    """Rewrite the affected partitions without the matching rows and return the new row count."""

    def flag_for_erasure(df: DataFrame) -> DataFrame:
        matches_user = (
            F.col(layout.user).isin(*user_ids) if layout.user else F.lit(False)
        )
        df = layout.open(df).withColumn("due", F.coalesce(matches_user, F.lit(False)))
        for key in layout.keys:
            hashed_df = df.withColumn("key_hash", F.sha2(key, 256))
            df = lookup_join(hashed_df, erasure_keys_df, ["key_hash"], "left")
            df = df.withColumn("due", F.greatest("due", "listed")).drop("listed")
        return df

    if affected_days := table.days_of(flag_for_erasure(table.read()).filter("due")):
        table.replace_days(
            affected_days, flag_for_erasure(table.read(affected_days)).filter("NOT due")
        )
    retained_count, flagged_count = (
        flag_for_erasure(table.read()).agg(F.count("*"), F.count_if("due")).first()
    )
    if flagged_count:
        raise IncompleteErasureError(f"{table.path} still has {flagged_count} due rows")
    require_no_working_copies(table)
    return retained_count


def require_no_working_copies(table: DailyTable) -> None:
    """Raise if a crashed writer left hidden Parquet files, which may contain erased rows."""
    if hidden_entries := storage.list_hidden_parquet_entries(table.spark, table.path):
        raise IncompleteErasureError(
            f"erased rows may remain in {hidden_entries}; remove these and rerun"
        )
