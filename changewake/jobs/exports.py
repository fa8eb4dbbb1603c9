"""Full and incremental exports of the warehouse for downstream systems."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from changewake import schemas, storage
from changewake.functions.times import EPOCH, as_utc, from_micros, to_micros, utc_date
from changewake.operators.state import compute_net_changes
from changewake.sinks.checksums import compute_daily_checksums, find_mismatched_days
from changewake.sinks.folders import atomic_folder

MANIFEST = "_manifest.json"

# RFC 4180 quoting. Null is an empty field and an empty string is "", as bulk loaders expect.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class ExportMismatchError(RuntimeError):
    """Raised when an export's manifest is missing or does not match its files."""


def export_csv(warehouse: DataFrame, folder: str) -> None:
    """Write gzip CSV files partitioned by load date to a new folder, followed by a manifest.

    The manifest's row counts and checksums come from the warehouse rather than the files, so
    ``read_export`` validates the export end to end. An export without a manifest is incomplete.
    """
    df = warehouse.withColumn("load_date", utc_date("loaded_at"))
    writer = df.hint("rebalance", "load_date").write.partitionBy("load_date")
    writer.options(**CSV_OPTIONS, compression="gzip").csv(folder)
    checksums = compute_daily_checksums(df, F.col("load_date"))
    manifest = {
        "schema": warehouse.schema.jsonValue(),
        "csv": CSV_OPTIONS,
        "days": checksums,
    }
    storage.write_json(warehouse.sparkSession, f"{folder}/{MANIFEST}", manifest)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export, validating each day's row count and checksum against the manifest."""
    manifest = storage.read_json(spark, f"{folder}/{MANIFEST}")
    if manifest is None:
        raise ExportMismatchError(f"{folder} has no manifest")
    schema = schemas.struct(
        StructType.fromJson(manifest["schema"]), load_date=DateType()
    )
    # Strings equal to nullValue are read as null even when quoted, so use one that cannot occur.
    options = manifest["csv"] | {"multiLine": "true", "nullValue": uuid.uuid4().hex}
    df = spark.read.schema(schema).options(**options).csv(folder)
    if mismatched := find_mismatched_days(
        compute_daily_checksums(df, F.col("load_date")), manifest["days"]
    ):
        raise ExportMismatchError(
            f"{folder} differs from its manifest on {sorted(mismatched)}"
        )
    return df.drop("load_date")


def export_net_changes(
    warehouse: DataFrame, folder: str, initial_watermark: datetime = EPOCH
) -> DataFrame:
    """Write the net changes to live orders since the last export, and return the written rows.

    The watermark advances only after the change set is committed; if none is stored yet, the export
    starts at ``initial_watermark``. Run this between loads, so that no row with an earlier
    ``loaded_at`` is still in flight.
    """
    spark = warehouse.sparkSession
    watermark_path = f"{folder}/_position.json"
    watermark = storage.read_json(
        spark, watermark_path, to_micros(as_utc(initial_watermark) - EPOCH)
    )
    changes = compute_net_changes(warehouse, from_micros(watermark))
    name = f"since-{from_micros(watermark):%Y%m%dT%H%M%S.%f}"
    if not storage.exists(spark, f"{folder}/{name}"):
        max_loaded_at = warehouse.agg(F.unix_micros(F.max("loaded_at"))).first()[0]
        if max_loaded_at is None or max_loaded_at < watermark:
            return changes.filter(F.lit(False))
        with atomic_folder(spark, folder, name) as staging_path:
            changes.write.parquet(staging_path)
            storage.write_json(spark, f"{staging_path}/_until.json", max_loaded_at + 1)
    storage.write_json(
        spark, watermark_path, storage.read_json(spark, f"{folder}/{name}/_until.json")
    )
    return spark.read.schema(changes.schema).parquet(f"{folder}/{name}")
