"""Compaction jobs that reduce storage and read costs for the topic and the stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewake import storage
from changewake.functions.amounts import finite_sum
from changewake.functions.times import utc_date
from changewake.operators.topic_health import compact_records
from changewake.session import temporary_settings
from changewake.sinks.checksums import compute_daily_checksums
from changewake.sinks.folders import atomic_folder, publish_version, read_batches
from changewake.sources.stage import read_stage, stream_stage
from changewake.streaming.runner import start_foreach_batch

TARGET_FILE_BYTES = 256 * 2**20


class CompactionMismatchError(RuntimeError):
    """Raised when the compacted files do not contain the same rows as the source files."""


def archive_topic(records: DataFrame, folder: str) -> DataFrame:
    """Archive the latest record per key byte for byte, by topic partition and in offset order."""
    sort_columns = ["topic_partition", "msg_offset"]
    latest_df = compact_records(records)
    sorted_df = latest_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    spark = records.sparkSession
    path = publish_version(
        spark, folder, sorted_df.write.partitionBy("topic_partition").parquet
    )
    return spark.read.schema(latest_df.schema).parquet(path)


def compact_stage(
    spark: SparkSession,
    stage: str,
    compacted: str,
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact newly staged files into a few large files per processing date in ``compacted``.

    ``compacted`` is a plain Parquet folder that replaces the stage for historical reads. Files are
    moved into it only after their row counts and checksums are verified, and an interrupted run is
    completed by the next. The stage is left intact because a loader may still need it.
    """
    if not storage.has_data(spark, stage):
        storage.make_folder(spark, compacted)
        return
    date_col = utc_date("processed_at")
    verified_path = f"{compacted}/_verified"
    size_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes)}

    def compact_batch(batch_df: DataFrame, batch_name: str) -> None:
        if not storage.exists(spark, f"{verified_path}/{batch_name}"):
            rebalanced_df = batch_df.withColumn("processed_date", date_col).hint(
                "rebalance", "processed_date"
            )
            with atomic_folder(spark, verified_path, batch_name) as tmp_path:
                with temporary_settings(batch_df.sparkSession, size_conf):
                    rebalanced_df.write.partitionBy("processed_date").parquet(tmp_path)
                written_df = read_batches(spark, tmp_path, batch_df.schema)
                if compute_daily_checksums(
                    written_df, date_col
                ) != compute_daily_checksums(batch_df, date_col):
                    raise CompactionMismatchError(
                        f"compacting {stage} would have changed its rows"
                    )
        partitions = [
            name
            for name in storage.list_names(spark, f"{verified_path}/{batch_name}")
            if "=" in name
        ]
        storage.move_partitions(
            spark, f"{verified_path}/{batch_name}", compacted, partitions
        )

    # Infer the schema from the files to preserve any extra columns in the stage.
    schema = spark.read.parquet(
        stage, mergeSchema=True, recursiveFileLookup=True
    ).schema
    staged_df = stream_stage(spark, stage, schema)
    start_foreach_batch(
        staged_df, compact_batch, f"{compacted}/_checkpoint"
    ).awaitTermination()


def describe_stage(spark: SparkSession, stage: str) -> DataFrame:
    """Return the stage's row statistics and file count per processing date."""
    return (
        read_stage(spark, stage)
        .select("*", F.xxhash64("_metadata.file_path").alias("file"))
        .groupBy(utc_date("processed_at").alias("processed_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("change_id").alias("distinct_changes"),
            F.count_if(F.col("amount").isNull()).alias("null_amounts"),
            finite_sum("amount").alias("total_amount"),
            F.min("processed_at").alias("first_processed_at"),
            F.max("processed_at").alias("last_processed_at"),
            F.count_distinct("file").alias("file_count"),
        )
    )
