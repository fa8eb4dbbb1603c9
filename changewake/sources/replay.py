"""Replay stored rows as a stream to backfill a streaming job's output."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewake import storage
from changewake.session import temporary_settings

DEFAULT_PERIODS = 3

# Tasks read whole row groups, so small row groups let a period with few files use every core.
ROWS_PER_GROUP = 50_000

MAX_FILES_PER_BATCH = 10_000

# A backlog batch may be a single small file. Spark can only split it across tasks if it has many
# row groups and is larger than the file open cost (4 MB by default).
GROUPS_PER_BACKLOG_FILE = 20
_SMALL_FILE_SPLIT_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}


def replay(
    rows: DataFrame, period: Column, periods: Iterable[int] | None = None
) -> Iterator[str]:
    """Copy the rows unchanged into a streaming input folder, one ``period`` value at a time.

    Yields the folder after each of ``periods``, which defaults to all non-empty periods, and always
    yields at least once. A job that drains the folder on each yield sees one batch per period and
    restarts from its checkpoint between batches. The rows are scanned once without a shuffle, and
    the temporary copy is deleted at the end.
    """
    spark = rows.sparkSession
    with storage.temporary_folder(spark, "replay") as temp_dir:
        pending_dir = f"{temp_dir}/waiting"
        input_dir = f"{temp_dir}/inbox"
        writer = rows.withColumn("period", period.cast("long")).write.partitionBy(
            "period"
        )
        writer.option("parquet.block.row.count.limit", ROWS_PER_GROUP).parquet(
            pending_dir
        )
        storage.make_folder(spark, input_dir)
        non_empty_periods = sorted(
            map(int, storage.partition_values(spark, pending_dir, "period"))
        )
        for period_id in periods or non_empty_periods or [0]:
            if period_id in non_empty_periods:
                storage.rename(
                    spark,
                    f"{pending_dir}/period={period_id}",
                    f"{input_dir}/{period_id}",
                )
            yield input_dir


def replay_by_timestamp(
    rows: DataFrame, timestamp_col: str, periods: int = DEFAULT_PERIODS
) -> Iterator[str]:
    """Run ``replay`` with periods split at timestamp quantiles. Equal timestamps share a period."""
    micros = F.unix_micros(timestamp_col)
    probabilities = [i / periods for i in range(1, periods)]
    boundaries = rows.select(micros.alias(timestamp_col)).approxQuantile(
        timestamp_col, probabilities, 0.01
    )
    period = sum(
        (F.when(micros > boundary, 1).otherwise(0) for boundary in boundaries), F.lit(0)
    )
    return replay(rows, period, range(periods))


@contextmanager
def as_backlog(rows: DataFrame, max_rows: int) -> Iterator[tuple[str, int]]:
    """Yield a folder containing all rows and a file limit that caps a batch at ``max_rows``.

    Inside the ``with`` block, the session splits each file across multiple tasks.
    """
    spark = rows.sparkSession
    files_per_batch = min(max_rows // ROWS_PER_GROUP + 1, MAX_FILES_PER_BATCH)
    rows_per_file = max_rows // files_per_batch
    rows_per_group = max(rows_per_file // GROUPS_PER_BACKLOG_FILE, 1)
    with storage.temporary_folder(spark, "backlog") as folder:
        writer = rows.write.option("maxRecordsPerFile", rows_per_file)
        writer.option("parquet.block.row.count.limit", rows_per_group).parquet(folder)
        with temporary_settings(spark, _SMALL_FILE_SPLIT_SETTINGS):
            yield folder, files_per_batch
