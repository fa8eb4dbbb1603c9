"""File sources for Structured Streaming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# By default, Spark ignores newly arrived files whose modification time is over a week old.
UNLIMITED_FILE_AGE = "36500d"


def stream_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Recursively stream each file in ``folder`` once, with at most ``max_files`` per micro-batch.

    If a streaming query writes to the folder, only its committed files are read.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
    )
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.format(file_format).load(folder)
