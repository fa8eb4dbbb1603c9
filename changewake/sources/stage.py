"""Readers for the staging area, which holds validated changes waiting to be loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changewake import schemas
from changewake.sinks.folders import read_batches
from changewake.sources.files import stream_folder


def stream_stage(
    spark: SparkSession,
    stage: str,
    schema: StructType = schemas.STAGED,
    max_files: int | None = None,
) -> DataFrame:
    """Stream the committed files in the staging area, reading each file once."""
    return stream_folder(spark, stage, schema, max_files=max_files)


def read_stage(
    spark: SparkSession, stage: str, schema: StructType = schemas.STAGED
) -> DataFrame:
    """Read all committed rows from a staging area, compacted or not."""
    return read_batches(spark, stage, schema)
