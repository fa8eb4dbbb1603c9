"""Atomic folder writes that never overwrite existing output."""

import logging
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changewake import storage

log = logging.getLogger(__name__)

_VERSION_PATTERN = re.compile(r"v\d{8}")


@contextmanager
def atomic_folder(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield a hidden temporary path and rename it to ``parent/name`` if the block succeeds."""
    temp_folder = storage.DraftFolder(spark, f"{parent}/_drafts")
    try:
        yield temp_folder.path
        storage.rename(spark, temp_folder.path, f"{parent}/{name}")
        log.info("published %s/%s", parent, name)
    finally:
        temp_folder.discard()


def append_once(df: DataFrame, folder: str, batch: str) -> None:
    """Append ``df`` to a folder as the named batch, unless that batch already exists."""
    spark = df.sparkSession
    if not storage.exists(spark, f"{folder}/{batch}"):
        with atomic_folder(spark, folder, batch) as temp_path:
            df.write.parquet(temp_path)


def read_batches(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read all committed batches in a folder."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(folder)


def _list_version_names(spark: SparkSession, folder: str) -> list[str]:
    return [
        name
        for name in storage.list_names(spark, folder)
        if _VERSION_PATTERN.fullmatch(name)
    ]


def list_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of a folder's published versions, oldest first."""
    return [f"{folder}/{name}" for name in _list_version_names(spark, folder)]


def latest_version(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest published version."""
    versions = list_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    return versions[-1]


def publish_version(
    spark: SparkSession, folder: str, write_fn: Callable[[str], object]
) -> str:
    """Write the folder's next numbered version with ``write_fn`` and return its path.

    Previous versions remain readable until the storage retention policy removes them.
    """
    next_version = (
        max((int(name[1:]) for name in _list_version_names(spark, folder)), default=0)
        + 1
    )
    name = f"v{next_version:08d}"
    with atomic_folder(spark, folder, name) as temp_path:
        write_fn(temp_path)
    return f"{folder}/{name}"


def publish(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the folder's next version and return a DataFrame that reads it back."""
    spark = df.sparkSession
    path = publish_version(spark, folder, df.write.parquet)
    return spark.read.schema(df.schema).parquet(path)
