"""Utilities for folders and small JSON files on any Hadoop-compatible file system."""

import json
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession

from changewake.session import temporary_settings

# Let AQE coalesce a cached plan's partitions by data size instead of keeping the shuffle count.
_ADAPTIVE_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def _hadoop_fs_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _get_fs_and_path(spark: SparkSession, path: str):
    location = _hadoop_fs_class(spark, "Path")(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def exists(spark: SparkSession, path: str) -> bool:
    fs, location = _get_fs_and_path(spark, path)
    return fs.exists(location)


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on a local disk or mount, rather than HDFS or an object store."""
    fs, _ = _get_fs_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def make_folder(spark: SparkSession, path: str) -> None:
    fs, location = _get_fs_and_path(spark, path)
    fs.mkdirs(location)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, location = _get_fs_and_path(spark, folder)
    if not fs.exists(location):
        return []
    # Fetch all paths as one string, since a Py4J call takes far longer than listing an entry.
    paths = _hadoop_fs_class(spark, "FileUtil").stat2Paths(fs.listStatus(location))
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def has_data(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has any entry that Spark's readers do not treat as hidden."""
    return any(not name.startswith((".", "_")) for name in list_names(spark, folder))


def partition_values(spark: SparkSession, folder: str, column: str) -> set[str]:
    """Return the partition values of a folder written with ``partitionBy(column)``."""
    name_parts = (name.partition("=") for name in list_names(spark, folder))
    return {value for name, _, value in name_parts if name == column}


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder, failing if the target already exists."""
    fs, location = _get_fs_and_path(spark, target)
    if fs.exists(location):
        raise FileExistsError(target)
    if not fs.rename(_hadoop_fs_class(spark, "Path")(source), location):
        raise OSError(f"could not rename {source} to {target}")


def move_partitions(
    spark: SparkSession, source: str, target: str, names: Iterable[str]
) -> None:
    """Move the given partitions' data files into a table. A retry resumes an interrupted move."""
    for partition in names:
        make_folder(spark, f"{target}/{partition}")
        for name in list_names(spark, f"{source}/{partition}"):
            if name.endswith(".parquet"):
                rename(
                    spark,
                    f"{source}/{partition}/{name}",
                    f"{target}/{partition}/{name}",
                )


def list_hidden_parquet_entries(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's hidden entries that contain Parquet data, which Spark's readers skip."""

    def contains_parquet(path: str) -> bool:
        fs, location = _get_fs_and_path(spark, path)
        if not fs.getFileStatus(location).isDirectory():
            return path.endswith(".parquet")
        return any(
            contains_parquet(f"{path}/{name}") for name in list_names(spark, path)
        )

    hidden_names = (
        name for name in list_names(spark, folder) if name.startswith((".", "_"))
    )
    return [
        path for name in hidden_names if contains_parquet(path := f"{folder}/{name}")
    ]


def modified_ms(spark: SparkSession, path: str) -> int:
    fs, location = _get_fs_and_path(spark, path)
    return fs.getFileStatus(location).getModificationTime()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, location = _get_fs_and_path(spark, path)
    stream = fs.open(location)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str, default: Any = None) -> Any:
    """Read a value written by ``write_json``, or return ``default`` if ``path`` does not exist."""
    return json.loads(read_bytes(spark, path)) if exists(spark, path) else default


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small value as JSON atomically, by renaming a temporary file into place."""
    fs, location = _get_fs_and_path(spark, path)
    if is_instance_of(
        spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"
    ):
        # Skip the checksum file, which cannot be replaced atomically together with the JSON file.
        fs = fs.getRawFileSystem()
    temp_path = _hadoop_fs_class(spark, "Path")(
        location.getParent(), f".{uuid.uuid4().hex}.tmp"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, location):
        _rename_with_overwrite(spark, fs, temp_path, location)


def _rename_with_overwrite(spark: SparkSession, fs, draft, location) -> None:
    """Rename over an existing path on file systems such as HDFS, where a plain rename fails."""
    rename_option = _hadoop_fs_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_option, 1)
    options[0] = rename_option.OVERWRITE
    file_context = _hadoop_fs_class(spark, "FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    file_context.rename(draft, location, options)


class DraftFolder:
    """A new, uniquely named folder that is safe to delete because it has no pre-existing data."""

    def __init__(self, spark: SparkSession, parent: str, label: str = "draft"):
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"
        self._fs, self._location = _get_fs_and_path(spark, self.path)

    def discard(self) -> None:
        self._fs.delete(self._location, True)

    def discard_at_exit(self) -> None:
        self._fs.mkdirs(self._location)
        self._fs.deleteOnExit(self._location)


def shared_root(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="changewake-"))
    return sc.getCheckpointDir()


def create_run_folder(spark: SparkSession, label: str) -> str:
    """Return a new shared folder path for a run's output, retained after the application exits."""
    return DraftFolder(spark, shared_root(spark), label).path


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared folder for intermediate data, deleted when the application exits."""
    draft = DraftFolder(spark, shared_root(spark), label)
    draft.discard_at_exit()
    return draft.path


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new shared folder path and delete the folder when the ``with`` block exits."""
    draft = DraftFolder(spark, shared_root(spark), label)
    try:
        yield draft.path
    finally:
        draft.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage so that a plan can reuse them without recomputation.

    Unlike a cache, the copy survives executor loss, and later scans benefit from column pruning.
    """
    return IterationCheckpoint().replace(rows)


class IterationCheckpoint:
    """Checkpoint for iterative jobs that keeps only the latest result in shared storage."""

    def __init__(self) -> None:
        self._draft: DraftFolder | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` before deleting the previous checkpoint, which they may depend on."""
        spark = rows.sparkSession
        previous, self._draft = self._draft, DraftFolder(
            spark, shared_root(spark), "intermediate"
        )
        self._draft.discard_at_exit()
        rows.write.parquet(f"{self._draft.path}/rows")
        if previous:
            previous.discard()
        return spark.read.schema(rows.schema).parquet(f"{self._draft.path}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost cache blocks are recomputed."""
    if rows.is_cached:
        yield rows
        return
    with temporary_settings(rows.sparkSession, _ADAPTIVE_CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
