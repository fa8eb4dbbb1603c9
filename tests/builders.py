"""Test data builders with defaults for any fields a test does not specify."""

import json
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changewake.sources.dataset import TABLES

START_TIME = datetime(2024, 3, 1, tzinfo=UTC)
HOUR = 3600
DAY = 24 * HOUR


def time_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def format_bson_timestamp(seconds: int, ordinal: int = 1) -> str:
    return f"Timestamp({int(time_at(seconds).timestamp())}, {ordinal})"


def make_feed_row(
    token: str, key: str | None, kind: str | None, second: int, **fields
) -> dict:
    return {
        "resume_token": token,
        "operation_type": kind,
        "document_key": key,
        "cluster_time": {"t": int(time_at(second).timestamp()), "i": 1},
        "wall_time": time_at(second),
        "captured_at": time_at(second),
    } | fields


def make_envelope(
    change_id: str, order: str | None, op: str, second: int = 0, **payload
) -> dict:
    metadata = {"change_id": change_id, "op": op, "order_id": order}
    return metadata | {"payload": payload, "evt_ts": format_bson_timestamp(second)}


def record(offset: int, value: dict | bytes | None, **fields) -> dict:
    """Build a topic record published ``offset`` seconds after ``START_TIME``."""
    return {
        "topic_partition": 0,
        "msg_offset": offset,
        "msg_value": json.dumps(value).encode() if isinstance(value, dict) else value,
        "published_at": time_at(offset),
    } | fields


def records(*values: dict | bytes | None, first_offset: int = 0) -> list[dict]:
    return [record(offset, value) for offset, value in enumerate(values, first_offset)]


def make_change_row(
    change_id: str, order: str = "a", op: str = "U", second: int = 0, **fields
) -> dict:
    """Build a staging or warehouse row."""
    return {
        "change_id": change_id,
        "op": op,
        "order_id": order,
        "amount": 10.0,
        "is_high_value": False,
        "evt_ts": format_bson_timestamp(second),
        "processed_at": time_at(second + 1),
        "loaded_at": time_at(second + 2),
    } | fields


def write_rows(path: Path, rows: Iterable[dict], schema: StructType) -> None:
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def write_stream_file(folder: Path, rows: Iterable[dict], schema: StructType) -> str:
    """Atomically add one Parquet file to a streaming source folder."""
    folder.mkdir(exist_ok=True)
    name = f"{uuid.uuid4().hex}.parquet"
    write_rows(folder / f".{name}", rows, schema)
    (folder / f".{name}").rename(folder / name)
    return str(folder)


def write_dataset(folder: Path, **tables: Iterable[dict]) -> str:
    """Write a dataset with the given rows, leaving unspecified tables empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        write_rows(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def delete_last_commit(checkpoint: Path) -> None:
    """Delete the latest commit to simulate a crash between writing a batch and committing it."""
    last_batch_id = max(
        int(file.name)
        for file in (checkpoint / "commits").iterdir()
        if file.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc", f"{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving their order, with timestamps in UTC."""
    table = df.select(*columns or df.columns).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    columns = columns or df.columns
    return collect_rows(df.orderBy(*columns), *columns)
