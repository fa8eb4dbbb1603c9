"""Tests for table upserts, partition rewrites and crash recovery."""

import random
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from changewake.schemas import LONG, STRING, struct
from changewake.session import create_literal_df
from changewake.sinks.derived import refresh_derived
from changewake.sinks.folders import append_once, latest_version, publish, read_batches
from changewake.sinks.table import NULL_PARTITION, DailyTable
from tests.builders import collect_sorted_rows

SCHEMA = struct(key=STRING, version=LONG, day=DateType())
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
FRIDAY = date(2024, 1, 5)


def create_df(spark, *rows):
    return create_literal_df(
        spark, [dict(zip(SCHEMA.names, row, strict=True)) for row in rows], SCHEMA
    )


def reopen(table):
    return DailyTable.ensure(table.spark, table.path, SCHEMA, ["key"], "day")


def list_partition_files(table, day) -> set[Path]:
    return set(Path(table.path, f"day={day}").glob("*.parquet"))


@pytest.fixture
def table(spark, tmp_path):
    table = DailyTable.ensure(spark, str(tmp_path / "a table"), SCHEMA, ["key"], "day")
    table.upsert(
        create_df(
            spark, ("a", 1, MONDAY), ("b", 1, MONDAY), ("c", 1, TUESDAY), ("", 1, None)
        )
    )
    return table


def test_random_upserts_and_deletes_match_reference_dict(spark, table):
    rng = random.Random(0)
    expected = {row[0]: row for row in collect_sorted_rows(table.read())}
    days = [MONDAY, TUESDAY, None, date(1, 1, 1), date(9999, 12, 31)]
    for version in range(2, 8):
        delete_key, *upsert_keys = rng.sample(["", *"abcdef"], 4)
        rows = {key: (key, version, rng.choice(days)) for key in upsert_keys}
        table.upsert(create_df(spark, *rows.values()))
        table.delete(table.matching(create_df(spark, (delete_key, 0, None))))
        expected |= rows
        expected.pop(delete_key, None)
        assert collect_sorted_rows(table.read()) == sorted(expected.values())
    assert spark.read.parquet(table.path).count() == len(expected)


def test_upsert_rewrites_only_partitions_with_replaced_rows(spark, table):
    monday_files = list_partition_files(table, MONDAY)
    tuesday_files = list_partition_files(table, TUESDAY)
    table.upsert(create_df(spark, ("new", 1, MONDAY), ("c", 2, TUESDAY)))
    assert monday_files < list_partition_files(table, MONDAY)
    assert tuesday_files.isdisjoint(list_partition_files(table, TUESDAY))
    assert not list(Path(table.path, "_redo").iterdir())


def test_key_lookup_skips_files_using_parquet_statistics(spark, tmp_path):
    table = DailyTable.ensure(spark, str(tmp_path), SCHEMA, ["key"], "day")
    table.upsert(create_df(spark, ("8259AAAA01", 1, MONDAY), ("8265F00001", 1, FRIDAY)))
    # Corrupt Monday's data pages so the lookup succeeds only if it uses statistics to skip the file.
    [file] = list_partition_files(table, MONDAY)
    file.with_name(f".{file.name}.crc").unlink()
    file.write_bytes(b"PAR1" + b"\xff" * 30 + file.read_bytes()[34:])
    keys_df = create_df(
        spark, *((key, 2, None) for key in ("", "17", "8265F00001", "8265F0FF99"))
    )
    assert collect_sorted_rows(table.matching(keys_df), "key") == [("8265F00001",)]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.read().collect()


def test_upsert_ignores_stale_versions(spark, table):
    table.upsert(
        create_df(spark, ("a", 0, FRIDAY), ("b", 2, FRIDAY)), newest_by=["version"]
    )
    assert collect_sorted_rows(table.read())[1:3] == [
        ("a", 1, MONDAY),
        ("b", 2, FRIDAY),
    ]
    tuesday_files = list_partition_files(table, TUESDAY)
    table.upsert(create_df(spark, ("c", 1, TUESDAY)), newest_by=["version"])
    assert list_partition_files(table, TUESDAY) == tuesday_files


@pytest.mark.parametrize("got_as_far_as", ["nothing", "removing a day", "everything"])
def test_interrupted_rewrite_is_recovered_on_reopen(
    spark, table, monkeypatch, got_as_far_as
):
    original_apply = DailyTable._apply

    def simulate_crash(self, redo, replaced):
        pending_json = Path(redo, "_pending.json").read_text()
        if got_as_far_as == "removing a day":
            shutil.rmtree(f"{self.path}/day={MONDAY}")
        if got_as_far_as == "everything":
            original_apply(self, redo, replaced)
            Path(redo, "_pending.json").write_text(pending_json)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DailyTable, "_apply", simulate_crash)
        table.upsert(create_df(spark, ("a", 2, TUESDAY), ("", 2, FRIDAY)))
    assert collect_sorted_rows(reopen(table).read()) == [
        ("", 2, FRIDAY),
        ("a", 2, TUESDAY),
        ("b", 1, MONDAY),
        ("c", 1, TUESDAY),
    ]
    assert not list(Path(table.path, "_redo").rglob("*.parquet"))


def test_query_failure_during_rewrite_leaves_table_unchanged(table):
    original_rows = collect_sorted_rows(table.read())
    failing_df = table.read().withColumn("version", F.col("key").cast("long"))
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        table.replace_days(table.days(), failing_df)
    assert collect_sorted_rows(reopen(table).read()) == original_rows


def test_writer_with_stale_schema_preserves_added_columns(spark, table):
    evolved_table = DailyTable.ensure(
        spark, table.path, struct(SCHEMA, note=STRING), ["key"], "day"
    )
    evolved_table.upsert(
        create_df(spark, ("a", 2, MONDAY)).withColumn("note", F.lit("kept"))
    )
    table.upsert(create_df(spark, ("a", 3, MONDAY), ("b", 2, MONDAY)))
    assert collect_sorted_rows(evolved_table.read(), "key", "note")[1:3] == [
        ("a", "kept"),
        ("b", None),
    ]


def test_ensure_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(FileExistsError):
        DailyTable.ensure(spark, str(tmp_path), SCHEMA, ["key"], "day")


def test_derived_table_refreshes_only_changed_partitions(spark, table, tmp_path):
    path = str(tmp_path / "counts")

    def refresh():
        return refresh_derived(
            table, path, ["day"], lambda df: df.groupBy("day").count()
        )

    assert refresh() == {str(MONDAY), str(TUESDAY), NULL_PARTITION}
    assert refresh() == set()
    table.upsert(create_df(spark, ("c", 2, None)))
    assert refresh() == {str(TUESDAY), NULL_PARTITION}
    assert collect_sorted_rows(DailyTable.open(spark, path).read()) == [
        (None, 2),
        (MONDAY, 2),
    ]


def test_append_once_is_idempotent_per_batch_name(spark, tmp_path):
    for batch_name in ("first", "second", "first"):
        append_once(create_df(spark, (batch_name, 1, None)), str(tmp_path), batch_name)
    stored_df = read_batches(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_rows(stored_df, "key") == [("first",), ("second",)]


def test_failed_publish_leaves_latest_version_unchanged(spark, tmp_path):
    for num_rows in (1, 2):
        publish(spark.range(num_rows), str(tmp_path))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        publish(spark.range(3).selectExpr("1 div id AS id"), str(tmp_path))
    assert spark.read.parquet(latest_version(spark, str(tmp_path))).count() == 2
