"""Tests for the state log, which appends batches and merges them on read."""

import pytest

from changewake.schemas import LONG, STRING, struct
from changewake.session import create_literal_df
from changewake.sinks import state
from changewake.sinks.folders import list_versions
from changewake.sinks.state import StateLog
from tests.builders import collect_sorted_rows

SCHEMA = struct(key=STRING, version=LONG, note=STRING)


def test_keeps_highest_version_then_latest_batch_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(state, "BATCHES_PER_FOLD", 2)
    log = StateLog.ensure(spark, str(tmp_path), SCHEMA, ["key"], ["version"])
    assert log.read().isEmpty()
    batches = [
        ("one", [("a", 2, "kept"), ("b", 1, "z"), ("c", 1, "z")]),
        ("two", [("a", 1, "older"), ("b", 1, "later")]),
        ("three", [("d", 1, "once")]),
        ("three", [("d", 1, "retried")]),
        ("four", [("c", 1, "after the fold")]),
    ]
    for batch_name, rows in batches:
        log.put(
            create_literal_df(
                spark, [dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA
            ),
            batch_name,
        )
    expected = [
        ("a", 2, "kept"),
        ("b", 1, "later"),
        ("c", 1, "after the fold"),
        ("d", 1, "once"),
    ]
    assert (
        collect_sorted_rows(log.read()) == expected
        and len(list_versions(spark, log.path)) == 2
    )
    assert (
        collect_sorted_rows(log.matching(spark.sql("SELECT 'b' AS key")))
        == expected[1:2]
    )


def test_ensure_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(FileExistsError):
        StateLog.ensure(spark, str(tmp_path), SCHEMA, ["key"])
