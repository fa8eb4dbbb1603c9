"""Tests for intermediate data storage and JSON metadata files."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from changewake import storage
from changewake.session import temporary_settings


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(5))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 5


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_write_json_overwrites_entire_file(spark, tmp_path):
    path = str(tmp_path / "new folder" / "record.json")
    assert storage.read_json(spark, path, "absent") == "absent"
    for value in ({"注文": [2**70, None]}, []):
        storage.write_json(spark, path, value)
        assert storage.read_json(spark, path) == value
    assert [file.name for file in Path(path).parent.iterdir()] == ["record.json"]


def test_rename_fails_if_target_exists(spark, tmp_path):
    for name in ("source", "target"):
        (tmp_path / name).mkdir()
    with pytest.raises(FileExistsError):
        storage.rename(spark, str(tmp_path / "source"), str(tmp_path / "target"))


def test_context_managers_unpersist_and_restore_settings_on_error(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "spark.changewake.unset": "x"}
    with pytest.raises(ConnectionError), temporary_settings(spark, settings):
        with storage.cached(spark.range(3)) as df:
            raise ConnectionError
    assert not df.is_cached
    assert [spark.conf.get(name, None) for name in settings] == ["8", None]


def test_list_names_preserves_special_characters_and_hidden_entries(spark, tmp_path):
    assert storage.list_names(spark, str(tmp_path)) == []
    names = ["a b, c", "day=+10000-01-01", "100%25", "two\nlines", "_hidden"]
    for name in names:
        (tmp_path / name).mkdir()
    assert storage.list_names(spark, str(tmp_path)) == sorted(names)
