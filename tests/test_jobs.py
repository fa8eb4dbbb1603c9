"""Tests for the stored output of batch jobs, including after failures and reruns."""

import gzip
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from changewake import schemas, storage
from changewake.jobs import (
    backfill,
    compaction,
    erasure,
    exports,
    maintenance,
    reporting,
    resync,
)
from changewake.session import create_literal_df
from changewake.sinks.folders import latest_version, list_versions
from changewake.sinks.table import DailyTable
from changewake.sinks.warehouse import import_warehouse, upsert_changes
from changewake.sources.dataset import Dataset
from changewake.sources.stage import read_stage
from changewake.sources.warehouse import read_warehouse
from changewake.streaming.replication import start_loader, start_stager
from tests.builders import (
    DAY,
    START_TIME,
    time_at,
    make_change_row,
    make_envelope,
    make_feed_row,
    write_stream_file,
    records,
    collect_sorted_rows,
)


def loaded(spark, *rows):
    return create_literal_df(spark, rows, schemas.LOADED)


def read_parquet_column(files, column: str) -> list:
    return [
        value
        for file in files
        for value in pq.ParquetFile(file).read()[column].to_pylist()
    ]


def fail(*_arguments):
    raise ConnectionError


def test_reports_are_published_atomically(spark, odd_dataset, tmp_path, monkeypatch):
    warehouse_path = f"{odd_dataset}/orders_analytics.parquet"
    output_dir = str(tmp_path)
    reporting.run_reports(spark, warehouse_path, output_dir)
    report_names = storage.list_names(spark, latest_version(spark, output_dir))
    assert report_names == sorted(reporting.STANDARD_REPORTS)
    monkeypatch.setitem(
        reporting.STANDARD_REPORTS, "bad", lambda df: df.selectExpr("int(op)")
    )
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        reporting.run_reports(spark, warehouse_path, output_dir)
    assert len(list_versions(spark, output_dir)) == 1


def test_invalid_staged_rows_are_stored_with_failed_checks(spark, tmp_path):
    rows = [
        make_change_row("fine"),
        make_change_row("", amount=-1.0),
        make_change_row("c", evt_ts="12:30"),
    ]
    reporting.check_stage(create_literal_df(spark, rows, schemas.STAGED), str(tmp_path))
    invalid_df = spark.read.parquet(latest_version(spark, str(tmp_path)))
    assert collect_sorted_rows(invalid_df, "change_id", "failed_checks") == [
        ("", ["blank_id", "negative_amount"]),
        ("c", ["untimed"]),
    ]


def test_resume_from_offsets_stages_each_record_once(spark, tmp_path):
    commit = {"consumer_group": "etl", "topic_partition": 0, "next_offset": 1}
    future_commits = [commit | {"committed_at": time_at(30000 * DAY)}]
    offset_log = write_stream_file(
        tmp_path / "commits", future_commits, schemas.CONSUMER_OFFSET
    )
    stage_path = str(tmp_path / "stage")
    messages = records(
        *(make_envelope(f"c{n}", "a", op) for n, op in enumerate("UUXU"))
    )

    def resume(message_count: int, log_path: str) -> list:
        topic_df = create_literal_df(
            spark, messages[:message_count], schemas.TOPIC_RECORD
        )
        backfill.resume_from_offsets(topic_df, log_path, "etl", stage_path)
        return collect_sorted_rows(read_stage(spark, stage_path), "change_id")

    # Simulate a crash before the commit by committing to a copy of the offset log.
    assert resume(
        3, write_stream_file(tmp_path / "copy", future_commits, schemas.CONSUMER_OFFSET)
    ) == [("c1",)]
    assert resume(3, offset_log) == resume(3, offset_log) == [("c1",)]
    assert collect_sorted_rows(spark.read.parquet(offset_log), "next_offset") == [
        (1,),
        (3,),
    ]
    assert resume(4, offset_log) == [("c1",), ("c3",)]


def test_replica_merge_is_idempotent_and_handles_out_of_order_changes(spark, tmp_path):
    replica_path = str(tmp_path)
    export_rows = [{"doc_id": doc_id, "amount": 1.0} for doc_id in "abc"]
    backfill.bootstrap_replica(
        create_literal_df(spark, export_rows, schemas.ORDER_DOCUMENT),
        replica_path,
        START_TIME,
    )
    document = {"amount": "2"}
    later_changes = [make_feed_row("c3", "a", "delete", 5)]
    earlier_changes = [
        make_feed_row(
            f"c{order_id}", order_id, "update", second, full_document=document
        )
        for order_id, second in [("a", 4), ("b", 0), ("c", -1)]
    ]
    for rows in (later_changes, earlier_changes, earlier_changes):
        backfill.merge_into_replica(
            create_literal_df(spark, rows, schemas.CHANGE_FEED),
            replica_path,
            START_TIME,
        )
    replica_df = backfill.read_replica(spark, replica_path)
    assert collect_sorted_rows(replica_df, "doc_id", "amount", "change_id") == [
        ("b", 2, "cb"),
        ("c", 1, None),
    ]


def test_net_changes_resume_from_last_successful_export(spark, tmp_path, monkeypatch):
    history = [
        make_change_row("c1", "a", "I", 0),
        make_change_row("c2", "b", "I", 10),
        make_change_row("c3", "a", "D", 20),
    ]

    def run_export(change_count: int) -> list:
        changes_df = exports.export_net_changes(
            loaded(spark, *history[:change_count]), str(tmp_path)
        )
        return collect_sorted_rows(changes_df, "order_id", "net_change")

    assert run_export(1) == [("a", "insert")]
    assert run_export(1) == []
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(storage, "rename", fail)
        run_export(2)
    assert run_export(3) == [("a", "delete"), ("b", "insert")]


def test_csv_export_round_trips_special_characters_and_detects_tampering(
    spark, tmp_path
):
    texts = [
        None,
        "",
        '""',
        "\\N",
        " a ",
        "a\r\nb",
        "\r",
        "a\\",
        "#x",
        "\x00",
        "\ufeff",
        "注文😀",
    ]
    changes = (
        make_change_row(f"c{n}", evt_ts=text, amount=n / 3)
        for n, text in enumerate(texts)
    )
    source_df = loaded(spark, *changes)
    export_dir = tmp_path / "export"
    exports.export_csv(source_df, str(export_dir))
    assert collect_sorted_rows(
        exports.read_export(spark, str(export_dir))
    ) == collect_sorted_rows(source_df)

    [file] = export_dir.glob("load_date=2024-03-01/*.csv.gz")
    file.write_bytes(
        gzip.compress(gzip.decompress(file.read_bytes()).replace(b"#x", b"#y"))
    )
    file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(exports.ExportMismatchError, match="2024-03-01"):
        exports.read_export(spark, str(export_dir))


def test_topic_archive_is_sorted_by_offset_and_preserves_bytes(
    spark, odd_dataset, tmp_path
):
    original_df = Dataset(spark, odd_dataset).records
    archive_df = compaction.archive_topic(original_df, str(tmp_path))
    assert archive_df.select(*original_df.columns).exceptAll(original_df).isEmpty()
    for partition_dir in tmp_path.glob("v*/topic_partition=*"):
        offsets = read_parquet_column(
            sorted(partition_dir.glob("*.parquet")), "msg_offset"
        )
        assert offsets == sorted(offsets)


def test_compaction_is_incremental_and_does_not_affect_loader(
    spark, tmp_path, monkeypatch
):
    stage_path = str(tmp_path / "a stage")
    warehouse_path = str(tmp_path / "warehouse")

    def stage_changes(*change_ids: str) -> None:
        for change_id in change_ids:
            messages = records(make_envelope(change_id, "a", "U"))
            topic_path = write_stream_file(
                tmp_path / "topic", messages, schemas.TOPIC_RECORD
            )
            start_stager(
                spark, topic_path, stage_path, str(tmp_path / "staging")
            ).awaitTermination()

    stage_changes("c1", "c1", "c2")
    compacted_path = tmp_path / "compacted"
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(storage, "move_partitions", fail)
        compaction.compact_stage(spark, stage_path, str(compacted_path))
    for _ in range(2):
        compaction.compact_stage(spark, stage_path, str(compacted_path))
    compacted_df = spark.read.parquet(str(compacted_path)).drop("processed_date")
    assert collect_sorted_rows(compacted_df) == collect_sorted_rows(
        read_stage(spark, stage_path)
    )
    assert len(list(compacted_path.rglob("*.parquet"))) < 3
    stage_changes("c3")
    compaction.compact_stage(spark, stage_path, str(compacted_path))
    assert read_stage(spark, str(compacted_path)).count() == 4
    start_loader(
        spark, stage_path, warehouse_path, str(tmp_path / "loading")
    ).awaitTermination()
    assert read_warehouse(spark, warehouse_path).count() == 3


def test_compaction_merges_schemas_across_files(spark, tmp_path):
    write_stream_file(tmp_path / "stage", [make_change_row("c1")], schemas.STAGED)
    stage_path = write_stream_file(
        tmp_path / "stage", [make_change_row("c2")], schemas.LOADED
    )
    compaction.compact_stage(spark, stage_path, str(tmp_path / "compacted"))
    compacted_df = read_stage(spark, str(tmp_path / "compacted"), schemas.LOADED)
    assert collect_sorted_rows(compacted_df, "change_id", "loaded_at") == [
        ("c1", None),
        ("c2", time_at(2)),
    ]


def test_compaction_aborts_on_row_loss(spark, tmp_path, monkeypatch):
    stage_path = write_stream_file(
        tmp_path / "stage",
        [make_change_row("c1"), make_change_row("c2")],
        schemas.STAGED,
    )
    monkeypatch.setattr(
        compaction, "read_batches", lambda *_: read_stage(spark, stage_path).limit(1)
    )
    with pytest.raises(StreamingQueryException, match="CompactionMismatchError"):
        compaction.compact_stage(spark, stage_path, str(tmp_path / "compacted"))
    assert not list(tmp_path.glob("compacted/**/*.parquet"))


def test_summary_refreshes_only_affected_partitions(spark, tmp_path):
    initial_df = loaded(
        spark, make_change_row("c1", second=0), make_change_row("c2", second=DAY)
    )
    warehouse = import_warehouse(initial_df, str(tmp_path / "w"))
    summary_path = str(tmp_path / "summary")
    maintenance.refresh_summary(warehouse, summary_path)
    updates_df = create_literal_df(
        spark, [make_change_row("c2", op="D", second=2 * DAY)], schemas.STAGED
    )
    for affected_dates in ({"2024-03-02", "2024-03-03"}, {"2024-03-03"}):
        upsert_changes(warehouse, updates_df)
        assert maintenance.refresh_summary(warehouse, summary_path) == affected_dates
        assert collect_sorted_rows(
            DailyTable.open(spark, summary_path).read(), "evt_date", "op", "changes"
        ) == [
            (time_at(0).date(), "U", 1),
            (time_at(2 * DAY).date(), "D", 1),
        ]


def test_warehouse_compaction_merges_appended_files(spark, tmp_path):
    for change_id in ("c1", "c2", "c3"):
        warehouse = import_warehouse(
            loaded(spark, make_change_row(change_id)), str(tmp_path)
        )
    rows_before = collect_sorted_rows(warehouse.read())
    assert len(warehouse.read().inputFiles()) == 3
    assert collect_sorted_rows(maintenance.compact_warehouse(warehouse)) == [
        (START_TIME.date(), 3, 1)
    ]
    compacted_files = warehouse.read().inputFiles()
    assert (
        len(compacted_files) == 1
        and collect_sorted_rows(warehouse.read()) == rows_before
    )
    maintenance.compact_warehouse(warehouse)
    assert warehouse.read().inputFiles() == compacted_files


def test_rows_move_between_storage_tiers_by_age(spark, tmp_path):
    changes_df = loaded(
        spark,
        *(
            make_change_row(f"age {age:02}", second=-age * DAY)
            for age in (7, 8, 30, 31)
        ),
    )
    tier_paths = {tier: str(tmp_path / tier) for tier in maintenance.TIERS}

    def run_tiering_after(days: int) -> list[str]:
        maintenance.split_into_tiers(
            changes_df, tier_paths, START_TIME.date() + timedelta(days)
        )
        tiered_df = maintenance.read_tiers(spark, tier_paths)
        return [tier for _, tier in collect_sorted_rows(tiered_df, "change_id", "tier")]

    assert (
        run_tiering_after(0) == run_tiering_after(0) == ["hot", "warm", "warm", "cold"]
    )
    initial_cold_files = set(tmp_path.glob("cold/*/*.parquet"))
    assert run_tiering_after(1) == ["warm", "warm", "cold", "cold"]
    assert initial_cold_files < set(tmp_path.glob("cold/*/*.parquet"))


def test_purge_removes_rows_from_all_files_and_audits_them(spark, tmp_path):
    history = [
        make_change_row("erased 1", op="I"),
        make_change_row("erased 2", evt_ts=None),
    ]
    history += [
        make_change_row("tombstone", op="D", second=DAY),
        make_change_row("other", "b", "D", 2 * DAY),
    ]
    warehouse = import_warehouse(loaded(spark, *history), str(tmp_path / "warehouse"))
    audit_df = maintenance.purge_deleted_history(
        warehouse, time_at(2 * DAY), str(tmp_path / "audit")
    )
    assert collect_sorted_rows(audit_df, "order_id", "removed_rows") == [("a", 2)]
    files = Path(warehouse.path).rglob("*.parquet")
    assert sorted(read_parquet_column(files, "change_id")) == ["other", "tombstone"]
    rerun_audit_df = maintenance.purge_deleted_history(
        warehouse, time_at(2 * DAY), str(tmp_path / "audit")
    )
    assert rerun_audit_df.isEmpty()


def test_purge_after_crash_removes_or_reports_leftover_copies(
    spark, tmp_path, monkeypatch
):
    history = [
        make_change_row("erased"),
        make_change_row("other", "b"),
        make_change_row("tombstone", op="D", second=1),
    ]
    warehouse = import_warehouse(loaded(spark, *history), str(tmp_path / "warehouse"))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DailyTable, "_apply", fail)
        upsert_changes(warehouse, loaded(spark, history[1]))
    maintenance.purge_deleted_history(warehouse, time_at(DAY), str(tmp_path / "audit"))
    files = Path(warehouse.path).rglob("*.parquet")
    assert sorted(read_parquet_column(files, "change_id")) == ["other", "tombstone"]

    write_stream_file(
        Path(warehouse.path, "_redo", "half-written"), history, schemas.LOADED
    )
    with pytest.raises(erasure.IncompleteErasureError, match="_redo"):
        maintenance.purge_deleted_history(
            warehouse, time_at(DAY), str(tmp_path / "audit")
        )


def test_interrupted_erasure_resumes_with_same_keys(spark, tmp_path, monkeypatch):
    # The user and orders are synthetic test data.
    documents = [
        {"doc_id": doc_id, "user_id": "user-1"} for doc_id in ("their-order", "None")
    ]
    source_dfs = {
        "order_documents": create_literal_df(spark, documents, schemas.ORDER_DOCUMENT),
        "orders_analytics": loaded(
            spark, make_change_row("c1", "their-order"), make_change_row("c2", "None")
        ),
    }
    tables = {
        name: erasure.write_daily_table(name, source_dfs[name], f"{tmp_path}/{name}")
        for name in source_dfs
    }
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(tables["orders_analytics"], "_apply", fail)
        erasure.erase_users(tables, ["user-1"], f"{tmp_path}/first")
    audit_df = erasure.erase_users(tables, ["user-1"], f"{tmp_path}/first")
    assert collect_sorted_rows(audit_df) == [
        ("order_documents", 2, 0),
        ("orders_analytics", 1, 1),
    ]
    parquet_contents = [
        pq.ParquetFile(file).read().to_pylist() for file in tmp_path.rglob("*.parquet")
    ]
    all_contents = (
        f"{parquet_contents} {[file.read_text() for file in tmp_path.rglob('*.json')]}"
    )
    assert "their-order" not in all_contents and "user-1" not in all_contents


def test_resync_is_idempotent_and_does_not_override_later_changes(spark, tmp_path):
    history = [
        make_change_row(f"c{order_id}", order_id, second=-5)
        for order_id in ("gone", "stale", "right")
    ]
    warehouse = import_warehouse(
        loaded(spark, *history, make_change_row("c", "stale", "D")), str(tmp_path)
    )
    amounts = {"stale": 2000.0, "right": 10.0, "new": None}
    export_rows = [
        {"doc_id": order_id, "amount": amount} for order_id, amount in amounts.items()
    ]
    documents_df = create_literal_df(spark, export_rows, schemas.ORDER_DOCUMENT)
    assert resync.resync_from_export(warehouse, documents_df, START_TIME).isEmpty()
    resynced_rows = collect_sorted_rows(warehouse.read())
    resync.resync_from_export(warehouse, documents_df, START_TIME)
    assert collect_sorted_rows(warehouse.read()) == resynced_rows
    corrections_df = resync.get_corrections_with_state(warehouse.read(), START_TIME)
    assert collect_sorted_rows(
        corrections_df, "order_id", "op", "amount", "current_op"
    ) == [
        ("gone", "D", 0.0, "D"),
        ("new", "I", None, "I"),
        ("stale", "R", 2000.0, "D"),
    ]


def test_repair_and_replay_is_idempotent(spark, tmp_path):
    topic_df = create_literal_df(
        spark, records(make_envelope("c1", "a", "update")), schemas.TOPIC_RECORD
    )
    for _ in range(2):
        backfill.repair_and_replay(
            topic_df, str(tmp_path / "stage"), str(tmp_path / "quarantine")
        )
    assert collect_sorted_rows(read_stage(spark, str(tmp_path / "stage")), "op") == [
        ("U",)
    ]
