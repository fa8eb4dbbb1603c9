"""Tests for the feed-to-warehouse pipeline: ordering, restarts, retries and replays."""

import hashlib
import json
import os
import time
from dataclasses import replace
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from changewake import schemas
from changewake.operators import capture, reports
from changewake.plans.ingest import rate_limited_catch_up
from changewake.session import create_literal_df, temporary_settings
from changewake.sinks import topic as topic_sink
from changewake.sinks.folders import append_once, read_batches
from changewake.sources.feed import CORRUPT_LINE, read_feed
from changewake.sources.replay import as_backlog
from changewake.sources.stage import read_stage
from changewake.sources.topic import (
    KafkaTopic,
    from_kafka,
    read_topic,
    with_client_settings,
)
from changewake.sources.warehouse import read_warehouse
from changewake.streaming import quarantine
from changewake.streaming.catch_up import DEFAULT_RECORD_LIMIT, catch_up
from changewake.streaming.replication import (
    PAYLOAD_FIELDS,
    ReplicatedField,
    ReplicationPipeline,
    start_loader,
    start_publisher,
    start_stager,
)
from tests.builders import (
    time_at,
    make_change_row,
    make_envelope,
    make_feed_row,
    delete_last_commit,
    write_stream_file,
    records,
    collect_rows,
    collect_sorted_rows,
    write_rows,
)

# Dummy value used only in tests.
SECRET = "not-a-real-secret"


@pytest.fixture
def hops(spark, tmp_path) -> ReplicationPipeline:
    dir_names = ("feed", "topic", "stage", "warehouse", "checkpoints")
    return ReplicationPipeline(spark, *(str(tmp_path / name) for name in dir_names))


def write_feed_rows(pipeline: ReplicationPipeline, *rows: dict) -> None:
    write_stream_file(Path(pipeline.feed), rows, schemas.CHANGE_FEED)


def make_amount_update(resume_token: str, amount: str, captured: int = 0) -> dict:
    document = {"amount": amount}
    return make_feed_row(
        resume_token,
        "a",
        "update",
        0,
        full_document=document,
        captured_at=time_at(captured),
    )


def publish(pipeline: ReplicationPipeline, **options) -> None:
    checkpoint = f"{pipeline.checkpoints}/publish"
    start_publisher(
        pipeline.spark, pipeline.feed, pipeline.topic, checkpoint, **options
    ).awaitTermination()


def test_inserts_and_updates_propagate_to_reports(spark, hops):
    documents = {
        f"o{n}": {"amount": str(10 + 5 * n), "status": "CREATED"} for n in range(5)
    }
    inserts = [
        make_feed_row(key, key, "insert", 0, full_document=documents[key])
        for key in documents
    ]
    write_feed_rows(hops, *inserts)
    hops.drain()
    assert collect_rows(
        reports.warehouse_totals(read_warehouse(spark, hops.warehouse))
    ) == [(5, 5, 100)]
    write_feed_rows(
        hops, *(make_feed_row(f"u{n}", f"o{n % 5}", "update", n) for n in range(15))
    )
    hops.drain()
    warehouse_df = read_warehouse(spark, hops.warehouse)
    assert collect_rows(reports.op_counts_sorted(warehouse_df)) == [("I", 5), ("U", 15)]
    assert reports.high_value_orders(warehouse_df).isEmpty()


def test_restarts_retries_and_replays_do_not_duplicate_warehouse_rows(spark, hops):
    write_feed_rows(
        hops,
        make_amount_update("c1", "1"),
        make_amount_update("c2", "9"),
        make_amount_update("c2", "2", captured=2),
    )
    hops.drain()
    write_feed_rows(
        hops,
        make_amount_update("c1", "5", captured=9),
        make_amount_update("c2", "7", captured=1),
    )
    hops.drain()
    rows_before = collect_sorted_rows(read_warehouse(spark, hops.warehouse))
    hops.drain()
    assert collect_sorted_rows(read_warehouse(spark, hops.warehouse)) == rows_before

    for step in ("publish", "stage", "load"):
        delete_last_commit(Path(hops.checkpoints, step))
    hops.drain()
    assert (
        read_topic(spark, hops.topic).count()
        == read_stage(spark, hops.stage).count()
        == 5
    )

    replace(hops, stage=f"{hops.stage}-2", checkpoints=f"{hops.checkpoints}-2").drain()
    assert read_topic(spark, hops.topic).count() == 10
    amounts = collect_sorted_rows(
        read_warehouse(spark, hops.warehouse), "change_id", "amount"
    )
    assert amounts == [("c1", 5.0), ("c2", 2.0)]


def test_running_pipeline_ingests_new_files_and_stops_all_queries_on_exit(spark, hops):
    write_feed_rows(hops)
    with hops.running("100 milliseconds") as queries:
        write_feed_rows(hops, make_amount_update("c1", "1500"))
        deadline = time.monotonic() + 120
        while (
            read_warehouse(spark, hops.warehouse).isEmpty()
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
    assert not any(query.isActive for query in queries)
    warehouse_df = read_warehouse(spark, hops.warehouse)
    assert collect_rows(warehouse_df, "change_id", "is_high_value") == [("c1", True)]


@pytest.mark.usefixtures("any_size")
def test_publisher_partitions_by_key_and_preserves_capture_order(
    spark, hops, monkeypatch
):
    def write_reversed_batch(start: int) -> None:
        rows = [
            make_feed_row(f"c{n}", "aabcde"[n % 6], "update", n)
            for n in range(start, start + 90)
        ]
        write_feed_rows(hops, *reversed(rows))

    write_reversed_batch(0)
    publish(hops, partitions=3)
    write_reversed_batch(90)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(topic_sink, "append_once", None)
        publish(hops, partitions=3)
    publish(hops, partitions=3)

    topic_df = read_topic(spark, hops.topic)
    topic_rows = collect_sorted_rows(
        topic_df, "msg_key", "topic_partition", "msg_offset", "published_at"
    )
    assert len(topic_rows) == 180
    for _, order_rows in groupby(topic_rows, key=lambda row: row[0]):
        _, partitions, _, timestamps = zip(*order_rows, strict=True)
        assert len(set(partitions)) == 1 and list(timestamps) == sorted(timestamps)
    for partition in range(3):
        offsets = sorted(row[2] for row in topic_rows if row[1] == partition)
        assert offsets == list(range(len(offsets)))


def test_masking_does_not_leak_identifiers_or_secret(spark, hops, tmp_path, capsys):
    document = {"order_id": "clear-order", "user_id": "clear-user"}
    write_feed_rows(
        hops,
        make_feed_row("c", '{"$oid":"clearkey"}', "insert", 0, full_document=document),
    )
    publish(hops, secret=SECRET)
    [(key, value)] = collect_rows(read_topic(spark, hops.topic), "msg_key", "msg_value")
    assert key.decode() == hashlib.sha256(f"{SECRET}clearkey".encode()).hexdigest()
    assert b"clear" not in value
    assert not any(
        SECRET.encode() in f.read_bytes() for f in tmp_path.rglob("*") if f.is_file()
    )
    envelopes_df = capture.build_cdc_envelopes(read_feed(spark, hops.feed))
    capture.mask_identifiers(envelopes_df, SECRET).explain(extended=True)
    assert SECRET not in capsys.readouterr().out


def test_loader_ignores_uncommitted_stage_files(spark, hops):
    write_feed_rows(hops, make_amount_update("c1", "1"))
    hops.drain()
    write_stream_file(
        Path(hops.stage), [make_change_row("uncommitted")], schemas.STAGED
    )
    hops.drain()
    assert collect_rows(read_warehouse(spark, hops.warehouse), "change_id") == [("c1",)]


def test_new_file_with_old_modification_time_is_ingested(spark, hops):
    write_feed_rows(hops, make_amount_update("c1", "1"))
    hops.drain()
    restored_file = Path(hops.feed, "restored.parquet")
    write_rows(restored_file, [make_amount_update("c2", "2")], schemas.CHANGE_FEED)
    os.utime(restored_file, (time_at(0).timestamp(),) * 2)
    hops.drain()
    assert read_warehouse(spark, hops.warehouse).count() == 2


def test_reusing_stage_with_new_checkpoint_raises(hops):
    write_feed_rows(hops, make_amount_update("c1", "1"))
    hops.drain()
    with pytest.raises(FileExistsError):
        replace(hops, checkpoints=f"{hops.checkpoints}-2").drain()


def test_failed_load_is_retried(spark, hops):
    write_stream_file(Path(hops.stage), [make_change_row("c1")], schemas.STAGED)
    # Intentionally corrupt a file so the first load fails.
    corrupt_file = Path(hops.stage, "damaged.parquet")
    write_rows(corrupt_file, [make_change_row("c2")], schemas.STAGED)
    original_bytes = corrupt_file.read_bytes()
    corrupt_file.write_bytes(bytes(len(original_bytes)))
    with pytest.raises(StreamingQueryException):
        start_loader(
            spark, hops.stage, hops.warehouse, hops.checkpoints
        ).awaitTermination()
    corrupt_file.write_bytes(original_bytes)
    start_loader(spark, hops.stage, hops.warehouse, hops.checkpoints).awaitTermination()
    assert collect_sorted_rows(read_warehouse(spark, hops.warehouse), "change_id") == [
        ("c1",),
        ("c2",),
    ]


def test_extended_json_is_unwrapped_and_corrupt_lines_are_quarantined(
    spark, hops, tmp_path
):
    def make_json_line(resume_token: str, **document) -> str:
        event = {
            "_id": {"_data": resume_token},
            "operationType": "insert",
            "documentKey": {"_id": {"$oid": "65ab"}},
            "fullDocument": document,
            "updateDescription": {"updatedFields": document},
            "clusterTime": {"$timestamp": {"t": 1705322096, "i": 9}},
        }
        return json.dumps(event)

    valid_lines = [
        make_json_line(
            "1", amount={"$numberDecimal": "1500.00"}, user_id={"$oid": "77"}
        ),
        make_json_line(
            "2",
            amount={"$numberLong": "7"},
            seen={"$date": "2024-03-01T01:00:00+01:00"},
        ),
        make_json_line(
            "3",
            amount={"$numberInt": "8"},
            seen={"$date": {"$numberLong": "1709251201500"}},
        ),
        make_json_line(
            "4", amount={"$numberDouble": "-Infinity"}, seen="2024-03-01T00:00:00Z"
        ),
        make_json_line("5", amount=500.0),
    ]
    # Intentionally corrupt lines: a non-object value and a truncated event.
    corrupt_lines = ["[1]", make_json_line("6", amount="5")[:-3]]
    Path(hops.feed).mkdir()
    Path(hops.feed, "events.json").write_text(
        "\n".join([*valid_lines, "", *corrupt_lines])
    )
    fields = [
        ReplicatedField("user_id", "user_id"),
        ReplicatedField("seen_at", "seen", is_date=True),
    ]
    replace(
        hops, feed_format="json", fields=fields, quarantine=str(tmp_path / "damaged")
    ).drain()
    warehouse_df = read_warehouse(spark, hops.warehouse)
    assert set(collect_rows(warehouse_df, "op", "order_id", "evt_ts")) == {
        ("I", "65ab", "Timestamp(1705322096, 9)")
    }
    assert collect_sorted_rows(
        warehouse_df, "change_id", "amount", "is_high_value", "user_id", "seen_at"
    ) == [
        ("1", 1500.0, True, "77", None),
        ("2", 7.0, False, "", time_at(0)),
        ("3", 8.0, False, "", time_at(1.5)),
        ("4", float("-inf"), False, "", None),
        ("5", 500.0, False, "", None),
    ]
    quarantined_rows = collect_sorted_rows(
        read_batches(spark, str(tmp_path / "damaged"), CORRUPT_LINE)
    )
    assert [text for text, _ in quarantined_rows] == corrupt_lines
    updated_amounts_df = read_feed(spark, hops.feed, "json").select(
        "update_description.updated_fields.amount"
    )
    assert updated_amounts_df.first().amount == "1500.00"


def test_masked_order_is_found_by_business_id_after_load_without_payload_fields(
    spark, hops, tmp_path
):
    document = {"order_id": "order-123", "status": "CREATED"}
    insert = make_feed_row("c1", "k", "insert", 0, full_document=document)
    write_feed_rows(
        hops,
        insert,
        make_feed_row("c2", "k", "delete", 1),
        make_amount_update("c3", "1"),
    )
    replace(hops, fields=PAYLOAD_FIELDS, secret=SECRET).drain()
    base_schema_stage = write_stream_file(
        tmp_path / "plain", [make_change_row("c3")], schemas.STAGED
    )
    start_loader(
        spark, base_schema_stage, hops.warehouse, str(tmp_path / "again")
    ).awaitTermination()
    warehouse_df = read_warehouse(spark, hops.warehouse)
    matched_df = reports.get_changes_by_business_id(warehouse_df, "order-123", SECRET)
    assert collect_sorted_rows(matched_df, "change_id", "status") == [
        ("c1", "CREATED"),
        ("c2", ""),
    ]
    assert collect_rows(
        warehouse_df.filter("change_id = 'c3'"), "amount", "currency"
    ) == [(10.0, "USD")]


def test_failure_between_stage_and_quarantine_writes_creates_no_duplicates(
    spark, hops, tmp_path, monkeypatch
):
    def append_to_stage_only(df, output_dir, batch):
        if output_dir != hops.stage:
            raise ConnectionError
        append_once(df, output_dir, batch)

    write_stream_file(
        Path(hops.topic),
        records(make_envelope("c", "a", "U"), b"\xff", None),
        schemas.TOPIC_RECORD,
    )
    paths = hops.topic, hops.stage, str(tmp_path / "rejected"), hops.checkpoints
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(quarantine, "append_once", append_to_stage_only)
        quarantine.start_stager_with_quarantine(spark, *paths).awaitTermination()
    quarantine.start_stager_with_quarantine(spark, *paths).awaitTermination()
    assert collect_rows(read_stage(spark, hops.stage), "change_id") == [("c",)]
    rejected_df = quarantine.read_quarantine(spark, str(tmp_path / "rejected"))
    assert collect_sorted_rows(rejected_df, "msg_value") == [(None,), (b"\xff",)]


def test_catch_up_respects_rate_limit_and_logs_lag_across_runs(spark, hops, tmp_path):
    def append_and_catch_up(file_count: int):
        for _ in range(file_count):
            write_stream_file(
                Path(hops.topic),
                records(make_envelope("c", "a", "U"), None),
                schemas.TOPIC_RECORD,
            )
        return catch_up(
            spark, hops.topic, hops.stage, hops.checkpoints, str(tmp_path / "log"), 2
        )

    append_and_catch_up(3)
    assert collect_rows(
        append_and_catch_up(3), "batch_id", "input_records", "remaining_records"
    ) == [
        (0, 4, 2),
        (1, 2, 0),
        (2, 4, 2),
        (3, 2, 0),
    ]
    assert read_stage(spark, hops.stage).count() == 6

    # Simulate a crash after the batches commit but before their log entries are written.
    for log_file in sorted(tmp_path.glob("log/*.json"))[2:]:
        log_file.unlink()
    assert collect_rows(append_and_catch_up(0), "input_records", "remaining_records")[
        2:
    ] == [(4, 2), (2, 0)]


def test_catch_up_reads_entire_dataset_within_rate_limit(spark, odd_dataset):
    progress_df = rate_limited_catch_up(spark, odd_dataset, record_limit=150)
    assert collect_rows(progress_df, "input_records", "remaining_records") == [
        (150, 250),
        (150, 100),
        (100, 0),
    ]
    assert progress_df.filter("meets_target != (duration_ms < 1000)").isEmpty()


def test_backlog_batch_is_split_across_tasks(spark, hops, tmp_path):
    change_ids = [
        hashlib.sha512(b"%d" % number).hexdigest()
        for number in range(DEFAULT_RECORD_LIMIT)
    ]
    write_stream_file(
        Path(hops.topic),
        records(*(make_envelope(change_id, "a", "U") for change_id in change_ids)),
        schemas.TOPIC_RECORD,
    )
    with temporary_settings(spark, {"spark.sql.files.minPartitionNum": "4"}):
        original_conf = spark.conf.getAll
        with as_backlog(read_topic(spark, hops.topic), DEFAULT_RECORD_LIMIT) as (
            topic_path,
            files_per_batch,
        ):
            progress_df = catch_up(
                spark,
                topic_path,
                hops.stage,
                hops.checkpoints,
                str(tmp_path / "log"),
                files_per_batch,
            )
        assert spark.conf.getAll == original_conf
    assert collect_rows(progress_df, "input_records", "remaining_records") == [
        (len(change_ids), 0)
    ]
    staged_df = read_stage(spark, hops.stage)
    assert collect_sorted_rows(staged_df, "change_id") == [
        (change_id,) for change_id in sorted(change_ids)
    ]
    rows_per_file = collect_rows(
        staged_df.groupBy("_metadata.file_path").count(), "count"
    )
    assert max(rows_per_file)[0] <= len(change_ids) / 2


def test_staging_reuses_generated_code_and_sets_processed_at_per_batch(spark, hops):
    metrics = spark._jvm.org.apache.spark.metrics.source.CodegenMetrics

    def stage_and_count_compilations(batch_count: int) -> int:
        for _ in range(batch_count):
            write_stream_file(
                Path(hops.topic),
                records(make_envelope("c", "a", "U")),
                schemas.TOPIC_RECORD,
            )
        start_stager(
            spark, hops.topic, hops.stage, hops.checkpoints, limit=1
        ).awaitTermination()
        return metrics.METRIC_COMPILATION_TIME().getCount()

    start_ms = time.time_ns() // 10**6
    warmup_compilations = stage_and_count_compilations(1)
    assert stage_and_count_compilations(3) == warmup_compilations
    timestamps = set(
        collect_rows(
            read_stage(spark, hops.stage).select(F.unix_millis("processed_at"))
        )
    )
    assert len(timestamps) == 4
    assert all(
        start_ms <= timestamp_ms <= 1000 * time.time() for (timestamp_ms,) in timestamps
    )


@pytest.mark.parametrize(
    "chosen, used", [(None, "FileSystem"), ("FileContext", "FileContext")]
)
def test_local_catch_up_uses_filesystem_checkpoint_manager_unless_overridden(
    spark, hops, tmp_path, monkeypatch, chosen, used
):
    conf_key = "spark.sql.streaming.checkpointFileManagerClass"
    observed_managers = []
    manager_template = "org.apache.spark.sql.execution.streaming.checkpointing.{}BasedCheckpointFileManager"

    def start_stager_spy(*args, **kwargs):
        observed_managers.append(spark.conf.get(conf_key, None))
        return start_stager(*args, **kwargs)

    monkeypatch.setattr("changewake.streaming.catch_up.start_stager", start_stager_spy)
    write_stream_file(
        Path(hops.topic), records(make_envelope("c1", "a", "U")), schemas.TOPIC_RECORD
    )
    with temporary_settings(
        spark, {conf_key: manager_template.format(chosen)} if chosen else {}
    ):
        catch_up(
            spark, hops.topic, hops.stage, hops.checkpoints, str(tmp_path / "log"), 1
        )
    assert observed_managers == [manager_template.format(used)]
    assert spark.conf.get(conf_key, None) is None

    # The regular streaming job resumes from the same checkpoint.
    write_stream_file(
        Path(hops.topic), records(make_envelope("c2", "a", "U")), schemas.TOPIC_RECORD
    )
    start_stager(spark, hops.topic, hops.stage, hops.checkpoints).awaitTermination()
    assert collect_sorted_rows(read_stage(spark, hops.stage), "change_id") == [
        ("c1",),
        ("c2",),
    ]


def test_catch_up_deletes_expired_metadata_logs(spark, hops, tmp_path):
    def append_and_catch_up(file_count: int):
        for _ in range(file_count):
            write_stream_file(
                Path(hops.topic),
                records(make_envelope("c", "a", "U")),
                schemas.TOPIC_RECORD,
            )
        return catch_up(
            spark, hops.topic, hops.stage, hops.checkpoints, str(tmp_path / "log"), 1
        )

    short_retention_conf = {
        "spark.sql.streaming.minBatchesToRetain": "2",
        "spark.sql.streaming.fileSource.log.compactInterval": "2",
        "spark.sql.streaming.fileSink.log.compactInterval": "2",
    }
    first_batch_logs = [
        Path(hops.checkpoints, "sources/0/0"),
        Path(hops.stage, "_spark_metadata/0"),
    ]
    with temporary_settings(spark, short_retention_conf):
        append_and_catch_up(1)
        for log_file in first_batch_logs:
            os.utime(log_file, (time.time() - 120,) * 2)
        assert append_and_catch_up(4).count() == 5
    assert not any(log_file.exists() for log_file in first_batch_logs)
    assert read_stage(spark, hops.stage).count() == 5


def test_kafka_uri_parsing_and_record_conversion(spark, odd_dataset):
    assert KafkaTopic.parse("/data/topic") is None
    ssl_uri = with_client_settings(
        "kafka://one:9092,two:9092", {"security.protocol": "SSL"}
    )
    assert KafkaTopic.parse(ssl_uri).reader_options(500) == {
        "kafka.security.protocol": "SSL",
        "includeHeaders": "true",
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "cdc_orders",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    feed_rows = [
        make_feed_row(f"c{second}", "ab"[second % 2], "update", second)
        for second in (3, 0, 2, 1)
    ]
    envelopes_df = capture.build_cdc_envelopes(
        create_literal_df(spark, feed_rows, schemas.CHANGE_FEED)
    )
    produced_df = topic_sink.to_ordered_kafka_records(
        capture.encode_records(envelopes_df)
    )
    change_ids = [
        json.loads(value)["change_id"]
        for key, value, _ in collect_rows(produced_df)
        if key == b"b"
    ]
    assert change_ids == ["c1", "c3"]
    metadata_columns = {
        "partition": F.lit(0),
        "offset": F.lit(2**40),
        "timestamp": F.now(),
    }
    consumed_df = from_kafka(produced_df.withColumns(metadata_columns))
    assert consumed_df.schema.simpleString() == schemas.TOPIC_RECORD.simpleString()
    assert collect_sorted_rows(consumed_df, "published_at") == [
        (time_at(second),) for second in range(4)
    ]
