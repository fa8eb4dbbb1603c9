"""Tests for streaming jobs. The harness replays each batch to simulate a crash before commit."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from changewake import schemas
from changewake.session import create_literal_df
from changewake.sources.files import stream_folder
from changewake.streaming import activity, alerts, joins, late_data, orders, sessions
from tests.builders import (
    DAY,
    HOUR,
    time_at,
    make_change_row,
    make_envelope,
    make_feed_row,
    delete_last_commit,
    write_stream_file,
    record,
    records,
    collect_sorted_rows,
)


class LiveJobHarness:
    def __init__(self, spark, root: Path, start, read, schema=schemas.TOPIC_RECORD):
        self.spark = spark
        self.root = root
        self.start = start
        self.read = read
        self.schema = schema
        self.offset = 0

    def receive(self, *rows: dict):
        stream_df = stream_folder(
            self.spark,
            write_stream_file(self.root / "in", rows, self.schema),
            self.schema,
        )
        job_dir = self.root / "job"
        self.start(stream_df, str(job_dir)).awaitTermination()
        delete_last_commit(job_dir / "checkpoint")
        self.start(stream_df, str(job_dir)).awaitTermination()
        return self.read(self.spark, str(job_dir))

    def send(self, *values: dict | None):
        self.offset += len(values)
        return self.receive(*records(*values, first_offset=self.offset - len(values)))


@pytest.fixture
def job(spark, tmp_path):
    return lambda *args: LiveJobHarness(spark, tmp_path, *args)


def test_stale_update_does_not_restore_deleted_order(job):
    harness = job(orders.start_current_orders, orders.read_current_orders)
    harness.send(
        make_envelope("c1", "a", "I", 0), make_envelope("c3", "a", "D", 2 * DAY)
    )
    assert collect_sorted_rows(
        harness.send(make_envelope("c2", "a", "U", DAY)), "is_deleted"
    ) == [(True,)]
    reinserted_df = harness.send(make_envelope("c4", "a", "I", 3 * DAY))
    assert collect_sorted_rows(reinserted_df, "change_id", "is_deleted") == [
        ("c4", False)
    ]


def test_totals_retract_large_amount_without_precision_loss(job):
    def make_update(order, second, **document):
        return make_feed_row(
            f"{order}{second}", order, "update", second, full_document=document
        )

    harness = job(
        orders.start_live_totals, orders.read_live_totals, schemas.CHANGE_FEED
    )
    harness.receive(
        make_update("a", 0, amount="0.1"), make_update("b", 0, amount="1e300")
    )
    after_update_df = harness.receive(make_update("b", DAY, amount="5", currency="EUR"))
    assert collect_sorted_rows(after_update_df) == [
        ("EUR", "", 1, 5.0),
        ("USD", "", 1, 0.1),
    ]
    after_delete_df = harness.receive(make_feed_row("gone", "b", "delete", 2 * DAY))
    assert collect_sorted_rows(after_delete_df) == [("USD", "", 1, 0.1)]


def test_idle_order_is_flagged_as_stalled_and_cleared_by_late_record(job):
    harness = job(orders.start_stalled_orders, orders.read_stalled_orders)
    assert harness.send(
        make_envelope("c1", "a", "I", 0), make_envelope("c2", "b", "U", DAY)
    ).isEmpty()
    stalled_df = harness.send(make_envelope("c3", "b", "U", DAY + 1))
    assert collect_sorted_rows(stalled_df) == [("a", time_at(0), time_at(DAY), None)]
    assert harness.send(
        make_envelope("c4", "a", "U", DAY, status="COMPLETED")
    ).isEmpty()


def test_windows_deduplicate_redeliveries_and_include_late_records(job):
    harness = job(activity.start_activity_windows, activity.read_activity_windows)
    harness.send(
        make_envelope("c1", "a", "U", 0, amount="5"),
        make_envelope("c2", "a", "U", 9 * DAY),
    )
    windows_df = harness.send(
        make_envelope("c1", "a", "U", 0, amount="nan"), make_envelope("c3", "a", "U", 1)
    )
    assert collect_sorted_rows(windows_df) == [
        (time_at(0), "U", 3, 2, 1, 5.0),
        (time_at(9 * DAY), "U", 1, 1, 0, None),
    ]


def test_late_edit_merges_sessions_across_midnight(job):
    harness = job(
        sessions.start_edit_sessions, sessions.read_edit_sessions, schemas.STAGED
    )
    isolated_edits = [
        make_change_row("c1", second=-1800),
        make_change_row("c1", second=1800),
        make_change_row("c9", second=DAY),
    ]
    assert harness.receive(*isolated_edits).count() == 3
    assert collect_sorted_rows(
        harness.receive(make_change_row("c2", op="D", second=0))
    ) == [
        ("a", time_at(-1800), time_at(1800), 2, True),
        ("a", time_at(DAY), time_at(DAY), 1, False),
    ]


def test_high_value_alert_fires_once_per_threshold_crossing(job):
    harness = job(alerts.start_high_value_alerts, alerts.read_high_value_alerts)
    high_value_update = make_envelope("c2", "a", "U", 2, amount="1000")
    harness.send(make_envelope("c1", "a", "I", 1, amount="5"), high_value_update)
    stale_update = make_envelope("c0", "a", "U", 0, amount="1")
    harness.send(
        stale_update, high_value_update, make_envelope("c3", "a", "U", 3, amount="2e3")
    )
    alerts_df = harness.send(
        make_envelope("c4", "a", "D", 4), make_envelope("c5", "a", "I", 5, amount="3e3")
    )
    assert collect_sorted_rows(alerts_df, "change_id", "previous_amount") == [
        ("c2", 5.0),
        ("c5", None),
    ]


def test_error_rate_alert_clears_when_rate_drops_below_threshold(job):
    def make_records_at_start(offsets, value):
        return [record(offset, value, published_at=time_at(0)) for offset in offsets]

    harness = job(alerts.start_error_rate_alerts, alerts.read_error_rate_alerts)
    valid_envelope = make_envelope("c", "a", "U")
    alerts_df = harness.receive(
        *make_records_at_start([0], None),
        *make_records_at_start(range(1, 1000), valid_envelope),
    )
    assert collect_sorted_rows(alerts_df, "total", "rejected") == [(1000, 1)] * 4
    assert harness.receive(*make_records_at_start([1000], valid_envelope)).isEmpty()


def test_enrichment_appends_each_row_once(spark, job):
    documents_df = create_literal_df(
        spark, [{"doc_id": "a", "order_id": "b"}], schemas.ORDER_DOCUMENT
    )

    def start(staged_df, job_dir):
        return joins.start_enrichment(staged_df, documents_df, job_dir)

    harness = job(start, joins.read_enriched, schemas.STAGED)
    harness.receive(make_change_row("c1", "a"))
    enriched_df = harness.receive(make_change_row("c2", "b"))
    assert collect_sorted_rows(enriched_df, "order_id", "has_document") == [
        ("a", True),
        ("b", False),
    ]


def test_stream_join_matches_across_batches_and_evicts_expired_state(spark, tmp_path):
    def create_stream(name, rows, schema):
        return stream_folder(
            spark, write_stream_file(tmp_path / name, rows, schema), schema
        )

    def run_join(topic_rows, staged_rows):
        streams = create_stream("in", topic_rows, schemas.TOPIC_RECORD), create_stream(
            "out", staged_rows, schemas.STAGED
        )
        query = joins.start_processing_latency(*streams, str(tmp_path / "job"))
        query.awaitTermination()
        return sum(state.numRowsTotal for state in query.lastProgress.stateOperators)

    initial_state_size = run_join(
        [record(n, make_envelope(f"c{n}", "a", "U")) for n in range(50)], []
    )
    staged_at = {"c0": HOUR, "c1": HOUR + 2, "x": DAY}
    staged_rows = [
        make_change_row(change_id, processed_at=time_at(second))
        for change_id, second in staged_at.items()
    ]
    final_state_size = run_join(
        [record(DAY, make_envelope("y", "a", "U"))], staged_rows
    )
    assert final_state_size < 10 < initial_state_size
    latency_df = joins.read_processing_latency(spark, str(tmp_path / "job"))
    assert collect_sorted_rows(latency_df, "change_id", "latency_ms") == [
        ("c0", 3_600_000)
    ]


def test_watermark_drops_and_counts_late_rows_and_evicts_state_across_restarts(
    spark, tmp_path
):
    job_dir = str(tmp_path / "job")
    batches = [
        [
            make_change_row("c1"),
            make_change_row("c1"),
            make_change_row("c2", second=HOUR),
            make_change_row("x", evt_ts="1970-01-01"),
        ],
        [
            make_change_row("c2", second=HOUR),
            make_change_row("c3", second=3001),
            *[make_change_row("late", second=3000)] * 2,
        ],
        [make_change_row("c4", second=DAY), make_change_row("untimed", evt_ts=None)],
        [make_change_row("c5", second=DAY)],
    ]
    state_sizes = []
    for batch_id, rows in enumerate(batches):
        stream_df = stream_folder(
            spark,
            write_stream_file(tmp_path / "in", rows, schemas.STAGED),
            schemas.STAGED,
        )
        if batch_id == 1:
            late_data.start_deduplication(stream_df, job_dir).awaitTermination()
            delete_last_commit(Path(job_dir, "checkpoint"))
        query = late_data.start_deduplication(stream_df, job_dir)
        query.awaitTermination()
        state_sizes.append(
            min(state.numRowsTotal for state in query.lastProgress.stateOperators)
        )
    deduplicated_rows = collect_sorted_rows(
        late_data.read_deduplicated(spark, job_dir), "change_id"
    )
    assert deduplicated_rows == [
        (f"c{number}",) for number in range(1, 6)
    ] and state_sizes == [2, 2, 3, 2]
    report_df = late_data.read_late_rows(spark, job_dir).drop("batch_day", "watermark")
    assert collect_sorted_rows(report_df) == [
        (0, 4, 0, 1, 2, 1),
        (1, 4, 0, 2, 1, 1),
        (2, 2, 1, 0, 1, 0),
        (3, 1, 0, 0, 1, 0),
    ]


def as_record(number: int, order: str, second: int) -> dict:
    return record(number, make_envelope(f"c{number}", order, "I", second, amount="5"))


def as_feed_row(number: int, order: str, second: int) -> dict:
    return make_feed_row(
        f"c{number}", order, "update", second, full_document={"amount": "5"}
    )


def as_staged(number: int, order: str, second: int) -> dict:
    return make_change_row(f"c{number}", order, second=second)


@pytest.mark.parametrize(
    ("start", "schema", "row"),
    [
        (orders.start_current_orders, schemas.TOPIC_RECORD, as_record),
        (orders.start_stalled_orders, schemas.TOPIC_RECORD, as_record),
        (alerts.start_high_value_alerts, schemas.TOPIC_RECORD, as_record),
        (orders.start_live_totals, schemas.CHANGE_FEED, as_feed_row),
        (sessions.start_edit_sessions, schemas.STAGED, as_staged),
    ],
)
def test_sparse_updates_have_low_write_amplification(
    spark, tmp_path, start, schema, row
):
    def run_and_list_files(rows) -> set[Path]:
        stream_df = stream_folder(
            spark, write_stream_file(tmp_path / "in", rows, schema), schema
        )
        start(stream_df, str(tmp_path / "job")).awaitTermination()
        return set(tmp_path.glob("job/**/*.parquet"))

    files_before = run_and_list_files(row(n, f"o{n}", n % 30 * DAY) for n in range(600))
    files_after = run_and_list_files(
        row(600 + n, f"o{n}", n * DAY + 1) for n in range(0, 30, 3)
    )
    assert files_before < files_after
    assert (
        10
        <= sum(pq.read_metadata(file).num_rows for file in files_after - files_before)
        <= 20
    )
