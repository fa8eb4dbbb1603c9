"""Tests on small inputs with hand-calculated expected results."""

from changewake import schemas
from changewake.operators import ingest, lineage, quality, reports, topic_health
from changewake.operators.delivery import reconcile_delivery
from changewake.plans.catalog import QUERIES
from changewake.session import create_literal_df
from changewake.sources.dataset import Dataset
from tests.builders import (
    HOUR,
    time_at,
    make_change_row,
    make_envelope,
    make_feed_row,
    record,
    records,
    collect_rows,
    collect_sorted_rows,
    write_dataset,
)


def test_avg_latency_is_rounded_only_once(spark):
    def compute_avg_latency(*delays: float) -> float:
        rows = [
            make_change_row(f"c{n}", loaded_at=time_at(delay))
            for n, delay in enumerate(delays)
        ]
        return reports.avg_load_latency(
            create_literal_df(spark, rows, schemas.LOADED)
        ).first()[0]

    assert compute_avg_latency(*[1.005] * 999, 1.004999) == 1.0
    assert (compute_avg_latency(1.005), compute_avg_latency(-1.005)) == (1.01, -1.01)


def test_validation_and_schema_drift_both_parse_unquoted_nan(spark):
    message = (
        b'{"change_id": "c", "op": "U", "order_id": "a", "payload": {"amount": NaN}}'
    )
    topic_df = create_literal_df(
        spark, records(message, message[:-2]), schemas.TOPIC_RECORD
    )
    assert ingest.parse_valid_events(topic_df).count() == 1
    drift_df = quality.detect_envelope_schema_drift(topic_df).filter(
        "field_scope = 'payload'"
    )
    actual = collect_rows(drift_df, "field_name", "json_type", "records", "expected")
    assert actual == [("amount", "number", 1, False)]


def test_consumer_lag_uses_end_offset_at_commit_time(spark):
    publish_times = {0: 5, 1: 10, 2: 11, 4: 20, 3: 200}
    topic_records = [
        record(offset, None, published_at=time_at(second))
        for offset, second in publish_times.items()
    ]
    commits = [
        dict(zip(schemas.CONSUMER_OFFSET.names, ("etl", 0, offset, time_at(second))))
        for second, offset in [(0, 0), (10, 1), (30, 2), (30, 3), (300, 9)]
    ]
    lag_df = topic_health.compute_consumer_lag(
        create_literal_df(spark, commits, schemas.CONSUMER_OFFSET),
        create_literal_df(spark, topic_records, schemas.TOPIC_RECORD),
    )
    assert collect_sorted_rows(lag_df, "committed_at", "end_offset", "lag_offsets") == [
        (time_at(0), None, None),
        (time_at(10), 2, 1),
        (time_at(30), 5, 2),
        (time_at(300), 5, 0),
    ]


def test_lineage_identifies_hop_where_change_was_lost_or_altered(spark, tmp_path):
    tables = {
        "change_feed": [
            make_feed_row(token, "a", "update", 1)
            for token in ("altered", "lost", "lost")
        ],
        "topic_records": [
            record(0, make_envelope("altered", "a", "U", amount="0")),
            record(2 * HOUR, make_envelope("too recent", "a", "U")),
        ],
        "staged_events": [make_change_row("altered", amount=10.0)],
    }
    dataset = Dataset(spark, write_dataset(tmp_path, **tables))
    hop_dfs = dataset.feed, dataset.records, dataset.staged, dataset.warehouse
    assert collect_rows(reconcile_delivery(*hop_dfs)) == [
        ("feed_to_topic", "lost", time_at(1), 2)
    ]
    lineage_df = lineage.build_change_lineage(*hop_dfs)
    assert collect_sorted_rows(
        lineage_df, "change_id", "last_hop", "altered", "captured_copies"
    ) == [
        ("altered", "stage", True, 1),
        ("lost", "feed", False, 2),
        ("too recent", "topic", False, 0),
    ]


def test_lag_incident_spans_empty_buckets_and_ends_at_healthy_bucket(spark, tmp_path):
    load_times_and_lags = [(10, 6), (700, 90), (910, 6), (920, 5), (1300, 7)]
    rows = [
        make_change_row(
            f"c{load_time}", second=load_time - lag, loaded_at=time_at(load_time)
        )
        for load_time, lag in load_times_and_lags
    ]
    incidents_df = QUERIES["lag_incidents"](
        spark, write_dataset(tmp_path, orders_analytics=rows)
    )
    assert collect_sorted_rows(incidents_df) == [
        (time_at(0), time_at(900), 2, 2, 90),
        (time_at(1200), time_at(1500), 1, 1, 7),
    ]


def test_scd2_opens_new_version_on_value_change_or_after_delete(spark, tmp_path):
    history = [("I", "5"), ("U", "5.0"), ("U", "6"), ("D", "0"), ("I", "6")]
    envelopes = [
        make_envelope(f"c{n}", "a", op, n, amount=amount)
        for n, (op, amount) in enumerate(history)
    ]
    dataset_dir = write_dataset(tmp_path, topic_records=records(*reversed(envelopes)))
    versions_df = QUERIES["order_versions"](spark, dataset_dir)
    assert collect_sorted_rows(
        versions_df, "version_no", "amount", "valid_from", "valid_to"
    ) == [
        (1, 5.0, time_at(0), time_at(2)),
        (2, 6.0, time_at(2), time_at(3)),
        (3, 6.0, time_at(4), None),
    ]


def test_post_images_use_deltas_instead_of_newer_full_document(spark, tmp_path):
    def make_update_row(second: int, **delta) -> dict:
        event_fields = {
            "full_document": {"status": "PAID"},
            "update_description": delta,
        }
        return make_feed_row(f"c{second}", "a", "update", second, **event_fields)

    feed = [
        make_feed_row(
            "c0", "a", "insert", 0, full_document={"status": "NEW", "amount": "5"}
        ),
        make_update_row(1, updated_fields={"status": "HELD"}),
        make_update_row(
            2, updated_fields={"status": "PAID"}, removed_fields=["amount"]
        ),
    ]
    post_images_df = QUERIES["exact_update_images"](
        spark, write_dataset(tmp_path, change_feed=feed)
    )
    assert collect_sorted_rows(
        post_images_df, "change_id", "status", "amount_text", "lookup_differs"
    ) == [
        ("c0", "NEW", "5", False),
        ("c1", "HELD", "5", True),
        ("c2", "PAID", None, False),
    ]
