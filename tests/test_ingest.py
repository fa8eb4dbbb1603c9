"""Tests for message parsing and validation. All malformed messages are synthetic."""

import json
import random

from changewake import schemas
from changewake.jobs.backfill import repair_and_replay
from changewake.jobs.reporting import quarantine_rejected
from changewake.operators import ingest
from changewake.plans.ingest import decode_records
from changewake.session import create_literal_df
from changewake.sinks.folders import latest_version
from tests.builders import (
    make_envelope,
    record,
    records,
    collect_rows,
    collect_sorted_rows,
)
from tests.comparison import run_sql


def topic(spark, rows):
    return create_literal_df(spark, rows, schemas.TOPIC_RECORD)


def test_message_truncated_at_any_position_is_malformed(spark):
    message = json.dumps(
        make_envelope("c", "a", "U", amount=12.5, nested={"x": [1]})
    ).encode()
    truncated_df = topic(
        spark, records(*(message[:length] for length in range(len(message))))
    )
    reasons = collect_rows(
        ingest.get_rejected_records(ingest.open_records(truncated_df)), "reason"
    )
    assert reasons == [("malformed_json",)] * len(message)


def test_fuzzed_message_validation_matches_python_json_parser(spark):
    rng, texts = random.Random(0), []
    for _ in range(20_000):
        payload = rng.choice([{"amount": "5", "note": 'é"'}, "oops", [1, {}], None])
        fields = make_envelope("c", "a", "U") | {
            "payload": payload,
            "extra": [1.5, True, "x"],
        }
        text = json.dumps(dict(rng.sample(list(fields.items()), len(fields))))
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text))
            replacement = rng.choice(["", *'{}[]",:\\ \n0-.e'])
            text = text[:position] + replacement + text[position + rng.randint(0, 1) :]
        texts.append(text)

    def is_valid(text: str) -> bool:
        try:
            fields, _ = json.JSONDecoder().raw_decode(text.lstrip())
            return (
                None not in (fields["change_id"], fields["order_id"])
                and fields["op"] == "U"
            )
        except (ValueError, KeyError, TypeError):
            return False

    events = ingest.parse_valid_events(
        topic(spark, records(*(text.encode() for text in texts)))
    )
    assert {text for (text,) in collect_rows(events, "value_text")} == set(
        filter(is_valid, texts)
    )


def test_accepts_invalid_payloads_numeric_ids_and_trailing_text(spark):
    messages = records(
        make_envelope("c0", "a", "I") | {"payload": "oops"},
        make_envelope("c1", "", "U", amount=1500)
        | {"change_id": 7, "extra": [1], "evt_ts": None},
        json.dumps(make_envelope("c2", "a", "D", amount="0")).encode()
        + b" trailing \xff",
    )
    events = ingest.parse_valid_events(topic(spark, messages))
    assert collect_sorted_rows(
        events, "change_id", "order_id", "amount", "is_high_value"
    ) == [
        ("7", "", 1500.0, True),
        ("c0", "a", None, False),
        ("c2", "a", 0.0, False),
    ]


def test_overflowing_json_number_parses_as_infinity(spark):
    template = (
        b'{"change_id": "c", "order_id": "a", "op": "U", "payload": {"amount": %b}}'
    )
    amounts = {
        b"-1e400": float("-inf"),
        b"12345678.90": 12345678.9,
        rb'"\"Infinity\""': None,
    }
    events = ingest.parse_valid_events(
        topic(spark, records(*(template % text for text in amounts)))
    )
    assert [
        amount for _, amount in collect_sorted_rows(events, "msg_offset", "amount")
    ] == list(amounts.values())


def test_quarantine_stores_raw_bytes_and_first_rejection_reason(spark, tmp_path):
    expected = [
        (None, "malformed_json"),
        (b"", "malformed_json"),
        (b"\xff\x00", "malformed_json"),
        (b'[{"change_id": "c", "order_id": "a", "op": "I"}]', "malformed_json"),
        (b"{}", "missing_change_id"),
        (b'{"payload": 3}', "missing_change_id"),
        (b'{"change_id": "c", "op": "X"}', "missing_order_id"),
        (b'{"change_id": "c", "order_id": "a"}', "invalid_op"),
        (b'{"change_id": "c", "order_id": "a", "op": "i"}', "invalid_op"),
    ]
    messages = topic(spark, records(*(value for value, _ in expected)))
    quarantined_df = quarantine_rejected(messages, str(tmp_path))
    assert (
        collect_rows(quarantined_df.orderBy("msg_offset"), "msg_value", "reason")
        == expected
    )


def test_repair_recovers_only_undelivered_changes(spark, tmp_path):
    messages = [
        record(0, make_envelope("lost", None, " delete "), msg_key=b"a"),
        record(1, make_envelope("delivered", "a", "u")),
        record(2, make_envelope("delivered", "a", "U")),
        record(3, make_envelope("hopeless", None, "U"), msg_key=b"\xff"),
        record(4, b"{"),
    ]
    quarantine_path = str(tmp_path / "quarantine")
    recovered_df = repair_and_replay(
        topic(spark, messages), str(tmp_path / "stage"), quarantine_path
    )
    assert collect_rows(recovered_df, "change_id", "op", "order_id") == [
        ("lost", "D", "a")
    ]
    quarantined_df = spark.read.parquet(latest_version(spark, quarantine_path))
    assert collect_sorted_rows(quarantined_df, "msg_offset", "reason") == [
        (3, "missing_order_id"),
        (4, "malformed_json"),
    ]


def test_decode_records_matches_python_decoding(spark, odd_dataset):
    raw_records = run_sql(
        odd_dataset, "FROM topic_records ORDER BY topic_partition, msg_offset"
    )
    expected = [
        (None if value is None else value.decode(errors="replace"),)
        for value in raw_records["msg_value"].to_pylist()
    ]
    decoded_df = decode_records(spark, odd_dataset).orderBy(
        "topic_partition", "msg_offset"
    )
    assert collect_rows(decoded_df, "value_text") == expected
