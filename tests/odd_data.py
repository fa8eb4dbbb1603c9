"""Generate a small synthetic dataset with ties, duplicates, boundary values and malformed records.

Values are drawn from short lists, so collisions that are rare in real data occur frequently. The
data is skewed: one order accounts for a third of the rows.
"""

import json
import random
from datetime import UTC, datetime, timedelta

NAN, INF = float("nan"), float("inf")

ORDER_IDS = ["", "None", "a", "A", "a ", "注文", "😀", "\uffee", 'x,"y"\r\n\\']
ORDER_IDS += [f"order-{number}" for number in range(50)]
AMOUNTS = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -0.0,
    -5.5,
    12.25,
    12.25,
    999.99,
    1000.0,
    2500.0,
    1e9,
]
AMOUNT_TEXTS = [
    None,
    "",
    "None",
    "nan",
    "-nan",
    "INF",
    "-Infinity",
    "1e400",
    "1d",
    "0x1p3",
    "1,0",
]
AMOUNT_TEXTS += [
    " 12.5\n",
    "5",
    "5.",
    "5.0",
    "+.5",
    "-3",
    "999.99",
    "1000",
    "1e3",
    "2500",
    "７",
]
STATUSES = [
    None,
    "",
    "None",
    "created",
    "PAID",
    "(deleted)",
    *["CREATED", "COMPLETED"] * 2,
]
CURRENCIES = [None, "", "usd", "USD", "USD", "EUR"]
USERS = [None, "", "None", "ann", "Ann", "bo"]
INVALID_TIMESTAMPS = [
    None,
    "",
    "None",
    "12:30",
    "2024-02-30",
    "Timestamp(1709600000000, 1)",
    " 2024-01-05",
]
TIME_STEPS_SECONDS = [0, 0, 0, 1, 5, 600, 1800, 1801, 3600, 43200, 86399]
DELAYS_SECONDS = [-1, 0, 0.000001, 0.1, 1, 5, 5.000001, 60, 3600, 3601, 172800]


def generate_edge_case_tables(seed: int, size: int = 400) -> dict[str, list[dict]]:
    generator = _EdgeCaseRowGenerator(seed, size)
    staged_rows = [
        generator.staged(datetime(2024, 2, 22, tzinfo=UTC), 5) for _ in range(size)
    ]
    events_by_key = {
        (row["resume_token"], row["captured_at"]): row
        for row in generator.many(generator.event)
    }
    return {
        "change_feed": generator.with_repeats(list(events_by_key.values())),
        "topic_records": generator.many(generator.record),
        "consumer_offsets": generator.with_repeats(generator.many(generator.commit)),
        "staged_events": generator.with_repeats(staged_rows),
        "orders_analytics": [
            generator.loaded(change_id)
            for change_id in generator.change_ids
            if change_id != "c1"
        ],
        "order_documents": [
            generator.document(doc_id)
            for doc_id in [*ORDER_IDS[::2], *generator.change_ids[1:]]
        ],
    }


class _EdgeCaseRowGenerator:
    def __init__(self, seed: int, size: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.size = size
        self.change_ids = ["", *(f"c{number}" for number in range(size))]
        self.offsets = {0: 0, 1: 2**33 - 70, 7: 60}

    def many(self, row_factory) -> list[dict]:
        return [row_factory() for _ in range(self.size)]

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.choices(rows, k=len(rows) // 10)

    def rarely(self, edge_cases: list, default):
        return self.pick(edge_cases) if self.random.random() < 0.12 else default

    def order(self) -> str:
        return "hot" if self.random.random() < 1 / 3 else self.pick(ORDER_IDS)

    def change_id(self) -> str:
        return self.rarely([""], self.pick(self.change_ids))

    def moment(self, start: datetime, days: int) -> datetime:
        return start + timedelta(
            days=self.random.randrange(days), seconds=self.pick(TIME_STEPS_SECONDS)
        )

    def later(self, timestamp: datetime) -> datetime:
        return timestamp + timedelta(seconds=self.pick(DELAYS_SECONDS))

    def spelled(self, event_time: datetime) -> str | None:
        iso_timestamps = [
            f"{event_time:%Y-%m-%d}",
            f"{event_time:%Y-%m-%d %H:%M:%S}.0005",
            f"{event_time:%Y-%m-%dT%H:%M:%S}Z",
            f"{event_time:%Y-%m-%dT%H:%M:%S}-00:30",
        ]
        bson_timestamp = (
            f"Timestamp({int(event_time.timestamp())}, {self.pick([0, 9, 10])})"
        )
        return self.rarely(
            INVALID_TIMESTAMPS, self.rarely(iso_timestamps, bson_timestamp)
        )

    def fields(self) -> dict:
        fields = {
            "order_id": self.rarely(
                [None, "", "None", "a"], f"b{self.random.randrange(1500)}"
            ),
            "user_id": self.pick(USERS),
            "status": self.pick(STATUSES),
            "amount": self.pick(AMOUNT_TEXTS),
            "currency": self.pick(CURRENCIES),
            self.pick(["", "Status", "ü.x", "note"]): self.pick(
                [None, "{}", 'say "hi": "']
            ),
        }
        return {
            name: value for name, value in fields.items() if self.random.random() < 0.9
        }

    def staged(self, start: datetime, days: int) -> dict:
        event_time = self.moment(start, days)
        return {
            "change_id": self.change_id(),
            "op": self.pick("IUURD"),
            "order_id": self.order(),
            "amount": self.pick(AMOUNTS),
            "is_high_value": self.pick([True, False]),
            "evt_ts": self.spelled(event_time),
            "processed_at": self.later(event_time),
        }

    def loaded(self, change_id: str) -> dict:
        start = datetime(2024, 1, 11, tzinfo=UTC) + timedelta(
            days=self.pick([0, 3, 17, 24, 42])
        )
        row = self.staged(start, 3)
        return row | {
            "change_id": change_id,
            "loaded_at": self.later(row["processed_at"]),
        }

    def record(self) -> dict:
        event_time = self.moment(datetime(2024, 2, 22, tzinfo=UTC), self.pick([5, 14]))
        order_id = self.order()
        partition = self.pick([0, 0, 1, 7])
        self.offsets[partition] += self.rarely([2, 3, 64, 130], 1) if partition else 1
        envelope = {
            "change_id": self.rarely([None, 7, True], self.change_id()),
            "op": self.rarely(
                [None, "i", " Delete ", "X", "", "ınsert"], self.pick("IUURD")
            ),
            "order_id": self.rarely([None, 7], order_id),
            "payload": self.rarely(
                [None, "oops", [1], 3, {"amount": 1500.5}, {}], self.fields()
            ),
            "evt_ts": self.spelled(event_time),
        } | self.rarely([{"trace": [{"a": "}"}]}, {"replayed": False}], {})
        encoded = json.dumps(envelope, ensure_ascii=self.pick([True, False])).encode()
        truncated = encoded[: self.random.randrange(len(encoded))]
        invalid_values = [
            None,
            b"",
            b"null",
            b"{}",
            b"\xff\xfe",
            b"[%b]" % encoded,
            truncated,
            truncated,
        ]
        return {
            "topic_partition": partition,
            "msg_offset": self.offsets[partition],
            "msg_key": self.rarely([None, b"", b"\xff"], order_id.encode()),
            "msg_value": self.rarely(
                invalid_values, self.rarely([b" %b #eom}" % encoded], encoded)
            ),
            "published_at": self.later(event_time),
        }

    def commit(self) -> dict:
        partition = self.pick([0, 1, 1, 99])
        return {
            "consumer_group": self.pick(["etl", "ETL", "archive"]),
            "topic_partition": partition,
            "next_offset": self.offsets.get(partition, 5)
            - self.random.randrange(-3, 150),
            "committed_at": self.moment(datetime(2024, 2, 21, tzinfo=UTC), 4),
        }

    def event(self) -> dict:
        event_time = self.moment(datetime(2024, 3, 4, tzinfo=UTC), 8)
        order_id = self.order()
        edge_case_keys = [
            None,
            order_id,
            order_id,
            '{"$oid":5}',
            '{"$oid":"a"',
            '{"$oid":"a","x":1}',
        ]
        oid_key = json.dumps(
            {"$oid": order_id}, separators=self.pick([None, (",", ":")])
        )
        cluster_time = {
            "t": int(event_time.timestamp()),
            "i": self.rarely([None], self.pick([0, 9, 10])),
        }
        operation_types = ["insert", "update", "update", "replace", "delete"]
        document = self.fields()
        updated_fields = {
            name: document[name] for name in list(document)[self.random.randrange(6) :]
        }
        update_description = {
            "updated_fields": self.pick(
                [None, updated_fields, updated_fields, self.fields()]
            ),
            "removed_fields": self.pick([None, [], [], ["status"], [None, "amount"]]),
        }
        return {
            "resume_token": self.change_id(),
            "operation_type": self.rarely(
                [None, "drop", "Insert"], self.pick(operation_types)
            ),
            "document_key": self.rarely(edge_case_keys, oid_key),
            "full_document": self.rarely([None, {}], document),
            "cluster_time": self.rarely([None, {"t": -1, "i": 1}], cluster_time),
            "update_description": self.rarely([None], update_description),
            "wall_time": self.rarely([None], event_time),
            "captured_at": self.later(event_time),
        }

    def document(self, doc_id: str) -> dict:
        last_updated = self.moment(datetime(2024, 3, 1, tzinfo=UTC), 4)
        return {
            "doc_id": doc_id,
            "order_id": self.pick([None, "b1", "a"]),
            "user_id": self.pick(USERS),
            "status": self.pick(STATUSES),
            "amount": self.rarely(
                [1e-9, 1e300, *AMOUNTS], float(self.random.randrange(5, 60))
            ),
            "currency": self.pick(CURRENCIES),
            "last_updated": self.rarely([None], last_updated),
        }
