"""Small input tables that satisfy their constraints (ids, non-null columns) but are otherwise full of edge cases.

All names, addresses and malformed values are synthetic. Values are drawn from short lists so that ties, duplicates
and collisions are common.
"""

from __future__ import annotations

import json
import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

from tests.support import add_input_file, at, record

_DAY = 86_400

_TIME_OFFSETS_S = [
    -3 * _DAY,
    -0.000001,
    0,
    0,
    0,
    4.999999,
    5,
    9.5,
    15,
    60,
    60.000001,
    600,
    1200,
    7 * _DAY - 60,
    7 * _DAY + 1,
]
_TIME_OFFSETS_S += [hour * 3600 for hour in range(1, 9)]

_IDS = [-4, 0, 1, 2, 3, 5, 7, 8, 13, 21, 34, 2**32 + 1, 2**53 + 1]
_TEXTS = ["", " ", "Ada", "ada", " Ada  B ", "Zoë O'Neil-Roy"]
_TEXTS += ['say "hi" \\ bye', "tab\tline\nbreak", "日本語", "😀", "a@b@c"]
_WORDS = ["log", "Log,", "LOG!", "the", "stream", "re-play", "straße"]
_WORDS += ["λόγο", "😀", "a=b", "--", "x\u00a0y", "p\u3000q"]
_STATUSES = ["placed", "paid", "shipped", "Paid", "", None, 7]
_AMOUNTS = [0, 12, 12.5, -1, 1e21, "12.50", "-3", "1e3", True, None]
_EVENT_IDS = [f"e{number}" for number in range(12)] + ["", None, 5]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "7",
    '"text"',
    '{"event_id": "cut',
    "{'event_id': 'e1'}",
    '{"event_id": "e1"} tail',
]
_TRACE_IDS = [b"t1", b"t2", "é".encode(), b"", None, b"\xff\xfe"]

_GROUPS = ["fraud-scan", "sensor-archive", ""]
_EDGE_CASE_TOPICS = [
    "Orders",
    "orders\n",
    "007",
    "a/b=c%d",
    "primary.orders",
    "_system",
    "",
]


def write_edge_case_tables(folder: Path, seed: int = 1) -> Path:
    """Write every input table to ``folder``."""
    for name, rows in _TableBuilder(seed).tables().items():
        add_input_file(folder, name, rows)
    return folder


class _TableBuilder:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list]:
        pick = self.pick
        customers = [
            (id_, pick(_TEXTS), pick(_TEXTS), pick(_TEXTS), self.time(), self.time())
            for id_ in _IDS[:-2]
        ]
        amounts = [Decimal(text) for text in ("0.00", "-0.01", "12.50", "99999999.99")]
        orders = [
            (
                id_,
                pick(_IDS),
                pick(_TEXTS),
                pick(amounts),
                pick(_STATUSES[:-1]),
                self.time(),
                self.time(),
            )
            for id_ in _IDS
        ]
        updates = [
            (
                update_id,
                pick(["o1", "o2", "é3", "", None]),
                pick(["c1", "c1", "c2", "", None]),
                pick(_STATUSES[:-1]),
                pick(
                    [
                        2.675,
                        0.125,
                        -0.375,
                        1.005,
                        1e15 + 0.25,
                        float("inf"),
                        float("nan"),
                        None,
                    ]
                ),
                self.time(),
            )
            for update_id in range(-5, 150, 3)
        ]
        feeds = ["console", "sentences", "other"]
        lines = [
            (line_id, pick(feeds), self.line(), at(pick(_TIME_OFFSETS_S)))
            for line_id in range(-3, 200, 2)
        ]
        records = self.log(self.topics(), 70) + self.log(
            dict.fromkeys(_EDGE_CASE_TOPICS, self.event), 4
        )
        documents = [
            (index, str(doc_id), self.envelope()[1] or "{}", self.time())
            for index in ("customers-index", "orders-index", "other")
            for doc_id in ["07", "", *self.random.sample(_IDS, 8)]
        ]
        offset_syncs = [
            (*self.position(records), self.random.randrange(9), at(0))
            for _ in range(150)
        ]
        return {
            "src_customers": customers,
            "src_orders": orders,
            "order_updates": self.with_copies(updates),
            "text_lines": lines,
            "documents": [(doc_id, self.sentence()[1]) for doc_id in range(20)],
            "topic_records": self.with_copies(records),
            "remote_records": self.with_copies(self.remote(records)),
            "topic_configs": self.configs(),
            "offset_commits": self.commits(records),
            "offset_syncs": self.with_copies(offset_syncs),
            "producer_sends": self.sends(records),
            "consumer_attempts": self.with_copies(self.attempts(records)),
            "index_documents": documents,
        }

    def topics(self) -> dict:
        pick = self.pick
        return {
            "customers": self.envelope,
            "orders": self.envelope,
            "order-events": self.event,
            "payments": self.event,
            "probes": self.event,
            "sensor-readings": self.reading,
            "sentences": self.sentence,
            "console-input": self.sentence,
            "enriched-output": self.worker_output,
            "snapshot-output": self.worker_output,
            "tally-changelog": lambda: (
                self.key(),
                pick(["1", "-20", "007", "1\n", "+1", "9" * 19, "٣", "", None]),
            ),
        }

    def log(self, topic_generators: dict, records_per_topic: int) -> list[dict]:
        rows = []
        for topic, generate_key_value in topic_generators.items():
            last_offsets = {0: 490, 1: 0, 2: 2**33, 7: 3, 3: -2}
            for _ in range(records_per_topic):
                partition = self.pick([0, 0, 0, 1, 2, 2, 3, 7])
                last_offsets[partition] += self.pick([1, 1, 1, 2, 10**9])
                rows.append(
                    record(
                        topic,
                        partition,
                        last_offsets[partition],
                        *generate_key_value(),
                        self.pick(_TIME_OFFSETS_S),
                        self.headers(),
                    )
                )
        return rows

    def remote(self, records: list[dict]) -> list[dict]:
        topic_names = [
            "payments",
            "customers",
            "heartbeats",
            "east.payments",
            "east.backup.east.payments",
        ]
        topic_names += ["app.logs", "east", "backup.", "primary.a.b"]
        cluster_records = [
            {**row, "cluster_name": cluster}
            for cluster in ("backup", "east", "primary")
            for row in self.log(dict.fromkeys(topic_names, self.event), 8)
        ]
        source_records = [
            row for row in records if row["topic"] in ("orders", "payments")
        ]
        mirrored_records = [
            {
                **row,
                "cluster_name": "backup",
                "topic": f"primary.{row['topic']}",
                "record_offset": offset,
            }
            for offset, row in enumerate(self.random.choices(source_records, k=120))
        ]
        unmatched_records = [
            {**record("primary.orders", 9, 0), "cluster_name": name}
            for name in ("backup", "silent")
        ]
        return cluster_records + mirrored_records + unmatched_records

    def configs(self) -> list[tuple]:
        return [
            ("customers", 3, "compact", 1, None, "snappy"),
            ("orders", 2, "delete", 7 * _DAY * 1000, 150, "GZIP"),
            ("order-events", 4, "Compact", None, 0, "gzip"),
            ("payments", 0, None, -1, None, "zstd"),
            ("sensor-readings", 8, "compact", None, -1, "lz4"),
            ("sentences", 3, None, 2**63 - 1, 12, None),
            ("probes", -1, None, 0, None, ""),
            ("_system", 1, "compact", None, None, None),
            ("unused", 2, None, None, None, "zstd"),
        ]

    def commits(self, records: list[dict]) -> list[tuple]:
        rows = []
        for commit_id in range(120):
            topic, partition, offset = self.position(records)
            committed_offset = self.pick([offset, offset, offset + 1, 0, -1, 2**40])
            topic = self.pick([topic] * 9 + ["unused", "gone"])
            rows.append(
                (
                    commit_id,
                    self.pick(_GROUPS),
                    topic,
                    partition,
                    committed_offset,
                    at(self.pick(_TIME_OFFSETS_S)),
                )
            )
        return rows

    def sends(self, records: list[dict]) -> list[tuple]:
        pick = self.pick
        target_records = [
            row for row in records if row["topic"] in ("probes", "payments")
        ]
        rows = []
        for send_id in range(120):
            topic, partition, offset = self.position(target_records)
            request = (
                send_id,
                pick(range(6)),
                pick(["fast", "", None]),
                topic,
                pick(_EVENT_IDS[:-1]),
                None,
            )
            outcome = (
                pick([partition] * 5 + [None]),
                pick([offset] * 5 + [None]),
                pick([None] * 5 + ["", "Timeout"]),
            )
            rows.append((*request, at(pick(_TIME_OFFSETS_S)), self.time(), *outcome))
        return rows

    def attempts(self, records: list[dict]) -> list[tuple]:
        pick = self.pick
        rows = []
        for _ in range(400):
            group, (topic, partition, offset) = pick(_GROUPS), self.position(records)
            position = (topic, partition, pick([offset] * 9 + [offset - 1]))
            for _ in range(pick([1, 1, 2, 3, 6])):
                outcome = (at(pick(_TIME_OFFSETS_S)), pick([None, "timeout", ""]))
                rows.append(
                    (len(rows), group, pick(["one", "two", None]), *position, *outcome)
                )
        return rows

    def envelope(self) -> tuple:
        pick = self.pick
        data = {
            name: pick([*_TEXTS, None, 3])
            for name in ("name", "email", "country", "product")
        }
        data |= {
            name: pick([*_IDS[:9], None, "5", 5.0, 2**63])
            for name in ("id", "customer_id")
        }
        data |= {"amount": pick(_AMOUNTS), "status": pick(_STATUSES)}
        data |= {"created_at": self.json_time(), "updated_at": self.json_time()}
        operation = pick(
            ["snapshot_or_insert", "insert", "update", "delete", "Delete", None]
        )
        key = pick([str(pick(_IDS))] * 4 + ["07", "k1", "", None])
        return key, self.value(
            {
                "operation": operation,
                "data": pick([self.some_of(data)] * 8 + ["text", [1]]),
            }
        )

    def event(self) -> tuple:
        pick = self.pick
        data = {
            "order_id": pick(["o1", "o2", 1]),
            "status": pick(_STATUSES),
            "amount": pick(_AMOUNTS),
        }
        data |= {
            "customer_id": pick(["c1", None]),
            "currency": pick(["EUR", None]),
            "Tags": [1],
            "a.b": {"c": 1},
        }
        event = {
            "event_id": pick(_EVENT_IDS),
            "event_version": pick([1, 2, 3, 3, 5, 2**40, 2.0, "2", None]),
        }
        event |= {
            "occurred_at": self.json_time(),
            "emitted_at": self.json_time(),
            "source": pick(["till", 1]),
        }
        return self.key(), self.value(
            {**event, "data": pick([self.some_of(data)] * 9 + [None, 3])}
        )

    def reading(self) -> tuple:
        sequence = self.pick([-1, 1, 2, 3, 3, 9, 4.0, "5"])
        return self.key(), self.value(
            {
                "sensor_id": self.key(),
                "reading": self.pick(_AMOUNTS),
                "sequence": sequence,
            }
        )

    def worker_output(self) -> tuple:
        pick = self.pick
        entries = [
            {"word": "log", "count": 3},
            {"word": "", "count": 0},
            {"word": "x", "count": "1"},
            {"count": 2},
            7,
        ]
        texts = [*_TEXTS, "😀é" * 40, None, 1]
        output = {
            name: pick(texts) for name in ("original", "sentence", "processed_at")
        }
        output |= {"word_count": pick([3, "3", 2**40]), "char_count": pick([0, 1.5])}
        top_words = pick(
            [self.random.choices(entries, k=pick([0, 3, 8]))] * 4 + [None, "none"]
        )
        return None, self.value({**output, "top_words": top_words})

    def sentence(self) -> tuple:
        words = self.random.choices(
            [*_WORDS, *(f"w{number}" for number in range(12))],
            k=self.pick([0, 1, 3, 9]),
        )
        return self.key(), self.pick(
            [self.pick([" ", "\t\n", "\x1f"]).join(words)] * 9 + [None]
        )

    def line(self) -> str | None:
        return self.pick(
            [self.sentence()[1]] * 4
            + ["user:login", "é:a:b", ":no key", "no value:", " a : b "]
        )

    def value(self, fields: dict) -> str | None:
        valid_json = json.dumps(
            self.some_of(fields), ensure_ascii=self.pick([True, False])
        )
        return self.pick(
            [valid_json] * 8 + [f" \n{valid_json}\t", self.pick(_MALFORMED_PAYLOADS)]
        )

    def some_of(self, fields: dict) -> dict:
        return {
            name: value for name, value in fields.items() if self.random.random() < 0.95
        }

    def key(self) -> str | None:
        return self.pick(
            ["hot", "hot", "hot", "Hot", "k1", "ké", "😀", "\uffff", "", None]
        )

    def time(self) -> datetime | None:
        return self.pick([at(self.pick(_TIME_OFFSETS_S))] * 6 + [None])

    def json_time(self) -> str | int:
        valid_timestamp = at(self.pick(_TIME_OFFSETS_S)).isoformat() + self.pick(
            ["", "Z", "+00:00", "+08:00", "-03:30"]
        )
        return self.pick(
            [valid_timestamp] * 16
            + ["2025-02-30T00:00:00", "2025-03-10 00:00:00", "2025-03-10", 1741564800]
        )

    def headers(self) -> list | None:
        trace_headers = [
            (self.pick(["trace-id", "trace-id", "Trace-Id"]), self.pick(_TRACE_IDS))
            for _ in range(self.pick([1, 2]))
        ]
        return self.pick([trace_headers, [], None])

    def position(self, records: list[dict]) -> tuple:
        row = self.pick(records)
        return row["topic"], row["partition_no"], row["record_offset"]

    def with_copies(self, rows: list) -> list:
        rows_with_duplicates = rows + self.random.choices(rows, k=len(rows) // 3)
        self.random.shuffle(rows_with_duplicates)
        return rows_with_duplicates
