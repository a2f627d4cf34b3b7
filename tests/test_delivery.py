"""Tests for retries and external system connectors. Test doubles replace only the final network call."""

import json
import sys
import urllib.error
import uuid
from collections import Counter
from dataclasses import dataclass, field
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException
from pyspark.sql.functions import current_timestamp, lit

from logloom.jobs.delivery import RetryingSender
from logloom.operators.retries import (
    DeliveryFailure,
    RetryPolicy,
    DestinationUnavailableError,
)
from logloom.sources.broker import (
    RELIABLE_PRODUCER_CONFIG,
    Broker,
    from_kafka_rows,
    to_kafka_rows,
)
from logloom.sources.database import Database
from logloom.sources.search import SearchService
from logloom.sources.tables import Tables
from logloom.streaming.live import LiveIndexer, publish_database
from tests.support import add_input_file, create_df, record, collect_tuples

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FAST_RETRY_POLICY = RetryPolicy(
    max_attempts=4, first_backoff_ms=2, max_backoff_ms=5, request_size=2
)


class ScriptedSender:
    """Fake sender that uses each record's value as a script, with one response code per attempt.

    The codes are ``o`` (ok), ``t`` (timeout), ``r`` (refused), ``d`` (destination down) and ``b`` (bug).
    """

    def __init__(self):
        self.tries = Counter()

    def __call__(self, rows):
        codes = [row["record_value"][self.tries[row["record_offset"]]] for row in rows]
        self.tries.update(row["record_offset"] for row in rows)
        if "d" in codes:
            raise DestinationUnavailableError("down")
        if "b" in codes:
            raise KeyError("bug")
        return [
            {
                "o": None,
                "t": DeliveryFailure("timeout", True),
                "r": DeliveryFailure("refused", False),
            }[code]
            for code in codes
        ]


def run_delivery(spark, tmp_path, *scripts):
    sender = RetryingSender(
        spark, str(tmp_path), "sender", ScriptedSender(), FAST_RETRY_POLICY
    )
    records_df = create_df(
        spark,
        "topic_records",
        [record("t", 0, n, None, script) for n, script in enumerate(scripts)],
    )
    sender.send(records_df.coalesce(1))
    return sender


def test_retries_transient_errors_with_backoff_but_not_permanent_errors(
    spark, tmp_path
):
    sender = run_delivery(spark, tmp_path, "o", "tto", "r", "tr", "tttt")
    assert collect_tuples(
        sender.receipts.read(), "record_offset", "attempts", "backoff_ms", "outcome"
    ) == [
        (0, 1, 0, "delivered"),
        (1, 3, 2 + 4, "delivered"),
        (2, 1, 0, "rejected"),
        (3, 2, 2, "rejected"),
        (4, 4, 2 + 4 + 5, "gave up"),
    ]
    dead_letters = collect_tuples(sender.dead_letters.read(), "record_value", "error")
    assert dead_letters == [("r", "refused"), ("tr", "refused"), ("tttt", "timeout")]


def test_recovers_from_short_outage(spark, tmp_path):
    assert collect_tuples(
        run_delivery(spark, tmp_path, "ddo").receipts.read(), "attempts", "outcome"
    ) == [(3, "delivered")]


@pytest.mark.parametrize(("script", "message"), [("dddd", "down"), ("b", "bug")])
def test_persistent_outage_or_unexpected_error_fails_job(
    spark, tmp_path, script, message
):
    with pytest.raises(PythonException, match=message):
        run_delivery(spark, tmp_path, script)


@dataclass(frozen=True)
class FakeSearchService(SearchService):
    """Fake search service that writes each request to the directory ``url`` and rejects document ID 13."""

    def post(self, body):
        Path(self.url, f"{uuid.uuid4().hex}.ndjson").write_bytes(body)
        ids = [json.loads(line)["index"]["_id"] for line in body.splitlines()[::2]]
        return {
            "items": [
                {
                    "index": (
                        {"status": 400, "error": "no"}
                        if id_ == "13"
                        else {"status": 201}
                    )
                }
                for id_ in ids
            ]
        }


def test_live_indexer_sends_latest_version_of_each_document(spark, tmp_path):
    keys_and_values = [
        ("1", {"v": 1}),
        ("1", '{"v":\r\n2}'),
        ("13", {}),
        ("2", "not json"),
    ]
    add_input_file(
        tmp_path,
        "topic_records",
        [record("orders", 0, n, *pair) for n, pair in enumerate(keys_and_values)],
    )
    indexer = LiveIndexer(
        spark,
        str(tmp_path / "job"),
        FakeSearchService(str(tmp_path)),
        FAST_RETRY_POLICY,
    )
    indexer.run(Tables(spark, str(tmp_path)).record_stream())
    lines = [
        json.loads(line)
        for file in tmp_path.glob("*.ndjson")
        for line in file.read_bytes().splitlines()
    ]
    sent_docs = {
        tuple(action["index"].values()): body
        for action, body in zip(lines[::2], lines[1::2], strict=True)
    }
    assert (
        sent_docs == {("orders-index", "1"): {"v": 2}, ("orders-index", "13"): {}}
        and len(lines) == 4
    )
    assert collect_tuples(
        indexer.delivery.dead_letters.read(), "record_key", "error"
    ) == [("13", '400 "no"')]
    assert collect_tuples(indexer.unusable.read(), "record_key", "error") == [
        ("2", "undecodable")
    ]


@pytest.mark.parametrize(
    ("error", "raised"),
    [
        (TimeoutError(), DestinationUnavailableError),
        (
            urllib.error.HTTPError("", 503, "busy", None, None),
            DestinationUnavailableError,
        ),
        (urllib.error.HTTPError("", 401, "who", None, None), urllib.error.HTTPError),
    ],
)
def test_search_service_distinguishes_outages_from_other_errors(
    monkeypatch, error, raised
):
    def fail(*_, **__):
        raise error

    monkeypatch.setattr("urllib.request.urlopen", fail)
    with pytest.raises(raised):
        SearchService("http://search.invalid")(
            [{"index_name": "i", "doc_id": "1", "doc_body": "{}"}]
        )


def test_records_round_trip_through_kafka_row_format(spark, awkward):
    records_df = Tables(spark, str(awkward)).records()
    kafka_df = to_kafka_rows(records_df).withColumns(
        {"offset": lit(0), "timestamp": current_timestamp()}
    )
    assert from_kafka_rows(kafka_df).columns == records_df.columns
    preserved_columns = [
        "topic",
        "partition_no",
        "record_key",
        "record_value",
        "headers",
    ]
    assert (
        from_kafka_rows(kafka_df)
        .select(*preserved_columns)
        .exceptAll(records_df.select(*preserved_columns))
        .isEmpty()
    )


def test_user_config_overrides_reliable_producer_defaults():
    options = Broker("broker.invalid:9092", {"acks": "1"}).client_options(
        RELIABLE_PRODUCER_CONFIG
    )
    assert (options["kafka.bootstrap.servers"], options["kafka.acks"]) == (
        "broker.invalid:9092",
        "1",
    )


class FakeDatabase(Database):
    """Fake database backed by the Spark session's temporary views."""

    def load(self, spark, **options):
        return (
            spark.sql(options["query"])
            if "query" in options
            else spark.table(options["dbtable"])
        )


@dataclass(frozen=True)
class RecordingBroker(Broker):
    """Fake broker that captures the keys of the records written to it."""

    keys: list = field(default_factory=list)

    def write(self, records_df):
        self.keys.extend(
            bytes(key) for (key,) in collect_tuples(to_kafka_rows(records_df), "key")
        )


def test_publishes_each_database_row_to_broker_once(spark, tmp_path):
    broker = RecordingBroker("")
    for row_count in (3, 3, 4):
        spark.range(row_count).createOrReplaceTempView("items")
        publish_database(spark, FakeDatabase(""), ["items"], broker, str(tmp_path))
    assert broker.keys == [b"1", b"2", b"3"]
    with pytest.raises(ValueError, match="not a table name"):
        FakeDatabase("").rows_above(spark, "items; --", 0)
