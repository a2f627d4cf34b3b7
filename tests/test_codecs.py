"""Tests for non-text key and value codecs. The malformed payloads are synthetic."""

import random
import struct
from zlib import compress, decompress

from pyspark.sql import Row
from pyspark.sql.functions import col, current_timestamp, lit

from logloom.functions.codecs import INTEGER, TEXT, json_codec, python_codec
from logloom.functions.records import bytes_hash, key_hash
from logloom.jobs.typed_topics import MirroredTopics, TopicFormat
from logloom.model import RAW_RECORD_SCHEMA
from logloom.sources.broker import from_kafka_rows, to_kafka_rows
from tests.support import at, create_df, collect_tuples

BYTE_SAMPLES = [
    b"",
    b"\x00",
    b"\xff\xfe",
    b"\xed\xa0\x80",
    *map(random.Random(0).randbytes, [*range(1, 40), 100_003]),
]


def reference_murmur2(data):
    def multiply(value):
        return value * 0x5BD1E995 % 2**32

    state = 0x9747B28C ^ len(data)
    aligned_length = len(data) // 4 * 4
    for (block,) in struct.iter_unpack("<I", data[:aligned_length]):
        state = multiply(state) ^ multiply(multiply(block) ^ multiply(block) >> 24)
    if data[aligned_length:]:
        state = multiply(state ^ int.from_bytes(data[aligned_length:], "little"))
    state = multiply(state ^ state >> 13)
    return (state ^ state >> 15) % 2**31


def test_bytes_hash_matches_kafka_producer_murmur2(spark):
    hashed_df = create_df(spark, "key binary", zip([None, *BYTE_SAMPLES])).select(
        "key", bytes_hash("key")
    )
    assert dict(hashed_df.collect()) == {None: None} | {
        data: reference_murmur2(data) for data in BYTE_SAMPLES
    }
    string_keys_df = create_df(
        spark, "key string", zip(["21", "", "é😀", "a longer key"])
    )
    assert string_keys_df.filter(
        key_hash("key") != bytes_hash(col("key").cast("binary"))
    ).isEmpty()


def test_all_formats_round_trip_through_mirror_and_malformed_records_are_dead_lettered(
    spark, job
):
    event_schema = (
        "id bigint, at timestamp_ntz, data struct<note: string, tags: array<string>>"
    )
    zlib_codec = python_codec(
        lambda text: compress(text.encode()),
        lambda data: decompress(data).decode(),
        "string",
    )
    formats = {
        "raw": TopicFormat(),
        "a.b": TopicFormat(INTEGER, zlib_codec),
        "json": TopicFormat(TEXT, json_codec(event_schema)),
    }
    rows_by_topic = {
        "raw": [
            (None, b"keyless"),
            (b"tombstone", None),
            *zip(BYTE_SAMPLES, reversed(BYTE_SAMPLES)),
        ],
        "a.b": [(-(2**63), ""), (-1, None), (0, "é" * 1_000), (2**63 - 1, "\x00")],
        "json": [
            ("", Row(id=2**62 + 1, at=at(0.000001), data=Row(note='"', tags=["😀"]))),
            ("�", None),
        ],
    }
    types = {
        "raw": ("binary", "binary"),
        "a.b": ("bigint", "string"),
        "json": ("string", f"struct<{event_schema}>"),
    }
    input_dfs = {
        name: spark.createDataFrame(rows, "key {}, value {}".format(*types[name]))
        for name, rows in rows_by_topic.items()
    }

    topics = MirroredTopics(spark, job, formats, origin="east")
    malformed = [
        ("a.b", b"7 bytes", None, "undecodable_key"),
        ("a.b", bytes(8), b"not zipped", "undecodable_value"),
        ("json", b"\xff", b"{}", "undecodable_key"),
        ("json", b"k", b'{"id": 1} and more', "undecodable_value"),
    ]
    raw_records = [
        (topic, 0, offset, key, value, at(0))
        for offset, (topic, key, value, _) in enumerate(malformed)
    ]
    topics.source.log.store(create_df(spark, RAW_RECORD_SCHEMA, raw_records))
    output_dfs = topics.round_trip(input_dfs)

    for name, rows in rows_by_topic.items():
        assert sorted(
            map(tuple, output_dfs[name].select("key", "value").collect()), key=repr
        ) == sorted(rows, key=repr)
    for key, key_bytes, partition in collect_tuples(
        output_dfs["a.b"], "key", "record_key", "partition_no"
    ):
        assert (key_bytes, partition) == (
            struct.pack(">q", key),
            reference_murmur2(key_bytes) % 3,
        )
    dead_letters = collect_tuples(
        topics.standby.dead_letters.read(),
        "topic",
        "record_key",
        "record_value",
        "error",
    )
    assert set(dead_letters) == {(f"east.{topic}", *rest) for topic, *rest in malformed}


def test_from_kafka_rows_preserves_bytes_in_raw_mode(spark):
    records_df = create_df(
        spark,
        RAW_RECORD_SCHEMA,
        [("t", 0, 0, data, data, at(0)) for data in BYTE_SAMPLES],
    )
    kafka_df = to_kafka_rows(records_df).withColumns(
        {"offset": lit(0), "timestamp": current_timestamp()}
    )
    assert collect_tuples(
        from_kafka_rows(kafka_df, raw=True), "record_key", "record_value"
    ) == sorted(zip(BYTE_SAMPLES, BYTE_SAMPLES))
