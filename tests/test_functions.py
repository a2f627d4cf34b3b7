"""Test column expressions against plain Python reference implementations on edge-case values."""

import json
import math
import random
import struct
import sys
from datetime import datetime

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from logloom.functions import emails, json_values, numbers, records, text, times
from tests.support import create_df, record


def evaluate_expression(spark, data_type, values, expression):
    df = create_df(spark, f"n int, x {data_type}", enumerate(values)).select(
        "n", expression(col("x"))
    )
    return [result for _, result in sorted(df.collect(), key=lambda row: row.n)]


def decode_all(spark, values, schema):
    decoded_df = json_values.decode(
        create_df(spark, "place int, record_value string", enumerate(values)), schema
    )
    return decoded_df.orderBy("place").collect()


def murmur2(key):
    data = key.encode()
    multiplier = 0x5BD1E995
    mask = 0xFFFFFFFF
    aligned_length = len(data) - len(data) % 4
    state = 0x9747B28C ^ len(data)
    for (block,) in struct.iter_unpack("<I", data[:aligned_length]):
        block = block * multiplier & mask
        state = (state * multiplier ^ (block ^ block >> 24) * multiplier) & mask
    if data[aligned_length:]:
        state = (
            state ^ int.from_bytes(data[aligned_length:], "little")
        ) * multiplier & mask
    state = (state ^ state >> 13) * multiplier & mask
    return (state ^ state >> 15) & 0x7FFFFFFF


def test_key_hash_matches_murmur2(spark):
    keys = [
        "21",
        "",
        "a",
        "ab",
        "abc",
        "abcd",
        "abcde",
        "é",
        "日本語",
        "😀" * 7,
        "\x00",
        "k" * 1001,
    ]
    assert murmur2("21") == 1173551340
    assert evaluate_expression(spark, "string", [*keys, None], records.key_hash) == [
        *map(murmur2, keys),
        None,
    ]


def test_decode_accepts_only_a_single_well_formed_object(spark):
    valid = [
        "{}",
        ' \t\r\n{"a": 1}\n',
        '{"a": 1, "a": 2}',
        '{"a": "]"}',
        '{"a": [{"b": {}}]}',
    ]
    # These values are intentionally invalid.
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        "3",
        '"{}"',
        "{'a': 1}",
        '{"a": 1',
        '{"a": [1',
        '{"a": 1,}',
        "{a: 1}",
    ]
    invalid += ["{} x", "{}{}", "{},{}", "{}]", "{},0]", "{}//"]
    invalid += ['{"a": NaN}', '{"a": 01}', '{"a": "\t"}', "\ufeff{}"]
    rows = decode_all(spark, valid + invalid, "a bigint")
    assert [row.readable for row in rows] == [True] * len(valid) + [False] * len(
        invalid
    )
    assert all(row.a is None for row in rows if not row.readable)


def test_decode_returns_null_on_type_mismatch(spark):
    literals = [
        "1",
        "-0",
        "1.0",
        "1e2",
        "0.1",
        "123456789.123456789",
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
    ]
    literals += [
        "1" * 50,
        '"1"',
        '""',
        '"\\u00e9\\n"',
        "true",
        "null",
        "[1]",
        '{"x": 1}',
    ]
    values = [
        "{" + ", ".join(f'"{name}": {literal}' for name in "sinb") + "}"
        for literal in literals
    ]
    for literal, row in zip(
        literals, decode_all(spark, values, "s string, i bigint, n double, b boolean")
    ):
        value = json.loads(literal)
        assert row.s == (value if type(value) is str else None)
        assert row.i == (
            value if type(value) is int and -(2**63) <= value < 2**63 else None
        )
        assert row.n == (float(value) if type(value) in (int, float) else None)
        assert row.b == (value if type(value) is bool else None)


def test_decode_keeps_last_duplicate_key_and_is_case_sensitive(spark):
    values = [
        '{"d": {"a": 1, "a": 2}}',
        '{"d": {"a": 1}, "d": {}}',
        '{"d": {"a": 1, "a": "x"}}',
        '{"D": {"a": 1}}',
    ]
    assert [row.a for row in decode_all(spark, values, "d struct<a: bigint>")] == [
        2,
        None,
        None,
        None,
    ]


def test_decode_parses_once_and_prunes_unused_fields(spark, awkward):
    schema = "a bigint, data struct<b: string, unused: string>"
    decoded_df = json_values.decode(
        spark.read.parquet(str(awkward / "topic_records.parquet")), schema
    )
    filtered_df = decoded_df.filter("readable AND a > 0 AND b = 'x'").select("a", "b")
    plan = filtered_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
    assert "data.b" in plan and "unused" not in plan


def test_decode_rejects_duplicate_column_names(spark):
    with pytest.raises(ValueError, match="same name"):
        decode_all(spark, [], "id bigint, data struct<id: bigint>")


@pytest.mark.parametrize(
    "column", ["x binary", "x interval day", "x array<binary>", "x map<int, int>"]
)
def test_rejects_types_that_are_not_json_serializable(spark, column):
    with pytest.raises(TypeError, match="JSON cannot carry"):
        json_values.to_json_compatible_columns(StructType.fromDDL(column))


def test_converts_nested_columns_to_json_compatible_values(spark):
    timestamp = datetime(2025, 3, 1, 2, 3, 4, 500)
    schema = "a array<double>, m map<string, timestamp_ntz>, s struct<t: timestamp_ntz>, none struct<t: int>"
    df = create_df(
        spark,
        schema,
        [
            (
                [1.5, math.nan],
                {"k": timestamp},
                {"t": timestamp.replace(microsecond=0)},
                None,
            )
        ],
    )
    encoded = df.select(
        json_values.encode(*json_values.to_json_compatible_columns(df.schema))
    ).first()[0]
    assert json.loads(encoded) == {
        "a": [1.5, None],
        "m": {"k": "2025-03-01T02:03:04.000500"},
        "s": {"t": "2025-03-01T02:03:04"},
        "none": None,
    }


def test_timestamps_are_parsed_strictly_and_converted_to_utc(spark):
    valid = {
        "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2025-03-09T02:30:00.5Z": datetime(2025, 3, 9, 2, 30, 0, 500000),
        "2025-03-01T01:00:00.000001+08:00": datetime(2025, 2, 28, 17, 0, 0, 1),
        "2025-03-01T00:00:00-00:30": datetime(2025, 3, 1, 0, 30),
        "2025-03-01T00:00:00-23:59": datetime(2025, 3, 1, 23, 59),
    }
    invalid = [
        "2025-02-29T00:00:00",
        "2025-03-01T24:00:00",
        "2025-03-01T00:00:60",
        "2025-03-01 00:00:00",
        "",
        None,
    ]
    invalid += [
        f"2025-03-01T00:00:00{suffix}"
        for suffix in (".", ".1234567", "z", "+0800", "+24:00", "\n", " UTC")
    ]
    results = evaluate_expression(
        spark, "string", [*valid, *invalid], times.parse_iso_time
    )
    assert results == [*valid.values()] + [None] * len(invalid)


def test_timestamp_formatting_matches_isoformat(spark):
    timestamps = [
        datetime(2025, 3, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(987, 6, 5, 4, 3, 2, 100000),
    ]
    assert evaluate_expression(spark, "timestamp_ntz", timestamps, times.iso_text) == [
        ts.isoformat() for ts in timestamps
    ]


def test_round_to_cents_matches_python_round(spark):
    rng = random.Random(1)
    values = [thousandths / 1000 for thousandths in range(-5005, 5005, 5)]
    values += [
        round(rng.uniform(0, 10**digits), 2) + 0.005
        for digits in range(18)
        for _ in range(200)
    ]
    values += [
        math.nextafter(value, direction)
        for value in (0.125, 2.0**46)
        for direction in (0, math.inf)
    ]
    values += [sys.float_info.max, sys.float_info.min]
    assert evaluate_expression(spark, "double", values, numbers.round_to_cents) == [
        round(value, 2) for value in values
    ]
    assert (
        evaluate_expression(
            spark,
            "double",
            [math.nan, math.inf, -math.inf, None],
            numbers.round_to_cents,
        )
        == [None] * 4
    )


TEXTS = [
    "",
    "  The quick-brown fox, (and) it's FOX!  ",
    "İstanbul ΟΔΟΣ ΣΑΣ-Α Straße ﬁn TITLE title ǅ",
    "no\u200bsplit\ufeffhere\u180eeither 😀 [kept] a/b",
    "x".join(character for character in map(chr, range(0x3001)) if character.isspace()),
]


@pytest.fixture(params=["en", "tr"])
def jvm_locale(spark, request):
    locale = getattr(spark._jvm, "java.util.Locale")
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag(request.param))
    yield
    locale.setDefault(original_locale)


def test_text_functions_match_python_in_any_locale(spark, jvm_locale):
    def tokenize(value):
        normalized = "".join(
            character
            for character in value.lower()
            if character not in text.PUNCTUATION
        )
        return [word for word in normalized.split() if word not in text.STOP_WORDS]

    assert evaluate_expression(spark, "string", TEXTS, text.meaningful_words) == [
        tokenize(value) for value in TEXTS
    ]
    assert evaluate_expression(spark, "string", TEXTS, text.upper) == [
        value.upper() for value in TEXTS
    ]
    assert evaluate_expression(spark, "string", TEXTS, text.piece_count) == [
        len(value.split()) for value in TEXTS
    ]


def test_email_defaults_masking_and_tokenization(spark):
    # The names, addresses and secret are synthetic test data.
    assert evaluate_expression(
        spark, "string", ["Mira  El-Tan"], emails.default_email
    ) == ["mira..el-tan@example.com"]
    masked = evaluate_expression(
        spark, "string", ["a@b@C.example", "none", "end@"], emails.masked_email
    )
    assert masked == ["***@C.example", "***", "***@"]
    default_tokens = evaluate_expression(
        spark, "string", ["a@b.example"], emails.email_token
    )
    assert default_tokens != evaluate_expression(
        spark,
        "string",
        ["a@b.example"],
        lambda email: emails.email_token(email, "secret"),
    )


def test_header_text_uses_last_matching_header(spark):
    header_lists = [
        [("id", b"1"), ("other", b"2"), ("id", b"3")],
        [("id", b"1"), ("id", b"\xff")],
        [("ID", b"1")],
        [],
        None,
    ]
    df = create_df(
        spark,
        "topic_records",
        [record("t", 0, n, headers=headers) for n, headers in enumerate(header_lists)],
    )
    rows = df.orderBy("record_offset").select(records.header_text("id")).collect()
    assert [value for (value,) in rows] == ["3", None, None, None, None]
