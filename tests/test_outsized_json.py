"""Test that JSON exceeding the default parser limits is still parsed strictly. The malformed values are synthetic."""

import pytest

from logloom.functions.json_values import decode
from logloom.operators.evolution import profile_fields
from tests.support import create_df, record, collect_tuples

LONG_NAME = '"' + 'n\\"' * 30_000 + '": 1'

OVERSIZED_MEMBERS = {
    "string": lambda: '"note": "' + "x" * 21_000_000 + '"',
    "name": lambda: f'"a": "b", {LONG_NAME}, "c": ["{"y" * 60_000}"], {LONG_NAME}',
    "number": lambda: '"n": ' + "7" * 1_100,
    "nesting": lambda: '"data": {"deep": '
    + '[{"]":' * 20_000
    + "1"
    + "}]" * 20_000
    + "}",
}


def create_topic_records_df(spark, values):
    return create_df(
        spark,
        "topic_records",
        [record("t", 0, offset, None, value) for offset, value in enumerate(values)],
    )


@pytest.mark.parametrize("kind", OVERSIZED_MEMBERS)
def test_parses_json_with_oversized_member(spark, kind):
    records_df = create_topic_records_df(
        spark, ['{"id": "first", ' + OVERSIZED_MEMBERS[kind]() + ', "id": "last"}']
    )
    assert collect_tuples(
        decode(records_df, "id string, data string"), "readable", "id", "data"
    ) == [(True, "last", None)]
    assert ("id", "string") in collect_tuples(
        profile_fields(records_df), "field_name", "json_type"
    )


def test_fallback_parsing_rejects_malformed_json(spark):
    suffixes = [
        ", 'a': 1}",
        ', "a": NaN}',
        ', "a": 01}',
        ",}",
        "} x",
        "},1],[{}",
        ', "a": "\\x"}',
        ', "a": "\t"}',
        "",
    ]
    malformed_name = '{"' + "n" * 60_000 + '\\x": 1}'
    malformed_nested = '{"a": ' + "[" * 1_100 + "1 2" + "]" * 1_100 + "}"
    records_df = create_topic_records_df(
        spark,
        [
            malformed_name,
            malformed_nested,
            *("{" + LONG_NAME + suffix for suffix in suffixes),
        ],
    )
    assert set(collect_tuples(decode(records_df, "a bigint"), "readable")) == {(False,)}


def test_parsing_of_oversized_numbers_matches_python(spark):
    zeros = "0" * 100_001
    numbers = [
        template.format(zeros)
        for template in (
            "1{}",
            "-1{}",
            "12.5{}1",
            "7.{}",
            "3{}e-100001",
            "0.{}1",
            "2E+{}",
        )
    ]
    malformed = [
        template.format(zeros) for template in ("0{}", "1{}.", "+1{}", "1{}e", "1{}-1")
    ]
    records_df = create_topic_records_df(
        spark,
        [
            f'{{"text": "{n}", "whole": {n}, "any": {n}}}'
            for n in [*numbers, *malformed]
        ],
    )
    decoded_df = decode(records_df, "text string, whole bigint, any double")
    actual = [
        row[1:]
        for row in collect_tuples(decoded_df, "record_offset", "text", "whole", "any")
    ]
    assert actual == [
        *((number, None, float(number)) for number in numbers),
        *[(None, None, None)] * len(malformed),
    ]


def test_oversized_field_names_are_profiled_untruncated_and_unescaped(spark):
    prefix = "n" * 60_000
    records_df = create_topic_records_df(
        spark,
        [
            f'{{"{prefix}a": 1, "{prefix}b": true}}',
            f'{{"{prefix}\\u0061": 2, "data": {{"{prefix}": []}}}}',
        ],
    )
    assert collect_tuples(
        profile_fields(records_df),
        "field_level",
        "field_name",
        "json_type",
        "record_count",
    ) == [
        ("data", prefix, "array", 1),
        ("top", "data", "object", 1),
        ("top", f"{prefix}a", "number", 2),
        ("top", f"{prefix}b", "boolean", 1),
    ]
