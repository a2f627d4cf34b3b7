"""Serializers and deserializers for record keys and values, which the log stores as raw bytes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    conv,
    lpad,
    octet_length,
    try_validate_utf8,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from logloom.functions import json_values


@dataclass(frozen=True)
class Codec:
    """Column expressions that serialize values to bytes and back. Nulls bypass both and always stay null.

    ``decode`` returns null for malformed input.
    """

    encode: Callable[[Column], Column]
    decode: Callable[[Column], Column]


# Raw bytes, passed through unchanged.
RAW = Codec(lambda value: value.cast("binary"), lambda data: data)

# UTF-8 text.
TEXT = Codec(
    lambda value: value.cast("string").cast("binary"),
    lambda data: try_validate_utf8(data.cast("string")),
)

# 8-byte big-endian two's complement integers.
INTEGER = Codec(
    lambda value: unhex(lpad(F.hex(value.cast("bigint")), 16, "0")),
    lambda data: when(
        octet_length(data) == 8, conv(F.hex(data), 16, -10).cast("bigint")
    ),
)


def json_codec(schema: str) -> Codec:
    """Build a codec that serializes structs of the DDL ``schema`` as UTF-8 JSON objects and parses them strictly."""
    return Codec(
        lambda value: TEXT.encode(json_values.struct_to_json(value, schema)),
        lambda data: json_values.json_to_struct(TEXT.decode(data), schema),
    )


def python_codec(
    dumps: Callable[[Any], bytes], loads: Callable[[bytes], Any], data_type: str
) -> Codec:
    """Build a custom codec for values of the DDL ``data_type``. Bytes that ``loads`` cannot parse decode to null."""
    spark_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(spark_type)

    def encode(values: pa.Array) -> pa.Array:
        return pa.array(
            [None if value is None else dumps(value) for value in values.to_pylist()],
            pa.binary(),
        )

    def try_deserialize(data: bytes | None) -> Any:
        try:
            return None if data is None else pa.scalar(loads(data), arrow_type).as_py()
        except Exception:
            return None

    def decode(values: pa.Array) -> pa.Array:
        return pa.array(map(try_deserialize, values.to_pylist()), arrow_type)

    return Codec(arrow_udf(encode, "binary"), arrow_udf(decode, spark_type))
