"""Column expressions for a record's key, headers and size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    encode,
    isnotnull,
    java_method,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract_all,
    shiftright,
    struct,
    transform,
    try_element_at,
    try_validate_utf8,
    when,
)

# Bundled with Spark. Its one-argument ``hash32`` hashes the UTF-8 bytes with the seed 0x9747b28c.
_MURMUR2_CLASS = "org.apache.commons.codec.digest.MurmurHash2"
_MURMUR2_SEED = 0x9747B28C
_MURMUR2_FACTOR = 0x5BD1E995


def key_hash(key: Column | str) -> Column:
    """Return the key's 32-bit MurmurHash2 with the sign bit cleared, matching log producers; null for a null key.

    Spark treats Java method calls as non-deterministic, so project the result into its own column before
    joining or aggregating on it.
    """
    signed_hash = java_method(lit(_MURMUR2_CLASS), lit("hash32"), key).cast("int")
    return when(isnotnull(key), signed_hash.bitwiseAND(0x7FFFFFFF))


def bytes_hash(key: Column | str) -> Column:
    """Compute `key_hash` for binary keys, which cannot be passed to the Java class. Results match for UTF-8 text."""

    def multiply_uint32(value: Column) -> Column:
        return (value * _MURMUR2_FACTOR).bitwiseAND(0xFFFFFFFF)

    def xor_shift(value: Column, shift: int) -> Column:
        return transform(array(value), lambda x: x.bitwiseXOR(shiftright(x, shift)))[0]

    def mix_block(state: Column, hex_block: Column) -> Column:
        little_endian = conv(
            concat(*(hex_block.substr(pos, 2) for pos in (7, 5, 3, 1))), 16, 10
        ).cast("bigint")
        full_block_state = multiply_uint32(state).bitwiseXOR(
            multiply_uint32(xor_shift(multiply_uint32(little_endian), 24))
        )
        return when(length(hex_block) == 8, full_block_state).otherwise(
            multiply_uint32(state.bitwiseXOR(little_endian))
        )

    def finalize(state: Column) -> Column:
        return (
            xor_shift(multiply_uint32(xor_shift(state, 13)), 15)
            .bitwiseAND(0x7FFFFFFF)
            .cast("int")
        )

    blocks = regexp_extract_all(F.hex(key), lit(".{1,8}"), 0)
    return aggregate(
        blocks, lit(_MURMUR2_SEED).bitwiseXOR(octet_length(key)), mix_block, finalize
    )


def key_partition(key: Column | str, partition_count: Column | int) -> Column:
    """Return the partition that a key hashes to."""
    return key_hash(key) % partition_count


def non_empty_key() -> Column:
    """Return the record key as consumers see it, with empty keys converted to null."""
    return nullif(col("record_key"), lit(""))


def byte_size(text: Column | str) -> Column:
    """Return the length in UTF-8 bytes, or 0 for null."""
    return coalesce(octet_length(text), lit(0)).cast("bigint")


def single_header(name: str, value: Column | str) -> Column:
    """Build a one-element header array with key ``name`` and ``value`` encoded as UTF-8 text."""
    return array(
        struct(
            lit(name).alias("key"), encode(concat_ws("", value), "UTF-8").alias("value")
        )
    )


def header_text(name: str) -> Column:
    """Return the value of the last header called ``name``, or null if it is missing or not valid UTF-8."""
    last_header = try_element_at(
        F.filter("headers", lambda header: header["key"] == name), lit(-1)
    )
    return try_validate_utf8(last_header["value"].cast("string"))
