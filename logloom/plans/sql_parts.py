"""Shared fragments of the DuckDB reference SQL that the tests use to verify the Spark queries.

The reference SQL implements the same logic as simply as possible, using unbounded windows and non-equi joins, and
shares only the stop words with the Spark implementation. DuckDB's JSON parser and case mapping differ from the
library's in rare edge cases, such as duplicate JSON keys and the Greek final sigma; tests against Python cover those.
"""

RECORDS = "(SELECT DISTINCT * FROM topic_records)"
ATTEMPTS = "(SELECT DISTINCT * FROM consumer_attempts)"

COMMITTED_OFFSETS = """(
    SELECT group_id, topic, partition_no, arg_max(committed_offset, commit_id) AS committed_offset
    FROM offset_commits GROUP BY ALL
)"""

SUBSCRIPTIONS = "(SELECT DISTINCT group_id, topic FROM offset_commits)"

DECLARED_PARTITIONS = "(SELECT topic, unnest(range(partition_count))::INT AS partition_no FROM topic_configs)"

OFFSET_RANGES = """(
    SELECT topic, partition_no, min(record_offset) AS first_offset, max(record_offset) + 1 AS end_offset
    FROM topic_records GROUP BY ALL
)"""

SOURCE_ROWS = """(
    SELECT 'customers' AS topic, id, created_at, updated_at FROM src_customers
    UNION ALL SELECT 'orders', id, created_at, updated_at FROM src_orders
)"""

NOW = "TIMESTAMP '2025-03-17 00:00:00'"


def with_json_doc(relation: str, column: str = "record_value") -> str:
    """Return a subquery that adds a ``doc`` column to ``relation``: ``column`` parsed as a JSON object, or null."""
    is_object = (
        f"json_type(CASE WHEN json_valid({column}) THEN {column} END) = 'OBJECT'"
    )
    return f"(SELECT *, (CASE WHEN {is_object} THEN {column} END)::JSON AS doc FROM {relation})"


def parsed_records(*topics: str) -> str:
    """Return a subquery of the deduplicated records in ``topics`` (default: all), parsed by `with_json_doc`."""
    quoted_topics = ", ".join(f"'{topic}'" for topic in topics)
    return with_json_doc(
        f"{RECORDS} WHERE topic IN ({quoted_topics})" if topics else RECORDS
    )


def string(path: str, doc: str = "doc") -> str:
    """Return SQL that extracts a JSON string field."""
    return f"CASE WHEN json_type({doc}, '$.{path}') = 'VARCHAR' THEN json_extract_string({doc}, '$.{path}') END"


def integer(path: str, doc: str = "doc") -> str:
    """Return SQL that extracts a JSON integer field."""
    value = f"TRY_CAST(json_extract_string({doc}, '$.{path}') AS BIGINT)"
    return f"CASE WHEN json_type({doc}, '$.{path}') IN ('BIGINT', 'UBIGINT') THEN {value} END"


def number(path: str) -> str:
    """Return SQL that extracts a JSON number field."""
    value = f"TRY_CAST(json_extract_string(doc, '$.{path}') AS DOUBLE)"
    return f"CASE WHEN json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {value} END"


def time(path: str) -> str:
    """Return SQL that parses an ISO 8601 JSON field into a UTC timestamp."""
    pattern = r"^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):(\d\d))?$"
    parts = f"regexp_extract({string(path)}, '{pattern}', ['wall', 'sign', 'hh', 'mm'])"
    utc_offset_minutes = "coalesce(TRY_CAST(t.sign || t.hh AS INT) * 60 + TRY_CAST(t.sign || t.mm AS INT), 0)"
    return _let(
        "t", parts, f"TRY_CAST(t.wall AS TIMESTAMP) - to_minutes({utc_offset_minutes})"
    )


def seconds(start: str, end: str) -> str:
    """Return SQL for ``end`` minus ``start`` in seconds."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def murmur2(key: str) -> str:
    """Return SQL for Austin Appleby's 32-bit MurmurHash2 of a UTF-8 string (seed 0x9747b28c, sign bit cleared)."""
    return murmur2_of_hex(f"hex(encode({key}))")


def murmur2_of_hex(hex_bytes: str) -> str:
    """Return SQL for the `murmur2` hash of hex-encoded bytes."""

    def multiply_by_m(value: str) -> str:
        return f"(({value}) * {0x5BD1E995} % {2**32})"

    def read_uint32_le(index: str) -> str:
        hex_pairs = " || ".join(
            f"substr(bytes, ({index}) * 8 + {offset}, 2)" for offset in (7, 5, 3, 1)
        )
        return f"('0x0' || {hex_pairs})::BIGINT"

    mixed_block = _let(
        "k", multiply_by_m(read_uint32_le("i")), multiply_by_m("xor(k, k >> 24)")
    )
    blocks = f"list_transform(range(len(bytes) // 8), lambda i: {mixed_block})"
    initial_hash = f"xor({0x9747B28C}, len(bytes) // 2)"
    body_hash = f"list_reduce({blocks}, lambda state, block: xor({multiply_by_m('state')}, block), {initial_hash})"
    hash_with_tail = multiply_by_m(f"xor(body, {read_uint32_le('len(bytes) // 8')})")
    combined_hash = _let(
        "body",
        body_hash,
        f"CASE WHEN len(bytes) % 8 = 0 THEN body ELSE {hash_with_tail} END",
    )
    mixed_hash = _let("whole", combined_hash, multiply_by_m("xor(whole, whole >> 13)"))
    return _let(
        "bytes", hex_bytes, _let("h", mixed_hash, f"xor(h, h >> 15) & {0x7FFFFFFF}")
    )


def _let(name: str, value: str, body: str) -> str:
    return f"list_transform([{value}], lambda {name}: {body})[1]"
