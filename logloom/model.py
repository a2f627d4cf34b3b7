"""Column definitions for the record log, and schemas for the JSON payloads of its topics.

A *record* is identified by its position (topic, partition, offset) in the log. A reader may receive the same record
more than once; such rows are *duplicates*. An event that a producer sent twice is two distinct records.
"""

PARTITION_COLUMNS = ["topic", "partition_no"]
POSITION_COLUMNS = ["topic", "partition_no", "record_offset"]
CONTENT_COLUMNS = ["record_key", "record_value", "record_ts"]

# Within a topic, "first" and "last" always refer to this order, never to producer timestamps.
LOG_ORDER = ["partition_no", "record_offset"]

GROUP_TOPIC_COLUMNS = ["group_id", "topic"]
GROUP_PARTITION_COLUMNS = ["group_id", "topic", "partition_no"]
GROUP_POSITION_COLUMNS = ["group_id", "topic", "partition_no", "record_offset"]

DEFAULT_PARTITION_COUNT = 3

HEADERS_TYPE = "array<struct<key: string, value: binary>>"
RECORD_SCHEMA = f"""
    topic string, partition_no int, record_offset bigint,
    record_key string, record_value string, record_ts timestamp_ntz, headers {HEADERS_TYPE}
"""

# Records as stored by the broker, with binary keys and values that may not be valid text.
RAW_RECORD_SCHEMA = f"""
    topic string, partition_no int, record_offset bigint,
    record_key binary, record_value binary, record_ts timestamp_ntz, headers {HEADERS_TYPE}
"""

# Both source tables share one envelope schema; fields that belong to the other table parse as null.
ROW_ENVELOPE_SCHEMA = """
    source string, table string, operation string, emitted_at timestamp_ntz,
    data struct<
        id: bigint, name: string, email: string, country: string,
        customer_id: bigint, product: string, amount: double, status: string,
        created_at: timestamp_ntz, updated_at: timestamp_ntz
    >
"""

CUSTOMER_FIELDS = ["name", "email", "country"]
ORDER_FIELDS = ["customer_id", "product", "amount", "status"]
ROW_TIMESTAMP_FIELDS = ["created_at", "updated_at"]

# Order events and payments.
BUSINESS_EVENT_SCHEMA = """
    event_id string, event_type string, event_version bigint, source string,
    occurred_at timestamp_ntz, emitted_at timestamp_ntz,
    data struct<order_id: string, customer_id: string, status: string, amount: double, currency: string>
"""

ORDER_EVENT_TYPE = "OrderStatusChanged"

SENSOR_READING_SCHEMA = "sensor_id string, reading double, unit string, sequence bigint"

ENRICHED_SENTENCE_SCHEMA = "original string, upper string, word_count bigint, char_count bigint, processed_at string"

WORD_SNAPSHOT_SCHEMA = "timestamp string, sentence string, top_words array<struct<word: string, count: bigint>>"
