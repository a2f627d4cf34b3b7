"""DuckDB SQL for the publishing queries.

Constants that end in ``_POSITIONS`` or ``_FIELDS`` omit a column whose exact value is unspecified, such as a JSON
payload that contains the publish timestamp.
"""

from logloom.plans.sql_parts import (
    OFFSET_RANGES,
    SOURCE_ROWS,
    integer,
    murmur2,
    murmur2_of_hex,
    parsed_records,
    time,
)

SOURCE_TABLE_POSITIONS = f"""
SELECT topic, record_key, partition_no,
       row_number() OVER (PARTITION BY topic, partition_no ORDER BY id) - 1 AS record_offset
FROM (SELECT *, id::VARCHAR AS record_key, ({murmur2("id::VARCHAR")} % 3)::INT AS partition_no FROM {SOURCE_ROWS})
WHERE id > 0
"""

POLL_NEW_ROWS = f"""
WITH marks AS (SELECT topic, max({integer("data.id")}) AS mark FROM {parsed_records("customers", "orders")} GROUP BY topic),
fresh AS (
    SELECT topic, id, coalesce(mark, 0) AS old_mark, ({murmur2("id::VARCHAR")} % 3)::INT AS partition_no
    FROM {SOURCE_ROWS} LEFT JOIN marks USING (topic) WHERE id > coalesce(mark, 0)
)
SELECT topic, id AS row_id, old_mark, max(id) OVER (PARTITION BY topic) AS new_mark, partition_no,
       coalesce(end_offset, 0) + row_number() OVER (PARTITION BY topic, partition_no ORDER BY id) - 1 AS record_offset
FROM fresh LEFT JOIN {OFFSET_RANGES} USING (topic, partition_no)
"""

POLL_CHANGED_ROWS = f"""
WITH published AS (
    SELECT topic, {integer("data.id")} AS id, {time("data.updated_at")} AS updated_at
    FROM {parsed_records("customers", "orders")}
),
marks AS (SELECT topic, max(updated_at) AS old_mark FROM published GROUP BY topic)
SELECT topic, id AS row_id, updated_at,
       if(EXISTS (FROM published p WHERE p.topic = s.topic AND p.id = s.id), 'update', 'insert') AS operation,
       row_number() OVER (PARTITION BY topic ORDER BY updated_at, id) AS publish_no,
       old_mark, max(updated_at) OVER (PARTITION BY topic) AS new_mark
FROM {SOURCE_ROWS} s LEFT JOIN marks USING (topic)
WHERE updated_at >= coalesce(old_mark, updated_at)
"""

PUBLISH_ORDER_EVENTS = f"""
SELECT 'evt-' || update_id AS event_id, order_id AS record_key, partition_no,
       row_number() OVER (PARTITION BY partition_no ORDER BY update_id) - 1 AS record_offset,
       'OrderStatusChanged' AS event_type, 1 AS event_version,
       replace(strftime(occurred_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '+00:00' AS occurred_at,
       customer_id, status, CASE WHEN isfinite(amount) THEN printf('%.2f', amount)::DOUBLE END AS amount
FROM (SELECT DISTINCT *, ({murmur2("order_id")} % 3)::INT AS partition_no FROM order_updates WHERE order_id <> '')
"""

KEYED_ORDER_POSITIONS = f"""
WITH routed AS (
    SELECT update_id, customer_id AS record_key,
           (if(customer_id IS NULL,
               row_number() OVER (PARTITION BY customer_id ORDER BY update_id) - 1,
               {murmur2("customer_id")}) % 3)::INT AS partition_no
    FROM (SELECT DISTINCT * FROM order_updates)
)
SELECT *, row_number() OVER (PARTITION BY partition_no ORDER BY update_id) - 1 AS record_offset FROM routed
"""

PUBLISH_UNKEYED_LINES = """
SELECT line_id, (k % 3)::INT AS partition_no, k // 3 AS record_offset,
       NULL::VARCHAR AS record_key, line_text AS record_value, received_at AS record_ts
FROM (
    SELECT *, row_number() OVER (ORDER BY line_id) - 1 AS k
    FROM text_lines WHERE feed = 'console' AND line_text IS NOT NULL
)
"""

PUBLISH_CONSOLE_LINES = f"""
WITH split AS (
    SELECT line_id, split_part(line_text, ':', 1) AS record_key,
           substr(line_text, strpos(line_text, ':') + 1) AS record_value
    FROM text_lines WHERE feed = 'console' AND contains(line_text, ':')
)
SELECT line_id, record_key, record_value, partition_no,
       coalesce(end_offset, 0) + row_number() OVER (PARTITION BY partition_no ORDER BY line_id) - 1 AS record_offset
FROM (SELECT *, 'console-input' AS topic, ({murmur2("record_key")} % 3)::INT AS partition_no FROM split)
LEFT JOIN {OFFSET_RANGES} USING (topic, partition_no)
"""

PUBLISH_SENSOR_LOAD = f"""
WITH readings AS (
    SELECT n AS sequence_no, 'sensor-' || chr((65 + n % 3)::INT) AS sensor_id, 20 + n / 10 AS reading, 'celsius' AS unit
    FROM (SELECT row_number() OVER () - 1 AS n FROM topic_records)
)
SELECT *, row_number() OVER (PARTITION BY partition_no ORDER BY sequence_no) - 1 AS record_offset
FROM (SELECT *, ({murmur2("sensor_id")} % 3)::INT AS partition_no FROM readings)
"""

FAN_OUT_SENTENCES = f"""
WITH numbered AS (
    SELECT line_id, line_text, 'sentence-' || row_number() OVER (ORDER BY line_id) AS record_key
    FROM text_lines WHERE feed = 'sentences' AND line_text IS NOT NULL
)
SELECT unnest(['stream-input', 'wordcount-input']) AS topic, record_key, partition_no,
       row_number() OVER (PARTITION BY partition_no ORDER BY line_id) - 1 AS record_offset, line_text AS record_value
FROM (SELECT *, ({murmur2("record_key")} % 3)::INT AS partition_no FROM numbered)
"""

MASKED_CUSTOMER_FIELDS = """
SELECT id AS customer_id, 'CustomerCreated' AS event_type, '***' || regexp_extract(email, '@[^@]*$') AS email_masked,
       country, created_at
FROM src_customers
"""

BINARY_RECORDS_END_TO_END = f"""
WITH typed AS (
    SELECT 'lines' AS topic, line_id AS row_id, line_text, NULL::BIGINT AS cents, NULL::BLOB AS raw FROM text_lines
    UNION ALL SELECT 'amounts', id, NULL, (amount * 100)::BIGINT, NULL FROM src_orders
    UNION ALL
    SELECT DISTINCT 'raw', NULL, NULL, NULL, header.value
    FROM (SELECT unnest(headers) AS header FROM topic_records) WHERE header.value IS NOT NULL
),
encoded AS (
    SELECT *, lower(coalesce(lpad(hex(row_id), 16, '0'), hex(raw))) AS key_hex,
           lower(coalesce(hex(encode(line_text)), lpad(hex(cents), 16, '0'), hex(raw))) AS value_hex
    FROM typed
)
SELECT 'primary.' || topic AS topic, key_hex, ({murmur2_of_hex("key_hex")} % 3)::INT AS partition_no, value_hex,
       row_id, line_text, cents
FROM encoded
"""
