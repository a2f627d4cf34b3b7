"""DuckDB reference SQL for the queries that consume records from the log."""

from logloom.plans.sql_parts import (
    COMMITTED_OFFSETS,
    OFFSET_RANGES,
    RECORDS,
    SUBSCRIPTIONS,
    integer,
    number,
    parsed_records,
    string,
)

CONSUME_SENSOR_READINGS_STREAM = f"""
SELECT partition_no, record_offset, nullif(record_key, '') AS record_key, record_ts, doc IS NOT NULL AS readable,
       {string("sensor_id")} AS sensor_id, {number("reading")} AS reading, {string("unit")} AS unit,
       {integer("sequence")} AS sequence_no
FROM {parsed_records("sensor-readings")}
"""

SUBSCRIBE_BY_PATTERN_STREAM = (
    f"SELECT * EXCLUDE (headers) FROM {RECORDS} WHERE starts_with(topic, 'order')"
)

READ_ASSIGNED_PARTITIONS = f"""
SELECT partition_no, record_offset, greatest(500, first_offset) AS start_offset,
       nullif(record_key, '') AS record_key, record_value, record_ts
FROM {RECORDS} JOIN {OFFSET_RANGES} USING (topic, partition_no)
WHERE topic = 'order-events' AND partition_no IN (0, 2) AND record_offset >= 500
"""

BOUNDED_READ = f"""
SELECT row_number() OVER (ORDER BY partition_no, record_offset) AS read_no, partition_no, record_offset,
       nullif(record_key, '') AS record_key, record_value,
       (SELECT sum(end_offset - first_offset)::BIGINT FROM {OFFSET_RANGES} WHERE topic = 'order-events') AS available
FROM {RECORDS} WHERE topic = 'order-events' QUALIFY read_no <= 1000
"""

RESUME_FROM_COMMITS = f"""
SELECT group_id, topic, partition_no, record_offset,
       (row_number() OVER (PARTITION BY group_id, topic, partition_no ORDER BY record_offset) + 499) // 500 AS poll_no,
       record_key, record_value
FROM {SUBSCRIPTIONS} JOIN {RECORDS} USING (topic) LEFT JOIN {COMMITTED_OFFSETS} USING (group_id, topic, partition_no)
WHERE committed_offset IS NULL OR committed_offset < 0 OR record_offset >= committed_offset
"""

# Omits batch_no, so this does not verify which batch delivers each record.
REPLAYED_RECORDS = f"""
SELECT topic, partition_no, record_offset, record_key, record_value, coalesce(strlen(record_value), 0) AS value_bytes
FROM {RECORDS}
"""

TAIL_FROM_LATEST_STREAM = f"""
SELECT topic, partition_no, record_offset, if(reached >= TIMESTAMP '2025-03-13', 2, 1) AS run_no,
       record_key, record_value, record_ts
FROM (SELECT *, max(record_ts) OVER (PARTITION BY topic, partition_no ORDER BY record_offset) AS reached FROM {RECORDS})
WHERE reached >= TIMESTAMP '2025-03-10' AND NOT starts_with(topic, '_')
"""

DELIVERY_REPORTS_STREAM = f"""
WITH sized AS (
    SELECT *, coalesce(strlen(record_value), 0) AS size, coalesce(size > max_message_bytes, false) AS fails
    FROM {RECORDS} LEFT JOIN topic_configs USING (topic)
)
SELECT topic, partition_no, count(*) FILTER (NOT fails) AS delivered, count(*) FILTER (fails) AS failed,
       sum(if(fails, 0, size))::BIGINT AS delivered_bytes, max(record_offset) + 1 AS committed_offset
FROM sized GROUP BY ALL
"""
