"""DuckDB SQL for the log maintenance queries."""

from logloom.plans.sql_parts import (
    NOW,
    COMMITTED_OFFSETS,
    RECORDS,
    SUBSCRIPTIONS,
    murmur2,
)

_IS_LATEST_PER_KEY = "row_number() OVER (PARTITION BY topic, record_key ORDER BY partition_no DESC, record_offset DESC) = 1"

_RECORDS_WITH_EXPIRY = f"""(
    SELECT r.*, cleanup_policy IS DISTINCT FROM 'compact' AND coalesce(retention_ms, 0) >= 0
           AND epoch_us(record_ts) < epoch_us({NOW}) - coalesce(retention_ms, 604800000)::HUGEINT * 1000 AS is_expired
    FROM {RECORDS} r LEFT JOIN topic_configs USING (topic)
)"""

ARCHIVE_LOG = f"""
SELECT r.* EXCLUDE (headers), len(headers)::INT AS header_count,
       if(compression_type IN ('gzip', 'snappy', 'lz4', 'zstd'), compression_type, 'none') AS compression_type
FROM {RECORDS} r LEFT JOIN topic_configs USING (topic)
"""

COMPACT_TOPICS = f"""
SELECT r.* EXCLUDE (headers),
       if(record_key IS NULL, 0, count(*) OVER (PARTITION BY topic, record_key) - 1) AS superseded
FROM {RECORDS} r JOIN topic_configs USING (topic) WHERE cleanup_policy = 'compact'
QUALIFY record_key IS NULL OR {_IS_LATEST_PER_KEY}
"""

REBUILD_STATE_FROM_CHANGELOG = f"""
SELECT record_key AS state_key, TRY_CAST(record_value AS BIGINT) AS total, partition_no, record_offset
FROM {RECORDS}
WHERE topic = 'tally-changelog' AND record_key IS NOT NULL
  AND (record_value IS NULL OR regexp_full_match(record_value, '-?[0-9]{{1,18}}'))
QUALIFY {_IS_LATEST_PER_KEY} AND record_value IS NOT NULL
"""

APPLY_RETENTION = f"""
SELECT topic, partition_no, count(*) FILTER (NOT is_expired) AS kept, count(*) FILTER (is_expired) AS expired,
       min(record_offset) AS old_earliest,
       coalesce(min(record_offset) FILTER (NOT is_expired), max(record_offset) + 1) AS new_earliest,
       max(record_offset) + 1 AS next_offset
FROM {_RECORDS_WITH_EXPIRY} GROUP BY ALL
"""

RETENTION_LOSS_RISK = f"""
WITH unread AS (
    SELECT group_id, topic, record_ts, is_expired
    FROM {SUBSCRIPTIONS} JOIN {_RECORDS_WITH_EXPIRY} USING (topic) LEFT JOIN {COMMITTED_OFFSETS} USING (group_id, topic, partition_no)
    WHERE committed_offset IS NULL OR committed_offset < 0 OR record_offset >= committed_offset
)
SELECT group_id, topic, count(record_ts) AS unread_records, min(record_ts) AS oldest_unread_ts,
       count(*) FILTER (is_expired) AS expiring_records, expiring_records > 0 AS at_risk
FROM {SUBSCRIPTIONS} JOIN topic_configs USING (topic) LEFT JOIN unread USING (group_id, topic) GROUP BY group_id, topic
"""

ENFORCE_SIZE_LIMIT = f"""
SELECT topic, partition_no, record_offset, record_key,
       coalesce(strlen(record_value), 0) AS value_bytes, max_message_bytes
FROM {RECORDS} JOIN topic_configs USING (topic) WHERE value_bytes > max_message_bytes
"""

REPARTITION_TOPIC = f"""
WITH routed AS (
    SELECT *, (if(record_key IS NULL,
                  row_number() OVER (PARTITION BY record_key ORDER BY partition_no, record_offset) - 1,
                  {murmur2("record_key")}) % 6)::INT AS new_partition
    FROM {RECORDS} WHERE topic = 'sensor-readings'
)
SELECT partition_no AS source_partition, record_offset AS source_offset, new_partition,
       row_number() OVER (PARTITION BY new_partition ORDER BY partition_no, record_offset) - 1 AS new_offset,
       record_key, record_value, record_ts
FROM routed
"""
