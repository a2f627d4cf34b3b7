"""DuckDB SQL for the queries on volume, throughput and key distribution."""

from logloom.plans.sql_parts import ATTEMPTS, RECORDS, murmur2, seconds

_RECORDS_WITH_SIZE = f"""(
    SELECT *, coalesce(strlen(record_key), 0) AS key_size, coalesce(strlen(record_value), 0) AS value_size
    FROM {RECORDS}
)"""

_RECORDS_WITH_KEY_HASH = f"(SELECT *, {murmur2('record_key')} AS hashed FROM {RECORDS} WHERE record_key IS NOT NULL)"

PARTITION_BYTES = f"""
SELECT topic, partition_no, count(*) AS record_count, sum(key_size)::BIGINT AS key_bytes,
       sum(value_size)::BIGINT AS value_bytes, key_bytes + value_bytes AS total_bytes,
       max(key_size + value_size) AS largest_record_bytes,
       total_bytes / nullif(sum(total_bytes) OVER (PARTITION BY topic), 0) AS topic_share
FROM {_RECORDS_WITH_SIZE} GROUP BY topic, partition_no
"""

TOPIC_THROUGHPUT = f"""
WITH crowded AS (
    SELECT *, date_trunc('second', record_ts) AS tick, count(*) OVER (PARTITION BY topic, tick) AS crowd FROM {_RECORDS_WITH_SIZE}
)
SELECT topic, count(*) AS record_count, sum(value_size)::BIGINT AS value_bytes,
       {seconds("min(record_ts)", "max(record_ts)")} AS span_s, record_count / nullif(span_s, 0) AS records_per_s,
       value_bytes / 1048576 / nullif(span_s, 0) AS mb_per_s, max(crowd) AS peak_records_per_s,
       first(tick ORDER BY crowd DESC, tick) AS peak_second
FROM crowded GROUP BY topic
"""

WINDOWED_THROUGHPUT_STREAM = f"""
SELECT topic, date_trunc('minute', record_ts) AS window_start, count(*) AS record_count,
       sum(value_size)::BIGINT AS value_bytes, record_count / 60 AS records_per_s,
       value_bytes / 1048576 / 60 AS mb_per_s
FROM {_RECORDS_WITH_SIZE} GROUP BY topic, window_start
"""

SLIDING_THROUGHPUT_STREAM = f"""
SELECT group_id, window_start, count(*) - count(error_message) AS succeeded, count(error_message) AS failed,
       succeeded / 300 AS records_per_s, failed / count(*) AS failure_share
FROM (SELECT *, date_trunc('minute', processed_at) - to_minutes(unnest(range(5))) AS window_start FROM {ATTEMPTS})
GROUP BY group_id, window_start
"""

KEY_SKEW = f"""
WITH counted AS (
    SELECT topic, partition_no, record_key, count(*) AS record_count,
           count(*) / sum(count(*)) OVER (PARTITION BY topic, partition_no) AS partition_share,
           count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
    FROM {RECORDS} GROUP BY topic, partition_no, record_key
)
SELECT topic, partition_no,
       (row_number() OVER (PARTITION BY topic, partition_no ORDER BY record_count DESC, record_key))::INT AS key_rank,
       record_key, record_count, partition_share, topic_share
FROM counted WHERE record_key IS NOT NULL QUALIFY key_rank <= 10
"""

# The exact distinct counts that the sketches approximate.
EXACT_KEY_CARDINALITY = """
WITH seen AS (
    SELECT *, record_date = min(record_date) OVER (PARTITION BY topic, record_key) AS is_new
    FROM (SELECT DISTINCT topic, record_ts::DATE AS record_date, record_key FROM topic_records)
    WHERE record_key IS NOT NULL
)
SELECT topic, record_date, count(*) AS distinct_keys,
       (sum(count(*) FILTER (is_new)) OVER (PARTITION BY topic ORDER BY record_date))::BIGINT AS distinct_keys_to_date
FROM seen GROUP BY topic, record_date
"""

RESIZE_REMAP = f"""
SELECT topic, count(DISTINCT record_key) AS distinct_keys,
       count(DISTINCT record_key) FILTER (hashed % 3 <> hashed % 6) AS moved_keys,
       moved_keys / distinct_keys AS moved_key_share, count(*) AS keyed_records,
       count(*) FILTER (hashed % 3 <> hashed % 6) AS moved_records
FROM {_RECORDS_WITH_KEY_HASH} GROUP BY topic
"""

PARTITION_ROUTING_AUDIT = f"""
SELECT topic, partition_no, count(*) AS keyed_records,
       count(*) FILTER (hashed % partition_count <> partition_no) AS misrouted_records,
       count(DISTINCT record_key) AS distinct_keys, count(DISTINCT record_key) FILTER (homes > 1) AS split_keys
FROM (SELECT *, count(DISTINCT partition_no) OVER (PARTITION BY topic, record_key) AS homes FROM {_RECORDS_WITH_KEY_HASH})
JOIN topic_configs USING (topic) WHERE partition_count > 0 GROUP BY ALL
"""

HOT_KEYS = """
WITH counted AS (
    SELECT topic, record_key, count(*) AS row_count, sum(coalesce(strlen(record_value), 0))::BIGINT AS value_bytes
    FROM topic_records GROUP BY ALL
)
SELECT *, row_count / sum(row_count) OVER own AS row_share,
       value_bytes / nullif(sum(value_bytes) OVER own, 0) AS byte_share
FROM counted WINDOW own AS (PARTITION BY topic)
QUALIFY record_key IS NOT NULL
    AND (1000 * row_count > sum(row_count) OVER own OR 1000 * value_bytes > sum(value_bytes) OVER own)
"""
