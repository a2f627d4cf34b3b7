"""DuckDB SQL for the log offset, consumer lag and offset reset queries."""

from logloom.plans.sql_parts import (
    DECLARED_PARTITIONS,
    COMMITTED_OFFSETS,
    OFFSET_RANGES,
    RECORDS,
    SUBSCRIPTIONS,
)

PARTITION_LOG_STATE = f"""
SELECT topic, partition_no, coalesce(min(record_offset), 0) AS earliest_offset,
       coalesce(max(record_offset) + 1, 0) AS next_offset, next_offset - earliest_offset AS available,
       count(DISTINCT record_offset) AS stored_records, available - stored_records AS missing_offsets
FROM topic_records FULL JOIN {DECLARED_PARTITIONS} USING (topic, partition_no) GROUP BY topic, partition_no
"""

TOPIC_END_OFFSETS = f"""
SELECT topic, starts_with(topic, '_') AS is_system, partition_count,
       if(partition_count > 0, string_agg(coalesce(end_offset, 0)::VARCHAR, ',' ORDER BY partition_no), '')
           AS end_offsets,
       coalesce(sum(end_offset), 0)::BIGINT AS total_end_offsets,
       count(partition_no) - count(end_offset) AS empty_partitions
FROM topic_configs LEFT JOIN {DECLARED_PARTITIONS} USING (topic) LEFT JOIN {OFFSET_RANGES} USING (topic, partition_no)
GROUP BY topic, partition_count
"""

_ASSIGNED_PARTITIONS = f"""(
    SELECT group_id, topic, partition_no, if(committed_offset >= 0, committed_offset, NULL) AS committed_offset,
           coalesce(end_offset, 0) AS log_end, coalesce(first_offset, 0) AS log_start
    FROM {SUBSCRIPTIONS} JOIN {DECLARED_PARTITIONS} USING (topic)
    LEFT JOIN {OFFSET_RANGES} USING (topic, partition_no) LEFT JOIN {COMMITTED_OFFSETS} USING (group_id, topic, partition_no)
)"""

_LAG_AND_STATUS = """
    if(committed_offset IS NULL, log_end, greatest(log_end - committed_offset, 0)) AS lag,
    CASE WHEN committed_offset IS NULL THEN 'no committed offset'
         WHEN committed_offset < log_end THEN 'behind' ELSE 'caught up' END AS status
"""

CONSUMER_LAG = f"""
SELECT *, (sum(lag) OVER whole_topic)::BIGINT AS total_lag,
       count(*) FILTER (committed_offset IS NULL) OVER whole_topic AS partitions_without_commit
FROM (SELECT * EXCLUDE (log_start), {_LAG_AND_STATUS} FROM {_ASSIGNED_PARTITIONS})
WINDOW whole_topic AS (PARTITION BY group_id, topic)
"""

CONSUMER_LAG_WATCH_STREAM = f"""
SELECT group_id, topic, total_lag, count(*) FILTER (status = 'behind') AS partitions_behind,
       count(*) FILTER (status = 'caught up') AS partitions_caught_up, partitions_without_commit
FROM ({CONSUMER_LAG}) GROUP BY ALL
"""

_HOURLY_CHECK_CTES = """
checks AS (SELECT DISTINCT date_trunc('hour', record_ts) + INTERVAL 1 HOUR AS as_of FROM topic_records),
ends AS (
    SELECT as_of, topic, partition_no, max(record_offset) + 1 AS log_end
    FROM checks JOIN topic_records ON record_ts < as_of GROUP BY ALL
),
positions AS (
    SELECT as_of, group_id, topic, partition_no, arg_max(committed_offset, commit_id) AS latest
    FROM checks JOIN offset_commits ON committed_at < as_of GROUP BY ALL
)
"""

_SUBSCRIPTIONS_PER_CHECK = f"(SELECT *, unnest((SELECT list(as_of) FROM checks)) AS as_of FROM {SUBSCRIPTIONS})"

LAG_HISTORY = f"""
WITH {_HOURLY_CHECK_CTES}
SELECT *, {_LAG_AND_STATUS}
FROM (
    SELECT group_id, topic, partition_no, as_of, coalesce(log_end, 0) AS log_end,
           if(latest >= 0, latest, NULL) AS committed_offset
    FROM {_SUBSCRIPTIONS_PER_CHECK} JOIN {DECLARED_PARTITIONS} USING (topic)
    LEFT JOIN ends USING (as_of, topic, partition_no) LEFT JOIN positions USING (as_of, group_id, topic, partition_no)
)
"""

PERSISTENT_LAG_EPISODES = f"""
WITH {_HOURLY_CHECK_CTES},
totals AS (
    SELECT group_id, topic, as_of, sum(greatest(log_end - greatest(latest, 0), 0))::BIGINT AS total
    FROM {_SUBSCRIPTIONS_PER_CHECK} LEFT JOIN ends USING (as_of, topic)
    LEFT JOIN positions USING (as_of, group_id, topic, partition_no) GROUP BY ALL
),
growing AS (
    SELECT *, lag(total) OVER in_time AS earlier, row_number() OVER in_time AS check_no FROM totals
    WINDOW in_time AS (PARTITION BY group_id, topic ORDER BY as_of) QUALIFY total > earlier
)
SELECT group_id, topic, min(as_of) AS first_check, max(as_of) AS last_check, count(*) AS check_count,
       arg_min(earlier, as_of) AS lag_before, arg_max(total, as_of) AS peak_lag
FROM (SELECT *, check_no - row_number() OVER (PARTITION BY group_id, topic ORDER BY as_of) AS run FROM growing)
GROUP BY group_id, topic, run HAVING count(*) >= 3
"""

PLAN_OFFSET_RESET = f"""
WITH planned AS (
    SELECT *, unnest(['earliest', 'latest']) AS reset_to, unnest([log_start, log_end]) AS new_offset,
           coalesce(committed_offset, log_start) AS standing_at
    FROM {_ASSIGNED_PARTITIONS}
)
SELECT group_id, topic, partition_no, reset_to, committed_offset AS current_offset,
       log_end AS log_end_offset, new_offset,
       count(*) FILTER (record_offset >= new_offset AND record_offset < standing_at) AS records_replayed,
       count(*) FILTER (record_offset >= standing_at AND record_offset < new_offset) AS records_skipped
FROM planned LEFT JOIN {RECORDS} USING (topic, partition_no) GROUP BY ALL
"""

EXECUTE_OFFSET_RESET = f"""
WITH targets AS (
    SELECT group_id, topic, partition_no, coalesce(if(to_end, end_offset, first_offset), 0) AS target
    FROM (VALUES ('fraud-scan', 'order-events', false), ('sensor-archive', 'sensor-readings', true))
         resets(group_id, topic, to_end)
    JOIN {DECLARED_PARTITIONS} USING (topic) LEFT JOIN {OFFSET_RANGES} USING (topic, partition_no)
)
SELECT group_id, topic, partition_no, coalesce(target, p.committed_offset) AS committed_offset,
       p.committed_offset AS previous_offset, target IS NOT NULL AS was_reset
FROM {COMMITTED_OFFSETS} p FULL JOIN targets USING (group_id, topic, partition_no)
"""
