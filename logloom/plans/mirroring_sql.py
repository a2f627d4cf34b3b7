"""DuckDB SQL for the cross-cluster queries."""

from logloom.plans.sql_parts import (
    NOW,
    COMMITTED_OFFSETS,
    RECORDS,
    number,
    seconds,
    string,
    with_json_doc,
)

_BUSINESS_TOPICS = "('orders', 'payments', 'customers')"

_CLUSTER_RECORDS = """(
    SELECT 'primary' AS cluster_name, * FROM topic_records
    UNION SELECT * FROM remote_records WHERE cluster_name <> 'primary'
)"""

MIRROR_TOPICS_STREAM = f"""
SELECT 'primary.' || topic AS target_topic, partition_no, record_offset AS source_offset,
       row_number() OVER (PARTITION BY topic, partition_no ORDER BY record_offset) - 1 AS target_offset,
       record_key, record_value, record_ts
FROM {RECORDS} WHERE topic IN {_BUSINESS_TOPICS}
"""

MIRROR_LOOP_GUARD = f"""
WITH RECURSIVE stripping AS (
    SELECT cluster_name, topic, count(*) AS record_count, 0 AS hops, topic AS base_topic, [cluster_name] AS visited
    FROM {_CLUSTER_RECORDS} GROUP BY cluster_name, topic
    UNION ALL
    SELECT cluster_name, topic, record_count, hops + 1, substr(base_topic, strpos(base_topic, '.') + 1),
           list_append(visited, split_part(base_topic, '.', 1))
    FROM stripping
    WHERE contains(base_topic, '.')
      AND split_part(base_topic, '.', 1) IN (SELECT cluster_name FROM remote_records UNION SELECT 'primary')
)
SELECT * EXCLUDE (visited), visited[-1] AS origin_cluster, list_unique(visited) < len(visited) AS looped,
       CASE WHEN hops > 0 THEN 'already mirrored' WHEN topic IN {_BUSINESS_TOPICS} THEN 'forward'
            ELSE 'not allowed' END AS decision
FROM stripping QUALIFY hops = max(hops) OVER (PARTITION BY cluster_name, topic)
"""

HUB_UNION = f"""
SELECT cluster_name || '.' || topic AS hub_topic, partition_no, record_offset AS source_offset,
       cluster_name AS source_cluster, record_key, record_value, record_ts
FROM {_CLUSTER_RECORDS} WHERE topic IN {_BUSINESS_TOPICS}
"""

HUB_DEDUPE_PAYMENTS = f"""
SELECT event_id, cluster_name, topic, record_ts, {string("data.order_id")} AS order_id,
       {string("data.customer_id")} AS customer_id, {number("data.amount")} AS amount,
       count(*) OVER (PARTITION BY event_id) AS record_count,
       count(DISTINCT cluster_name) OVER (PARTITION BY event_id) AS cluster_count
FROM (SELECT *, {string("event_id")} AS event_id FROM {with_json_doc(_CLUSTER_RECORDS)})
WHERE (topic = 'payments' OR ends_with(topic, '.payments')) AND event_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY topic <> 'payments', record_ts, cluster_name, topic, partition_no, record_offset
) = 1
"""

ACTIVE_ACTIVE_KEY_CONFLICTS = f"""
WITH latest AS (
    FROM {_CLUSTER_RECORDS} WHERE topic = 'customers' AND record_key <> ''
    QUALIFY row_number() OVER (PARTITION BY cluster_name, record_key ORDER BY partition_no DESC, record_offset DESC) = 1
)
SELECT record_key, p.record_value AS primary_value, p.record_ts AS primary_ts, b.record_value AS backup_value,
       b.record_ts AS backup_ts, if(b.record_ts > p.record_ts, 'backup', 'primary') AS newer_side
FROM latest p JOIN latest b USING (record_key)
WHERE p.cluster_name = 'primary' AND b.cluster_name = 'backup' AND p.record_value IS DISTINCT FROM b.record_value
"""

TRANSLATE_OFFSETS = f"""
WITH noted AS (SELECT topic, partition_no, source_offset, min(target_offset) AS target FROM offset_syncs GROUP BY ALL)
SELECT commit_id, group_id, 'primary.' || c.topic AS target_topic, c.partition_no, committed_offset,
       if(committed_offset >= 0, source_offset, NULL) AS synced_source_offset,
       if(committed_offset >= 0, target, NULL) AS target_offset,
       commit_id = max(commit_id) OVER (PARTITION BY group_id, c.topic, c.partition_no) AS is_current
FROM offset_commits c
ASOF LEFT JOIN noted n ON c.topic = n.topic AND c.partition_no = n.partition_no AND committed_offset >= source_offset
WHERE c.topic IN {_BUSINESS_TOPICS}
"""

FAILOVER_REPEATED_WORK = f"""
SELECT group_id, substr(target_topic, 9) AS topic, t.partition_no, committed_offset, target_offset AS resume_offset,
       count(*) FILTER (
           committed_offset >= 0 AND record_offset < committed_offset
           AND (synced_source_offset IS NULL OR record_offset >= synced_source_offset)
       ) AS records_repeated
FROM ({TRANSLATE_OFFSETS}) t
LEFT JOIN {RECORDS} r ON target_topic = 'primary.' || r.topic AND t.partition_no = r.partition_no
WHERE is_current GROUP BY ALL
"""

MIRROR_COMPLETENESS_AUDIT = f"""
WITH contents AS (
    SELECT if(cluster_name = 'backup', substr(topic, 9), topic) AS topic,
           partition_no, record_key, record_value, record_ts,
           count(*) FILTER (cluster_name = 'primary') AS s, count(*) FILTER (cluster_name = 'backup') AS t
    FROM {_CLUSTER_RECORDS} WHERE cluster_name = 'primary' OR (cluster_name = 'backup' AND starts_with(topic, 'primary.'))
    GROUP BY ALL
)
SELECT topic, partition_no, sum(s)::BIGINT AS source_records, sum(t)::BIGINT AS target_records,
       sum(least(s, t))::BIGINT AS matched, sum(greatest(s - t, 0))::BIGINT AS missing,
       sum(if(s > 0, greatest(t - s, 0), 0))::BIGINT AS duplicated, sum(if(s = 0, t, 0))::BIGINT AS unexpected,
       min(record_ts) FILTER (s > t) AS oldest_missing_ts
FROM contents WHERE topic IN {_BUSINESS_TOPICS} GROUP BY ALL
"""

HEARTBEAT_STALENESS = f"""
WITH beats AS (
    SELECT *, lag(record_ts) OVER (PARTITION BY cluster_name ORDER BY record_ts) AS earlier
    FROM (SELECT DISTINCT * FROM remote_records) WHERE topic = 'heartbeats' AND record_ts <= {NOW}
)
SELECT cluster_name, count(record_ts) AS heartbeat_count, max(record_ts) AS last_heartbeat,
       {seconds("max(record_ts)", NOW)} AS age_s, max({seconds("earlier", "record_ts")}) AS longest_gap_s,
       CASE WHEN age_s <= 60 THEN 'alive' WHEN age_s > 60 THEN 'stale' ELSE 'missing' END AS status
FROM (SELECT DISTINCT cluster_name FROM remote_records) LEFT JOIN beats USING (cluster_name) GROUP BY cluster_name
"""

FAILOVER_END_TO_END = f"""
WITH cut AS (
    SELECT partition_no, committed_offset, (
        SELECT target_offset FROM offset_syncs s
        WHERE s.topic = p.topic AND s.partition_no = p.partition_no AND source_offset <= committed_offset
        ORDER BY source_offset DESC, target_offset LIMIT 1
    ) AS resume_offset
    FROM {COMMITTED_OFFSETS} p WHERE group_id = 'fraud-scan' AND topic = 'payments' AND committed_offset >= 0
),
phased AS (
    SELECT *, CASE
        WHEN cluster_name = 'primary' AND topic = 'payments' THEN if(record_offset < committed_offset, 1, 4)
        WHEN cluster_name = 'backup' AND topic = 'payments' THEN 3
        WHEN cluster_name = 'backup' AND topic = 'primary.payments'
             AND coalesce(record_offset >= resume_offset, true) THEN 2
    END AS phase_no
    FROM (SELECT DISTINCT * FROM {_CLUSTER_RECORDS}) LEFT JOIN cut USING (partition_no)
),
events AS (SELECT *, {string("event_id")} AS event_id FROM {with_json_doc("phased WHERE phase_no IS NOT NULL")})
SELECT event_id, ['primary', 'mirror', 'standby', 'lost'][phase_no] AS phase,
       count(*) FILTER (phase_no < 4) OVER (PARTITION BY event_id) AS deliveries,
       if(phase_no < 4, {string("data.order_id")}, NULL) AS order_id,
       if(phase_no < 4, {number("data.amount")}, NULL) AS amount
FROM events WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY phase_no, partition_no, record_offset) = 1
"""

BACKFILL_MIRROR = f"""
WITH sides AS (
    SELECT true AS is_source, * FROM {RECORDS} WHERE topic IN ('orders', 'payments', 'customers')
    UNION ALL
    SELECT DISTINCT false, * EXCLUDE (cluster_name) REPLACE (topic[9:] AS topic) FROM remote_records
    WHERE cluster_name = 'backup' AND topic IN ('primary.orders', 'primary.payments', 'primary.customers')
),
differing AS (
    SELECT * FROM sides
    WINDOW alike AS (PARTITION BY topic, partition_no, record_key, record_value, record_ts)
    QUALIFY if(is_source, sum(is_source::INT) OVER (alike ORDER BY record_offset) > sum(1 - is_source::INT) OVER alike,
               NOT bool_or(is_source) OVER alike)
)
SELECT if(is_source, 'missing', 'unexpected') AS verdict, * EXCLUDE (is_source, headers),
       if(is_source, row_number() OVER (PARTITION BY is_source, topic, partition_no ORDER BY record_offset) - 1, NULL)
           AS backfill_offset
FROM differing
"""
