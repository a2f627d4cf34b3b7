"""DuckDB reference SQL for the producer and consumer audit queries."""

from logloom.plans.sql_parts import (
    ATTEMPTS,
    COMMITTED_OFFSETS,
    OFFSET_RANGES,
    RECORDS,
    integer,
    parsed_records,
    seconds,
    string,
)

_DELIVERED_PREDICATE = "error_name IS NULL AND finished_at IS NOT NULL"

_OUTCOMES_SUBQUERY = f"""(
    SELECT group_id, topic, partition_no, record_offset, count(*) FILTER (error_message IS NULL) AS successes
    FROM {ATTEMPTS} GROUP BY ALL
)"""

PRODUCER_RUN_SUMMARY = f"""
SELECT run_id, profile, count(*) AS sent, count(*) FILTER ({_DELIVERED_PREDICATE}) AS delivered, count(error_name) AS failed,
       sent - delivered - failed AS pending,
       {seconds("min(sent_at)", "greatest(max(sent_at), max(finished_at))")} AS elapsed_s,
       sent / nullif(elapsed_s, 0) AS messages_per_s, 1000 * elapsed_s / sent AS ms_per_message
FROM producer_sends GROUP BY run_id, profile
"""

RECONCILE_EVENT_IDS = f"""
WITH sent AS (
    SELECT topic, event_id, count(*) FILTER ({_DELIVERED_PREDICATE}) AS delivered, count(*) AS sends
    FROM producer_sends WHERE event_id IS NOT NULL GROUP BY ALL
),
kept AS (
    SELECT topic, {string("event_id")} AS event_id, count(*) AS records FROM {parsed_records()}
    WHERE topic IN (SELECT topic FROM producer_sends) AND event_id IS NOT NULL GROUP BY ALL
)
SELECT topic, event_id, coalesce(delivered, 0) AS delivered_sends, coalesce(sends - delivered, 0) AS other_sends,
       coalesce(records, 0) AS stored_records,
       CASE WHEN delivered > 0
            THEN CASE WHEN records > 1 THEN 'duplicated' WHEN records = 1 THEN 'matched' ELSE 'missing' END
            WHEN records > 0 THEN 'unexpected' ELSE 'not written' END AS verdict
FROM sent FULL JOIN kept USING (topic, event_id)
"""

ACKNOWLEDGED_LOSS_BY_PROFILE = f"""
SELECT topic, profile, count(*) AS acknowledged,
       count(record_ts) FILTER (event_id IS NULL OR event_id = {string("event_id")}) AS intact,
       count(record_ts) - intact AS damaged, count(*) FILTER (record_offset < first_offset) AS expired,
       acknowledged - intact - damaged - expired AS lost, lost / acknowledged AS loss_share
FROM producer_sends LEFT JOIN {parsed_records()} USING (topic, partition_no, record_offset)
LEFT JOIN {OFFSET_RANGES} USING (topic, partition_no)
WHERE {_DELIVERED_PREDICATE} AND partition_no IS NOT NULL AND record_offset IS NOT NULL GROUP BY topic, profile
"""

PROBE_ROUND_TRIP = f"""
WITH probes AS (
    FROM producer_sends WHERE topic = 'probes' AND {_DELIVERED_PREDICATE}
    AND event_id IS NOT NULL AND partition_no IS NOT NULL AND record_offset IS NOT NULL
),
runs AS (
    SELECT run_id, count(DISTINCT event_id) AS expected, count(DISTINCT partition_no) AS partitions_read,
           max(finished_at) + INTERVAL 10 SECOND AS deadline
    FROM probes GROUP BY ALL
),
starts AS (SELECT run_id, partition_no, min(record_offset) AS start_offset FROM probes GROUP BY ALL),
hits AS (
    SELECT run_id, count(DISTINCT event_id) AS hit_count
    FROM (SELECT *, {string("event_id")} AS event_id FROM {parsed_records("probes")})
    JOIN consumer_attempts USING (topic, partition_no, record_offset)
    JOIN (SELECT DISTINCT run_id, event_id FROM probes) USING (event_id)
    JOIN starts USING (run_id, partition_no) JOIN runs USING (run_id)
    WHERE record_offset >= start_offset AND error_message IS NULL AND processed_at <= deadline GROUP BY ALL
)
SELECT run_id, expected, partitions_read, coalesce(hit_count, 0) AS found, expected - found AS missing,
       missing = 0 AS passed
FROM runs LEFT JOIN hits USING (run_id)
"""

GROUP_CONSUMPTION_SUMMARY = f"""
SELECT ['partition', 'consumer', 'group'][1 + grouping(topic) + grouping(consumer_name)] AS summary_level,
       group_id, consumer_name, topic, partition_no, count(*) AS received, count(*) - count(error_message) AS succeeded,
       count(DISTINCT (topic, partition_no, record_offset)) AS distinct_records
FROM {ATTEMPTS}
GROUP BY GROUPING SETS ((group_id, consumer_name, topic, partition_no), (group_id, consumer_name), (group_id))
"""

PARTITION_OWNERSHIP = f"""
WITH turns AS (
    SELECT group_id, topic, partition_no, consumer_name, min(place) AS place,
           min(processed_at) AS first_at, max(processed_at) AS last_at, count(*) AS attempts
    FROM (
        SELECT *, row_number() OVER (PARTITION BY group_id, topic, partition_no, consumer_name ORDER BY place) AS own
        FROM (
            SELECT *, row_number() OVER in_time AS place FROM {ATTEMPTS} WHERE consumer_name IS NOT NULL
            WINDOW in_time AS (PARTITION BY group_id, topic, partition_no ORDER BY processed_at, attempt_id)
        )
    ) numbered
    GROUP BY group_id, topic, partition_no, consumer_name, numbered.place - own
)
SELECT group_id, topic, partition_no, row_number() OVER in_time AS turn_no, consumer_name, first_at, last_at, attempts,
       {seconds("lag(last_at) OVER in_time", "first_at")} AS pause_s
FROM turns WINDOW in_time AS (PARTITION BY group_id, topic, partition_no ORDER BY place)
"""

POISON_RECORDS = f"""
WITH histories AS (
    SELECT group_id, topic, partition_no, record_offset, list(a ORDER BY processed_at, attempt_id) AS tries,
           list_position(list(error_message IS NULL ORDER BY processed_at, attempt_id), true) AS first_success
    FROM {ATTEMPTS} a GROUP BY ALL
)
SELECT group_id, topic, partition_no, record_offset, coalesce(first_success - 1, len(tries)) AS failures,
       tries[3].processed_at AS dead_lettered_at, tries[3].error_message AS error_message,
       tries[3].consumer_name AS consumer_name, first_success IS NOT NULL AS later_succeeded, record_key, record_value
FROM histories LEFT JOIN {RECORDS} USING (topic, partition_no, record_offset) WHERE failures >= 3
"""

REPLAY_FROM_FAILED_OFFSET = f"""
WITH points AS (
    SELECT group_id, topic, partition_no, count(*) AS unresolved, min(record_offset) AS replay_from
    FROM {_OUTCOMES_SUBQUERY} WHERE successes = 0 GROUP BY ALL
)
SELECT points.*, count(*) FILTER (record_offset >= replay_from) AS records_to_replay,
       count(*) FILTER (record_offset >= replay_from AND successes > 0) AS already_succeeded
FROM points LEFT JOIN {RECORDS} USING (topic, partition_no)
LEFT JOIN {_OUTCOMES_SUBQUERY} USING (group_id, topic, partition_no, record_offset) GROUP BY ALL
"""

DELIVERY_GUARANTEE_AUDIT = f"""
WITH below AS (
    FROM {COMMITTED_OFFSETS} JOIN {RECORDS} USING (topic, partition_no)
    WHERE committed_offset >= 0 AND record_offset < committed_offset
)
SELECT group_id, topic, count(record_offset) AS committed_records, count(*) FILTER (successes = 1) AS processed_once,
       count(*) FILTER (successes > 1) AS processed_repeatedly, count(*) FILTER (successes = 0) AS only_failed,
       count(record_offset) - count(successes) AS never_attempted,
       if(only_failed + never_attempted = 0, if(processed_repeatedly = 0, 'exactly once', 'at least once'),
          if(processed_repeatedly = 0, 'at most once', 'none')) AS guarantee
FROM (SELECT DISTINCT group_id, topic FROM consumer_attempts) LEFT JOIN below USING (group_id, topic)
LEFT JOIN {_OUTCOMES_SUBQUERY} USING (group_id, topic, partition_no, record_offset) GROUP BY group_id, topic
"""

TRACE_RECORDS_BY_HEADER = f"""
SELECT try(decode(list_filter(headers, lambda header: header.key = 'trace-id')[-1].value)) AS trace_id,
       count(*) AS record_count, string_agg(DISTINCT topic, ',' ORDER BY topic) AS topics,
       min(record_ts) AS first_ts, max(record_ts) AS last_ts
FROM {RECORDS} WHERE trace_id <> '' GROUP BY ALL
"""

ORDER_STATUS_HISTORY = f"""
WITH kept AS (
    SELECT *, {string("data.status")} AS status, {string("event_id")} AS event_id
    FROM {parsed_records("order-events")} WHERE record_key <> '' AND status IS NOT NULL
    QUALIFY event_id IS NULL
         OR row_number() OVER (PARTITION BY record_key, event_id ORDER BY partition_no, record_offset) = 1
)
SELECT record_key AS order_key, len(statuses) AS event_count, array_to_string(statuses, '>') AS history,
       statuses[1] AS first_status, statuses[-1] AS latest_status
FROM (SELECT record_key, list(status ORDER BY partition_no, record_offset) AS statuses FROM kept GROUP BY ALL)
"""

ORDER_STATUS_TRANSITIONS = f"""
SELECT update_id, customer_id, order_id, row_number() OVER (PARTITION BY customer_id ORDER BY update_id) AS history_no,
       lag(status) OVER of_order AS previous_status, status,
       {seconds("lag(occurred_at) OVER of_order", "occurred_at")} AS seconds_since_previous
FROM (SELECT DISTINCT * FROM order_updates)
WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND status IS NOT NULL
WINDOW of_order AS (PARTITION BY customer_id, order_id ORDER BY update_id)
"""

SEQUENCE_ORDER_CHECK = f"""
WITH compared AS (
    SELECT *, lag(n) OVER (PARTITION BY partition_no, record_key ORDER BY record_offset) AS earlier
    FROM (SELECT *, {integer("sequence")} AS n FROM {parsed_records("sensor-readings")})
    WHERE record_key <> '' AND n IS NOT NULL
)
SELECT partition_no, record_key, count(*) AS record_count, count(*) FILTER (n < earlier) AS inversions,
       count(*) FILTER (n = earlier) AS repeats, min(n) AS min_sequence, max(n) AS max_sequence,
       max(n) - min(n) + 1 - count(DISTINCT n) AS missing_sequences, inversions = 0 AS in_order
FROM compared GROUP BY partition_no, record_key
"""

COMMIT_TIMING_AUDIT = f"""
WITH done AS (
    SELECT group_id, topic, partition_no, record_offset, min(processed_at) AS done_at
    FROM consumer_attempts WHERE error_message IS NULL GROUP BY ALL
),
waits AS (
    SELECT d.group_id, d.topic, d.partition_no, {seconds("any_value(done_at)", "min(committed_at)")} AS wait_s
    FROM done d LEFT JOIN offset_commits c
      ON c.group_id = d.group_id AND c.topic = d.topic AND c.partition_no = d.partition_no
     AND committed_offset > greatest(record_offset, -1)
    GROUP BY d.group_id, d.topic, d.partition_no, record_offset
)
SELECT group_id, topic, partition_no, count(*) AS processed, count(*) FILTER (wait_s < 0) AS committed_early,
       count(*) FILTER (wait_s >= 0) AS committed_after, count(*) FILTER (wait_s IS NULL) AS uncommitted,
       avg(wait_s) FILTER (wait_s >= 0) AS mean_wait_s, max(wait_s) FILTER (wait_s >= 0) AS max_wait_s
FROM waits GROUP BY ALL
"""
