"""DuckDB SQL for the queries on latency and late-arriving events."""

from logloom.plans.sql_parts import (
    RECORDS,
    integer,
    number,
    parsed_records,
    seconds,
    string,
    time,
)

PRODUCE_LATENCY_STATS = """
SELECT topic, profile, count(*) AS send_count, avg(ms) AS mean_ms, quantile_cont(ms, 0.5) AS p50_ms,
       quantile_cont(ms, 0.99) AS p99_ms, max(ms) AS max_ms
FROM (SELECT *, (epoch_us(finished_at) - epoch_us(sent_at)) / 1e3 AS ms FROM producer_sends)
WHERE error_name IS NULL AND ms >= 0 GROUP BY ALL
"""

# All latencies in ascending order, used to check the rank error of the approximate percentiles.
SORTED_END_TO_END_LATENCIES = f"""
SELECT group_id, topic, list(ms ORDER BY ms) AS latencies
FROM (
    SELECT group_id, topic, partition_no, record_offset, min(epoch_us(processed_at) - epoch_us(record_ts)) / 1e3 AS ms
    FROM consumer_attempts JOIN {RECORDS} USING (topic, partition_no, record_offset)
    WHERE error_message IS NULL GROUP BY ALL
)
WHERE ms >= 0 GROUP BY ALL
"""

EVENT_LATENESS = f"""
WITH timed AS (
    SELECT topic, partition_no, record_offset, {time("occurred_at")} AS occurred_at, {time("emitted_at")} AS emitted_at
    FROM {parsed_records("order-events", "payments")}
),
processed AS (
    SELECT topic, partition_no, record_offset, min(processed_at) AS processed_at
    FROM consumer_attempts WHERE error_message IS NULL GROUP BY ALL
),
delays AS (
    SELECT topic, unnest(['emit', 'process']) AS stage,
           unnest([{seconds("occurred_at", "emitted_at")}, {seconds("emitted_at", "processed_at")}]) AS s
    FROM timed LEFT JOIN processed USING (topic, partition_no, record_offset)
)
SELECT topic, stage, count(*) AS record_count, count(*) FILTER (s < 0) AS negative_count, avg(s) AS mean_s,
       quantile_cont(s, 0.5) AS p50_s, quantile_cont(s, 0.99) AS p99_s, max(s) AS max_s
FROM delays WHERE s IS NOT NULL GROUP BY ALL
"""

_TIMESTAMPED_EVENTS = f"""(SELECT *, {time("occurred_at")} AS occurred_at FROM {parsed_records("order-events")})"""

_PRECEDING_ROWS_WINDOW = "(PARTITION BY partition_no ORDER BY record_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

FLAG_LATE_EVENTS = f"""
SELECT partition_no, record_offset, occurred_at, max(occurred_at) OVER {_PRECEDING_ROWS_WINDOW} AS newest_before,
       greatest({seconds("occurred_at", "newest_before")}, 0) AS behind_s, behind_s > 600 AS is_late
FROM {_TIMESTAMPED_EVENTS} WHERE occurred_at IS NOT NULL
"""

DROP_LATE_EVENTS_STREAM = f"""
WITH judged AS (
    SELECT topic, partition_no, time_bucket(INTERVAL 10 MINUTE, occurred_at) AS window_start,
           window_start + INTERVAL 20 MINUTE AS closes_at,
           {string("data.amount")} AS quoted,
           if({integer("event_version")} = 3 AND regexp_full_match(quoted, '-?[0-9]+([.][0-9]+)?'),
              TRY_CAST(quoted AS DOUBLE), {number("data.amount")}) AS paid,
           coalesce(closes_at <= max(least(occurred_at, record_ts)) OVER {_PRECEDING_ROWS_WINDOW}, false) AS late,
           closes_at <= max(least(occurred_at, record_ts)) OVER (PARTITION BY partition_no) AS closed
    FROM {_TIMESTAMPED_EVENTS} WHERE occurred_at IS NOT NULL
)
SELECT topic, partition_no, window_start, count(*) FILTER (NOT late) AS event_count,
       (sum(paid) FILTER (NOT late))::DOUBLE AS amount, count(*) FILTER (late) AS late_events, closed
FROM judged GROUP BY ALL
"""

SEND_DEADLINE_STREAM = """
SELECT send_id, s.topic, s.partition_no, s.record_offset, sent_at, processed_at AS consumed_at, group_id,
       if(attempt_id IS NULL, 'timed out', 'consumed') AS outcome
FROM producer_sends s LEFT JOIN consumer_attempts a
  ON s.topic = a.topic AND s.partition_no = a.partition_no AND s.record_offset = a.record_offset
 AND error_message IS NULL AND processed_at BETWEEN sent_at AND sent_at + INTERVAL 60 SECOND
WHERE error_name IS NULL AND finished_at IS NOT NULL AND s.partition_no IS NOT NULL AND s.record_offset IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY send_id ORDER BY processed_at, attempt_id) = 1
"""

SORTED_LATENCIES_BY_RANGE = """
WITH taken AS (
    SELECT topic, sent_at, (epoch_us(finished_at) - epoch_us(sent_at)) / 1e3 AS latency_ms
    FROM producer_sends WHERE error_name IS NULL AND finished_at >= sent_at
),
ranges AS (
    SELECT DISTINCT topic, date_trunc('hour', sent_at) + INTERVAL 1 HOUR AS range_end,
           unnest([1, 24, 168]) AS range_hours
    FROM taken
)
SELECT topic, range_end, range_hours, list(latency_ms ORDER BY latency_ms) AS latencies
FROM ranges JOIN taken USING (topic)
WHERE sent_at >= range_end - to_hours(range_hours) AND sent_at < range_end GROUP BY ALL
"""
