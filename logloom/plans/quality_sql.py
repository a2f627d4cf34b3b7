"""DuckDB SQL for the event quality queries. The ``_KEYS`` queries return event keys, not the record kept for each."""

from logloom.plans.sql_parts import integer, number, parsed_records, string, time

_VALID_STATUSES = (
    "('created', 'placed', 'paid', 'packed', 'shipped', 'delivered', 'cancelled')"
)

_HAS_MISSING_FIELD = " OR ".join(
    f"coalesce(json_type(doc, '$.{path}'), 'NULL') = 'NULL'"
    for path in (
        "event_id",
        "occurred_at",
        "data.order_id",
        "data.status",
        "data.amount",
    )
)

_VALIDATED_EVENTS = f"""(
    SELECT *, CASE
        WHEN doc IS NULL THEN 'undecodable'
        WHEN {_HAS_MISSING_FIELD} THEN 'missing_field'
        WHEN coalesce({string("data.status")}, '') NOT IN {_VALID_STATUSES} THEN 'invalid_enum'
        WHEN {string("event_id")} IS NULL OR {string("data.order_id")} IS NULL OR {time("occurred_at")} IS NULL
             OR coalesce({number("data.amount")}, -1) < 0 THEN 'invalid_value'
    END AS error
    FROM {parsed_records("order-events")}
)"""

_EVENTS = f"""(SELECT *, {string("event_id")} AS event_id FROM {parsed_records("order-events", "payments", "probes")})"""

DEAD_LETTER_SPLIT = f"""
SELECT topic, partition_no, record_offset, record_key, record_value,
       if(error IS NULL, 'accepted', 'dead_letter') AS destination, error
FROM {_VALIDATED_EVENTS}
"""

CURATED_EVENT_KEYS = f"""
SELECT DISTINCT if(error IS NULL, 'curated', 'dead_letter') AS destination,
       if(error IS NULL, {string("event_id")}, partition_no || '-' || record_offset) AS entry_key, error
FROM {_VALIDATED_EVENTS}
"""

ENRICH_ORDERS_STREAM = f"""
SELECT o.*, c.name AS customer_name, c.country
FROM (
    SELECT partition_no, record_offset, {integer("data.id")} AS order_id, {string("operation")} AS operation,
           {integer("data.customer_id")} AS customer_id, {string("data.product")} AS product,
           {number("data.amount")} AS amount, {string("data.status")} AS status
    FROM {parsed_records("orders")}
) o LEFT JOIN src_customers c ON c.id = o.customer_id
WHERE order_id IS NOT NULL
"""

DEDUPE_EVENTS = f"""
SELECT topic, partition_no, record_offset, event_id, record_key, record_value, record_ts,
       if(event_id IS NULL, 0, count(*) OVER (PARTITION BY topic, event_id) - 1) AS duplicates_dropped
FROM {_EVENTS}
QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY topic, event_id ORDER BY partition_no, record_offset) = 1
"""

AUDITED_EVENT_KEYS = (
    f"SELECT DISTINCT topic, event_id FROM {_EVENTS} WHERE event_id IS NOT NULL"
)

UPCAST_ORDER_EVENTS = rf"""
SELECT partition_no, record_offset, from_version::INT AS from_version, {string("event_id")} AS event_id,
       {time("occurred_at")} AS occurred_at, coalesce({time("emitted_at")}, record_ts) AS emitted_at,
       coalesce({string("source")}, 'unknown') AS source, {string("data.order_id")} AS order_id,
       {string("data.customer_id")} AS customer_id, {string("data.status")} AS status,
       if(from_version = 3 AND regexp_full_match(quoted, '-?[0-9]+(\.[0-9]+)?'),
          TRY_CAST(quoted AS DOUBLE), {number("data.amount")}) AS amount,
       coalesce({string("data.currency")}, 'USD') AS currency
FROM (
    SELECT *, coalesce({integer("event_version")}, 1) AS from_version, {string("data.amount")} AS quoted
    FROM {parsed_records("order-events")} WHERE doc IS NOT NULL
)
WHERE from_version IN (1, 2, 3)
"""

REDRIVE_DEAD_LETTERS = f"""
WITH sound AS (
    FROM ({UPCAST_ORDER_EVENTS})
    WHERE event_id IS NOT NULL AND occurred_at IS NOT NULL AND order_id IS NOT NULL AND amount >= 0 AND isfinite(amount)
      AND status IN {_VALID_STATUSES}
)
SELECT topic, partition_no, record_offset, error, event_id, amount, event_id IS NOT NULL AS recovered
FROM {_VALIDATED_EVENTS} LEFT JOIN sound USING (partition_no, record_offset) WHERE error IS NOT NULL
"""

_FIELD_CTES = f"""
objects AS (SELECT topic, {integer("event_version")} AS event_version, doc FROM {parsed_records()} WHERE doc IS NOT NULL),
levels AS (
    SELECT topic, event_version, unnest(['top', 'data']) AS field_level,
           unnest([doc, json_extract(doc, '$.data')]) AS part
    FROM objects
),
members AS (
    SELECT * EXCLUDE (part), unnest(json_keys(part)) AS field_name, unnest(json_type(part, '$.*')) AS stored_type
    FROM levels WHERE json_type(part) = 'OBJECT'
),
fields AS (
    SELECT * EXCLUDE (stored_type),
           CASE WHEN stored_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN stored_type = 'VARCHAR' THEN 'string' ELSE lower(stored_type) END AS json_type,
           count(*) AS record_count
    FROM members GROUP BY ALL
)
"""

SCHEMA_DRIFT = f"""
WITH {_FIELD_CTES},
versions AS (SELECT topic, event_version, count(*) AS version_records FROM objects GROUP BY ALL)
SELECT f.*, version_records,
       count(*) FILTER (json_type <> 'null')
           OVER (PARTITION BY f.topic, f.event_version, field_level, field_name) > 1 AS mixed_types
FROM fields f JOIN versions v ON f.topic = v.topic AND f.event_version IS NOT DISTINCT FROM v.event_version
"""

SCHEMA_COMPATIBILITY_CHECK = f"""
WITH {_FIELD_CTES},
usual AS (
    SELECT topic, event_version, field_level, field_name, first(json_type ORDER BY record_count DESC, json_type) AS kind
    FROM fields WHERE json_type <> 'null' GROUP BY ALL
),
pairs AS (
    SELECT topic, event_version AS new_version,
           lag(event_version) OVER (PARTITION BY topic ORDER BY event_version) AS old_version
    FROM (SELECT DISTINCT topic, event_version FROM objects WHERE event_version IS NOT NULL)
    QUALIFY old_version IS NOT NULL
)
SELECT *,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'retyped' END AS change_kind,
       old_type IS NOT NULL AS breaking
FROM (
    SELECT topic, new_version, field_level, field_name, old_version,
           max(kind) FILTER (event_version = old_version) AS old_type,
           max(kind) FILTER (event_version = new_version) AS new_type
    FROM pairs JOIN usual USING (topic) GROUP BY ALL
)
WHERE old_type IS DISTINCT FROM new_type
"""
