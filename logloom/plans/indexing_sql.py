"""DuckDB reference SQL for the keyed store and propagation queries."""

from logloom.plans.sql_parts import (
    OFFSET_RANGES,
    RECORDS,
    SOURCE_ROWS,
    integer,
    number,
    parsed_records,
    seconds,
    string,
    time,
    with_json_doc,
)

_INDEX_WRITES = f"""(
    SELECT *, topic || '-index' AS index_name,
           coalesce(nullif(record_key, ''), ({integer("data.id")})::VARCHAR) AS doc_id
    FROM {parsed_records("customers", "orders")}
)"""

_ORDER_BY_LATEST = "ORDER BY partition_no DESC NULLS LAST, record_offset DESC"

INDEX_SINK_STREAM = f"""
FROM (
    SELECT index_name, doc_id, record_value AS doc_body, partition_no, record_offset
    FROM {_INDEX_WRITES} WHERE doc IS NOT NULL AND doc_id IS NOT NULL
    UNION ALL SELECT index_name, doc_id, doc_body, NULL, NULL FROM index_documents
)
QUALIFY row_number() OVER (PARTITION BY index_name, doc_id {_ORDER_BY_LATEST}) = 1
"""

TABLES_TO_INDEX_END_TO_END = """
SELECT source_table || '-index' AS index_name, id::VARCHAR AS doc_id, source_table, 'snapshot_or_insert' AS operation,
       name, email, country, customer_id, product, amount::DOUBLE AS amount, status, created_at, updated_at
FROM (
    SELECT 'customers' AS source_table, * FROM src_customers
    UNION ALL BY NAME SELECT 'orders' AS source_table, * FROM src_orders
)
WHERE id > 0
"""

REPLAY_REBUILD_INDEX = f"""
SELECT index_name, doc_id, first(record_value {_ORDER_BY_LATEST}) AS doc_body, count(*) AS writes
FROM {_INDEX_WRITES} WHERE doc IS NOT NULL AND doc_id IS NOT NULL GROUP BY index_name, doc_id
"""

ORDER_STATE_SINK_STREAM = f"""
SELECT coalesce(nullif(record_key, ''), concat_ws('-', topic, partition_no, record_offset)) AS sink_key,
       partition_no, record_offset, {string("event_id")} AS event_id, {string("event_type")} AS event_type,
       {string("data.order_id")} AS order_id, {string("data.customer_id")} AS customer_id,
       {string("data.status")} AS status, {number("data.amount")} AS amount
FROM {parsed_records("order-events")} WHERE doc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sink_key {_ORDER_BY_LATEST}) = 1
"""

APPLY_ROW_CHANGES_STREAM = f"""
SELECT id, {integer("data.customer_id")} AS customer_id, {string("data.product")} AS product,
       {number("data.amount")} AS amount, {string("data.status")} AS status,
       {time("data.created_at")} AS created_at, {time("data.updated_at")} AS updated_at
FROM (SELECT *, {integer("data.id")} AS id, {string("operation")} AS operation FROM {parsed_records("orders")})
WHERE id IS NOT NULL AND operation IN ('snapshot_or_insert', 'insert', 'update', 'delete')
QUALIFY row_number() OVER (PARTITION BY id {_ORDER_BY_LATEST}) = 1 AND operation <> 'delete'
"""

UPSERT_OUTCOMES = f"""
SELECT topic, partition_no, record_offset, index_name, doc_id,
       CASE WHEN doc IS NULL OR doc_id IS NULL THEN 'rejected'
            WHEN doc_body IS NULL AND count(doc) OVER so_far = 1 THEN 'created'
            ELSE 'updated' END AS outcome
FROM {_INDEX_WRITES} LEFT JOIN index_documents USING (index_name, doc_id)
WINDOW so_far AS (PARTITION BY index_name, doc_id ORDER BY partition_no, record_offset)
"""


def _drift_audit_sql(table: str, index: str, field_extractors: dict) -> str:
    mismatch_exprs = ", ".join(
        f"CASE WHEN s.{name} IS DISTINCT FROM {extract(f'data.{name}')} THEN '{name}' END"
        for name, extract in field_extractors.items()
    )
    return f"""
    SELECT '{index}' AS index_name, coalesce(doc_id, id::VARCHAR) AS doc_id,
           CASE WHEN doc_id IS NULL THEN 'missing' WHEN id IS NULL THEN 'orphan'
                WHEN differing = '' THEN 'current' ELSE 'stale' END AS verdict,
           CASE WHEN doc_id IS NOT NULL AND id IS NOT NULL THEN differing END AS differing_fields
    FROM (
        SELECT id, doc_id, concat_ws(',', {mismatch_exprs}) AS differing
        FROM {table} s FULL JOIN {with_json_doc(f"index_documents WHERE index_name = '{index}'", "doc_body")}
        ON id::VARCHAR = doc_id
    )
    """


_TIMESTAMP_FIELDS = {"created_at": time, "updated_at": time}
_CUSTOMER_FIELDS = {
    "name": string,
    "email": string,
    "country": string,
    **_TIMESTAMP_FIELDS,
}
_ORDER_FIELDS = {
    "customer_id": integer,
    "product": string,
    "amount": number,
    "status": string,
    **_TIMESTAMP_FIELDS,
}

INDEX_DRIFT_AUDIT = f"""
{_drift_audit_sql("src_customers", "customers-index", _CUSTOMER_FIELDS)}
UNION ALL
{_drift_audit_sql("src_orders", "orders-index", _ORDER_FIELDS)}
"""

FLOW_STATUS_DASHBOARD = f"""
SELECT *, stored_records - documents AS records_minus_documents, source_rows - documents AS rows_minus_documents
FROM (
    SELECT source_table,
           (SELECT count(*) FROM {SOURCE_ROWS} WHERE topic = source_table) AS source_rows,
           (SELECT coalesce(sum(end_offset), 0)::BIGINT FROM {OFFSET_RANGES} WHERE topic = source_table) AS end_offset_total,
           (SELECT count(*) FROM {RECORDS} WHERE topic = source_table) AS stored_records,
           (SELECT count(*) FROM index_documents WHERE index_name = source_table || '-index') AS documents
    FROM (VALUES ('customers'), ('orders')) names(source_table)
)
"""

_ARRIVALS = f"""(
    SELECT *, CASE WHEN created_at IS NULL THEN 'untimed'
                   WHEN logged_at IS NULL THEN if(indexed_at IS NULL, 'timed out', 'index only')
                   ELSE if(indexed_at IS NULL, 'log only', 'complete') END AS outcome
    FROM (
        SELECT s.topic, id, created_at, min(record_ts) AS logged_at, min(first_indexed_at) AS indexed_at
        FROM {SOURCE_ROWS} s
        LEFT JOIN topic_records r ON r.topic = s.topic AND record_key = id::VARCHAR
             AND record_ts BETWEEN created_at AND created_at + INTERVAL 60 SECOND
        LEFT JOIN index_documents ON index_name = s.topic || '-index' AND doc_id = id::VARCHAR
             AND first_indexed_at BETWEEN created_at AND created_at + INTERVAL 60 SECOND
        GROUP BY ALL
    )
)"""

TRACK_PROPAGATION = f"""
SELECT topic AS source_table, id AS row_id, {seconds("created_at", "logged_at")} AS log_lag_s,
       {seconds("created_at", "indexed_at")} AS index_lag_s, outcome,
       coalesce(log_lag_s < 10 AND index_lag_s < 15, false) AS within_target
FROM {_ARRIVALS}
"""

TRACK_PROPAGATION_STREAM = f"""
SELECT id AS order_id, created_at, logged_at, indexed_at, outcome
FROM {_ARRIVALS} WHERE topic = 'orders' AND created_at IS NOT NULL
"""

LOOKUP_DOCUMENTS = """
WITH asked AS (
    SELECT DISTINCT topic || '-index' AS index_name, record_key AS doc_id
    FROM topic_records JOIN consumer_attempts USING (topic, partition_no, record_offset)
    WHERE topic IN ('customers', 'orders') AND record_key <> '' AND group_id = 'index-sink'
      AND error_message IS NOT NULL
)
SELECT index_name, doc_id, doc_body IS NOT NULL AS found, doc_body, first_indexed_at
FROM asked LEFT JOIN index_documents USING (index_name, doc_id)
"""
