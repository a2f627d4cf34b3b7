"""DuckDB SQL for the source table queries. The column profile omits the data type names."""

from logloom.plans.sql_parts import SOURCE_ROWS, murmur2

_COLUMNS = {
    "src_customers": ["id", "name", "email", "country", "created_at", "updated_at"],
    "src_orders": [
        "id",
        "customer_id",
        "product",
        "amount",
        "status",
        "created_at",
        "updated_at",
    ],
}


def _min_max_as_string(agg_func: str, column: str) -> str:
    agg_expr = f"{agg_func}({column})"
    return (
        f"strftime({agg_expr}, '%Y-%m-%dT%H:%M:%S.%f')"
        if column.endswith("_at")
        else f"{agg_expr}::VARCHAR"
    )


COLUMN_PROFILE_FIELDS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_position, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           {_min_max_as_string("min", column)} AS min_value, {_min_max_as_string("max", column)} AS max_value
    FROM {table}
    """
    for table, columns in _COLUMNS.items()
    for position, column in enumerate(columns, start=1)
)

ORDERS_WITH_CUSTOMER = """
SELECT o.id AS order_id, c.name AS customer_name, product, amount, status, o.created_at,
       row_number() OVER (ORDER BY o.id) <= 5 AS in_preview
FROM src_orders o JOIN src_customers c ON o.customer_id = c.id
"""

DERIVE_CUSTOMER_EMAILS = """
SELECT *, count(*) OVER (PARTITION BY derived_email) AS shared_by
FROM (SELECT id AS customer_id, replace(lower(name), ' ', '.') || '@example.com' AS derived_email FROM src_customers)
"""

HIGH_WATER_MARK_AUDIT = f"""
WITH polled AS (
    SELECT topic AS source_table, id AS row_id,
           time_bucket(INTERVAL 5 SECOND, created_at + INTERVAL 4999999 MICROSECOND) AS poll_at
    FROM {SOURCE_ROWS} WHERE created_at IS NOT NULL
)
SELECT *, row_id <= mark_before AS skipped
FROM (
    SELECT *, greatest(0, max(row_id) OVER earlier_polls) AS mark_before FROM polled
    WINDOW earlier_polls AS (
        PARTITION BY source_table ORDER BY poll_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
    )
)
"""

KEY_CHOICE_SKEW = f"""
WITH keyed AS (
    SELECT unnest(['order_id', 'customer_id', 'country']) AS key_choice,
           unnest([o.id::VARCHAR, c.id::VARCHAR, country]) AS record_key
    FROM src_orders o JOIN src_customers c ON o.customer_id = c.id
),
grid AS (
    SELECT key_choice, unnest([0, 1, 2]) AS partition_no
    FROM (VALUES ('order_id'), ('customer_id'), ('country')) choices(key_choice)
)
SELECT key_choice, partition_no, count(record_key) AS record_count, count(DISTINCT record_key) AS distinct_keys,
       count(record_key) / nullif(sum(count(record_key)) OVER (PARTITION BY key_choice), 0) AS record_share
FROM grid LEFT JOIN (SELECT *, {murmur2("record_key")} % 3 AS partition_no FROM keyed) USING (key_choice, partition_no)
GROUP BY key_choice, partition_no
"""
