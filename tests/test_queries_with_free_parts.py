"""Test queries whose output SQL cannot fully specify: processing times, arbitrary record choices and estimates."""

import json
import math
import statistics
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest

from logloom.plans import (
    publishing,
    publishing_sql,
    quality,
    quality_sql,
    source_tables,
    source_tables_sql,
    timing,
    timing_sql,
    traffic,
    traffic_sql,
    words,
    words_sql,
)
from logloom.sources.tables import SOURCE_TABLES
from tests.support import assert_matches_sql, run_sql, collect_tuples


def query_as_dicts(folder, sql):
    relation = run_sql(folder, sql)
    return [dict(zip(relation.columns, row)) for row in relation.fetchall()]


def is_recent(iso_timestamp):
    return abs(datetime.now(UTC) - datetime.fromisoformat(iso_timestamp)) < timedelta(
        minutes=10
    )


def to_json_value(value):
    if isinstance(value, datetime):
        return value.isoformat()
    if isinstance(value, Decimal | float):
        return float(value) if math.isfinite(value) else None
    return value


def test_source_rows_round_trip_through_envelopes(spark, folder):
    result_df = publishing.publish_source_tables(spark, str(folder))
    assert_matches_sql(
        result_df.drop("record_value"), folder, publishing_sql.SOURCE_TABLE_POSITIONS
    )
    source_rows = {
        (topic, str(row["id"])): {
            name: to_json_value(value) for name, value in row.items()
        }
        for topic, table in SOURCE_TABLES.items()
        for row in query_as_dicts(folder, f"FROM {table}")
    }
    for topic, key, value in collect_tuples(
        result_df, "topic", "record_key", "record_value"
    ):
        envelope = json.loads(value)
        assert is_recent(envelope.pop("emitted_at"))
        assert envelope.pop("data") == source_rows[topic, key]
        assert envelope == {
            "source": "mysql",
            "table": topic,
            "operation": "snapshot_or_insert",
        }


def test_keyed_order_payloads_match_order_updates(spark, folder):
    result_df = publishing.publish_keyed_orders(spark, str(folder))
    assert_matches_sql(
        result_df.drop("record_value"), folder, publishing_sql.KEYED_ORDER_POSITIONS
    )
    assert {
        update_id: json.loads(value)
        for update_id, value in collect_tuples(result_df, "update_id", "record_value")
    } == {
        row["update_id"]: {
            name: to_json_value(row[name])
            for name in ("customer_id", "order_id", "amount", "status")
        }
        for row in query_as_dicts(folder, "FROM order_updates")
    }


def test_email_tokens_map_one_to_one_to_emails(spark, folder):
    result_df = publishing.publish_masked_customers(spark, str(folder))
    assert_matches_sql(
        result_df.drop("email_token"), folder, publishing_sql.MASKED_CUSTOMER_FIELDS
    )
    emails = dict(run_sql(folder, "SELECT id, email FROM src_customers").fetchall())
    pairs = {
        (emails[customer_id], token)
        for customer_id, token in collect_tuples(
            result_df, "customer_id", "email_token"
        )
    }
    assert len(pairs) == len(set(emails.values())) == len({token for _, token in pairs})
    assert all(len(token) == 64 and "@" not in token for _, token in pairs)


def test_column_profile_matches_sql_and_reports_data_types(spark, folder):
    result_df = source_tables.profile_source_tables(spark, str(folder))
    assert_matches_sql(
        result_df.drop("data_type"), folder, source_tables_sql.COLUMN_PROFILE_FIELDS
    )
    assert ("amount", "decimal(10,2)") in collect_tuples(
        result_df, "column_name", "data_type"
    )


def test_enriched_sentences_match_sql_and_have_recent_processing_time(spark, folder):
    result_df = words.enrich_sentences_stream(spark, str(folder))
    assert_matches_sql(
        result_df.drop("processed_at"), folder, words_sql.ENRICHED_SENTENCE_FIELDS
    )
    assert all(
        is_recent(processed_at)
        for (processed_at,) in collect_tuples(result_df, "processed_at")
    )


def test_each_curated_event_matches_a_valid_source_record(spark, folder):
    result_df = quality.curate_order_events_stream(spark, str(folder))
    assert_matches_sql(
        result_df.drop("record_value"), folder, quality_sql.CURATED_EVENT_KEYS
    )
    allowed_entries = set()
    for row in query_as_dicts(folder, quality_sql.DEAD_LETTER_SPLIT):
        value = row["record_value"]
        key = (
            f"{row['partition_no']}-{row['record_offset']}"
            if row["error"]
            else json.loads(value)["event_id"]
        )
        allowed_entries.add((key, value))
    assert (
        set(collect_tuples(result_df, "entry_key", "record_value")) <= allowed_entries
    )


def test_each_audited_event_matches_a_source_record(spark, folder):
    result_df = quality.dedupe_events_stream(spark, str(folder))
    assert_matches_sql(
        result_df.select("topic", "event_id"), folder, quality_sql.AUDITED_EVENT_KEYS
    )
    source_records = run_sql(
        folder,
        "SELECT topic, partition_no, record_offset, record_value FROM topic_records",
    ).fetchall()
    assert set(collect_tuples(result_df.drop("event_id"))) <= set(source_records)
    assert all(
        json.loads(value)["event_id"] == event_id
        for event_id, value in collect_tuples(result_df, "event_id", "record_value")
    )


def test_approx_latency_percentiles_are_within_rank_error_tolerance(spark, folder):
    reference_rows = run_sql(folder, timing_sql.SORTED_END_TO_END_LATENCIES).fetchall()
    exact_latencies = {
        (group, topic): latencies for group, topic, latencies in reference_rows
    }
    rows = timing.end_to_end_latency_approx(spark, str(folder)).collect()
    assert sorted((row.group_id, row.topic) for row in rows) == sorted(exact_latencies)
    for row in rows:
        latencies = exact_latencies[row.group_id, row.topic]
        count = len(latencies)
        assert (row.record_count, row.max_ms) == (count, latencies[-1])
        assert row.mean_ms == pytest.approx(statistics.fmean(latencies), rel=1e-11)
        for quantile, estimate in ((0.5, row.p50_ms), (0.99, row.p99_ms)):
            min_rank = max(math.floor((quantile - 0.001) * count), 1)
            max_rank = min(math.ceil((quantile + 0.001) * count) + 1, count)
            assert latencies[min_rank - 1] <= estimate <= latencies[max_rank - 1]


def test_approx_key_cardinality_is_within_five_percent(spark, folder):
    approx_rows = collect_tuples(traffic.key_cardinality_approx(spark, str(folder)))
    exact_rows = sorted(run_sql(folder, traffic_sql.EXACT_KEY_CARDINALITY).fetchall())
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05)
