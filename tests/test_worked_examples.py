"""Small test cases with hand-computed expected results, for rules that are easy to get subtly wrong."""

from logloom.functions.times import timestamp_literal
from logloom.operators import (
    audits,
    evolution,
    lag,
    mirroring,
    retention,
    source_rows,
    validation,
)
from tests.support import at, create_df, record, collect_tuples


def create_topic_records_df(spark, *values):
    return create_df(
        spark,
        "topic_records",
        [record("t", 0, offset, None, value) for offset, value in enumerate(values)],
    )


def test_field_names_resembling_ddl_do_not_merge_distinct_schemas(spark):
    records_df = create_topic_records_df(
        spark,
        {"a": 1, "b": 1},
        {"a: BIGINT, b": 1},
        '{"a": "first", "a": 2.5}',
        {},
        {"data": {}},
        "[]",
    )
    assert collect_tuples(
        evolution.profile_fields(records_df),
        "field_name",
        "json_type",
        "record_count",
        "version_records",
    ) == [
        ("a", "number", 2, 5),
        ("a: BIGINT, b", "number", 1, 5),
        ("b", "number", 1, 5),
        ("data", "object", 1, 5),
    ]


def test_minority_type_mismatch_is_not_reported_as_schema_change(spark):
    v1_events = [
        {"event_version": 1, "amount": 1, "key": "k", "note": note}
        for note in ("a", "b", 3)
    ]
    v4_events = [
        {"event_version": 4, "amount": "1", "key": None, "note": "c", "gift": True}
    ]
    assert collect_tuples(
        evolution.detect_schema_changes(
            create_topic_records_df(spark, *v1_events, *v4_events)
        ),
        "field_name",
        "change_kind",
        "breaking",
    ) == [
        ("amount", "retyped", True),
        ("gift", "added", False),
        ("key", "removed", True),
    ]


def test_validation_reports_first_applicable_error(spark):
    def make_event(version=1, **overrides):
        data = {"order_id": "o1", "status": "paid", "amount": 0} | overrides
        return {
            "event_id": "e1",
            "event_version": version,
            "occurred_at": "2025-03-10T00:00:00Z",
            "data": data,
        }

    records_df = create_topic_records_df(
        spark,
        make_event(),
        "{",
        make_event(amount=None, status=1),
        make_event(amount=-1, status="Paid"),
        make_event(3, amount="2.50"),
    )
    errors = [None, "undecodable", "missing_field", "invalid_enum", "invalid_value"]
    assert collect_tuples(
        validation.check_order_events(records_df), "record_offset", "error"
    ) == list(enumerate(errors))
    upcast_df = validation.check_after_upcasting(records_df)
    assert collect_tuples(upcast_df, "record_offset", "error") == list(
        enumerate([*errors[:4], None])
    )


def test_polling_skips_row_committed_after_higher_id_was_polled(spark):
    rows = [("t", 1, at(1)), ("t", 3, at(5)), ("t", 2, at(5.000001)), ("t", 4, at(10))]
    inserts_df = create_df(
        spark, "source_table string, row_id bigint, created_at timestamp_ntz", rows
    )
    assert collect_tuples(
        source_rows.detect_rows_missed_by_polling(inserts_df),
        "row_id",
        "poll_at",
        "mark_before",
        "skipped",
    ) == [
        (1, at(5), 0, False),
        (2, at(10), 3, True),
        (3, at(5), 0, False),
        (4, at(10), 3, False),
    ]


def test_lag_growth_episode_requires_three_consecutive_increases(spark):
    records_df = create_df(
        spark,
        "topic_records",
        [record("t", 0, hour, seconds=hour * 3600) for hour in range(7)],
    )
    commits_df = create_df(spark, "offset_commits", [(1, "g", "t", 0, 5, at(4 * 3600))])
    assert collect_tuples(lag.find_lag_growth_episodes(records_df, commits_df)) == [
        ("g", "t", at(2 * 3600), at(4 * 3600), 3, 1, 4)
    ]


def test_record_expires_only_when_older_than_retention_period(spark):
    records_df = create_df(
        spark,
        "topic_records",
        [record("t", 0, 7, seconds=-0.000001), record("t", 0, 9, seconds=0)],
    )
    configs_df = create_df(spark, "topic_configs", [("t", 1, "delete", 60_000)])
    assert collect_tuples(
        retention.build_retention_report(
            records_df, configs_df, timestamp_literal(str(at(60)))
        )
    ) == [("t", 0, 1, 1, 7, 9, 10)]


def test_poison_record_detection_ignores_failures_after_success(spark):
    attempts = [(0, error) for error in ("a", "b", None, "c")] + [
        (1, error) for error in ("a", "b", "c", "d", None)
    ]
    rows = [
        (i, "g", "one", "t", 0, offset, at(i), error)
        for i, (offset, error) in enumerate(attempts)
    ]
    poison_df = audits.find_poison_records(
        create_df(spark, "consumer_attempts", rows + rows),
        create_topic_records_df(spark, "fine", "bad"),
    )
    assert collect_tuples(poison_df) == [
        ("g", "t", 0, 1, 4, at(6), "c", "one", True, None, "bad")
    ]


def test_probe_is_found_only_within_run_offset_range_and_deadline(spark):
    records_df = create_topic_records_df(
        spark, *({"event_id": event_id} for event_id in ("lost", "on time", "late"))
    )
    offsets_by_event_id = {"on time": 1, "late": 2, "lost": 3}
    sends = [
        (offset, 1, None, "t", event_id, None, at(0), at(1), 0, offset)
        for event_id, offset in offsets_by_event_id.items()
    ]
    attempts = [
        (offset, "g", None, "t", 0, offset, at(seconds))
        for offset, seconds in enumerate((0, 11, 11.000001))
    ]
    result_df = audits.evaluate_probe_runs(
        create_df(spark, "producer_sends", sends),
        records_df,
        create_df(spark, "consumer_attempts", attempts),
    )
    assert collect_tuples(result_df, "expected", "found", "missing", "passed") == [
        (3, 1, 2, False)
    ]


def test_commit_is_translated_using_nearest_offset_sync_at_or_before_it(spark):
    commits_df = create_df(
        spark,
        "offset_commits",
        [
            (commit_id, "g", "t", 0, offset)
            for commit_id, offset in enumerate((9, 10, 25, 19, -1))
        ],
    )
    syncs_df = create_df(
        spark, "offset_syncs", [("t", 0, 10, 4), ("t", 0, 10, 2), ("t", 0, 20, 8)]
    )
    translated = collect_tuples(
        mirroring.translate_commits(commits_df, syncs_df),
        "commit_id",
        "target_offset",
        "is_current",
    )
    assert translated == [
        (0, None, False),
        (1, 2, False),
        (2, 8, False),
        (3, 2, False),
        (4, None, True),
    ]
