"""Test the results of batch queries when rerun against the work directory of a previous run."""

import inspect

import pytest

from logloom.plans.catalog import QUERIES
from tests.support import assert_matches_sql, get_reference_sql, collect_tuples

# These queries report the changes made by the current run, so a rerun returns a different result by design.
CHANGE_REPORTING_QUERIES = {
    "poll_new_rows",
    "poll_changed_rows",
    "publish_console_lines",
    "execute_offset_reset",
}

PERSISTING_QUERIES = [
    name
    for name, query in QUERIES.items()
    if "folder" in inspect.signature(query).parameters and get_reference_sql(name)
]


@pytest.fixture
def run(spark, awkward, tmp_path):
    return lambda name: QUERIES[name](spark, str(awkward), folder=str(tmp_path))


@pytest.mark.parametrize(
    "name",
    [
        n
        for n in PERSISTING_QUERIES
        if n not in CHANGE_REPORTING_QUERIES and not n.endswith("_stream")
    ],
)
def test_rerun_is_idempotent(run, awkward, name):
    run(name)
    assert_matches_sql(run(name), awkward, get_reference_sql(name))


@pytest.mark.parametrize("name", ["poll_new_rows", "publish_console_lines"])
def test_rerun_appends_no_rows(run, name):
    assert [run(name).isEmpty() for _ in range(2)] == [False, True]


def test_second_timestamp_poll_repeats_only_rows_at_high_watermark(run):
    rows_at_watermark = collect_tuples(
        run("poll_changed_rows").filter("updated_at = new_mark"), "topic", "row_id"
    )
    assert (
        collect_tuples(run("poll_changed_rows"), "topic", "row_id") == rows_at_watermark
    )


def test_second_offset_reset_leaves_committed_offsets_unchanged(run):
    key_columns = ["group_id", "topic", "partition_no"]
    first_offsets = collect_tuples(
        run("execute_offset_reset"), *key_columns, "committed_offset"
    )
    rerun_df = run("execute_offset_reset")
    assert (
        collect_tuples(rerun_df, *key_columns, "previous_offset")
        == collect_tuples(rerun_df, *key_columns, "committed_offset")
        == first_offsets
    )
