"""End-to-end tests for the CLI commands."""

import pytest
from pyspark.errors import StreamingQueryException

from logloom import cli
from tests.support import add_input_file, record


@pytest.fixture
def run(spark, data_root, tmp_path, capsys):
    """Return a function that runs a command line and returns its stdout with spaces removed.

    The placeholders DATA and STORE expand to the ``--data`` and ``--store`` directory options.
    """

    def run_command(line, status=0, data=data_root / "sf0.001"):
        placeholders = {
            "DATA": f"--data={data}",
            "STORE": f"--store={tmp_path / 'store'}",
        }
        assert cli.main([placeholders.get(arg, arg) for arg in line.split()]) == status
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_query_prints_or_writes_result(spark, run, tmp_path):
    assert "|word_rank|word|word_count|bar|" in run("query top_words DATA")
    run(f"query top_words DATA --output={tmp_path / 'top'}")
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10


def test_store_option_requires_query_that_persists_data(run, tmp_path):
    run("query hub_union DATA STORE")
    assert list((tmp_path / "store" / "hub_union").rglob("topic=east.payments"))
    with pytest.raises(SystemExit, match="--store needs"):
        run("query top_words DATA STORE")


def test_explore_lists_schemas_profiles_and_samples(run):
    output = run("explore DATA")
    assert (
        "amount:decimal(10,2)" in output
        and "|distinct_count|" in output
        and "|id|name|email|" in output
    )


def test_publisher_polls_at_interval_without_duplicates(run, monkeypatch, capsys):
    sleep_calls = []

    def fake_sleep(seconds):
        sleep_calls.append(seconds)
        if len(sleep_calls) == 2:
            raise KeyboardInterrupt

    monkeypatch.setattr(cli, "sleep", fake_sleep)
    with pytest.raises(KeyboardInterrupt):
        run("publish-tables DATA STORE")
    assert (sleep_calls, capsys.readouterr().out) == (
        [5, 5],
        "published 186 rows\npublished 0 rows\n",
    )
    assert run("publish-tables DATA STORE --once") == "published0rows\n"


def test_failed_order_updates_set_nonzero_exit_status(run, awkward):
    assert "failed0" not in run("publish-orders DATA STORE", status=1, data=awkward)


def test_load_test_and_probe(run):
    assert run("load-test STORE --count 30").startswith("delivered30,failed0")
    assert run("load-test STORE --count 9 --kind order").startswith(
        "delivered9,failed0"
    )
    assert run("probe STORE").startswith("found3of3")


def test_records_are_redelivered_after_injected_crash(run):
    with pytest.raises(StreamingQueryException, match="crash drill"):
        run("store-orders DATA STORE --group drill --fail-after 1")
    assert run("store-orders DATA STORE --group drill") != "consumed0records\n"
    assert run("store-orders DATA STORE --group drill") == "consumed0records\n"


def test_monitor_shows_each_record_once(run):
    assert "|transform|" in run("monitor DATA STORE")
    assert run("monitor DATA STORE") == ""


def test_monitor_and_subscribe_from_latest_permanently_skip_existing_records(run):
    assert run("monitor DATA STORE --start latest") == run("monitor DATA STORE") == ""
    assert "|payments|" not in run(
        "subscribe DATA STORE --topics payments --start latest"
    )


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        ("index DATA STORE --max-records 7", "consumed7records"),
        ("index-flow DATA STORE", "|orders-index|147|"),
        ("sentence-flow DATA STORE", "|transform|"),
        ("subscribe DATA STORE --pattern pay.*", "|payments|"),
        ("tail DATA STORE --group g --topics payments", "|payments|"),
        (
            "replay DATA STORE --topics payments --records-per-write 100000",
            "holds1batches",
        ),
        (
            "failover-drill DATA STORE --group nobody --topic payments --standby nowhere",
            "lost|",
        ),
        ("dashboard DATA", "|customers|39|"),
        ("producer-runs DATA", "|ms_per_message|"),
    ],
)
def test_command_prints_expected_output(run, line, expected):
    assert expected in run(line)


@pytest.fixture
def small(spark, tmp_path):
    """Create three partitions with end offsets 12, 11 and 4, and a group with committed offsets 12, 8 and none."""
    folder = tmp_path / "small"
    add_input_file(
        folder,
        "topic_records",
        [record("t", p, n) for p, end in enumerate((12, 11, 4)) for n in range(2, end)],
    )
    add_input_file(folder, "topic_configs", [("t", 3)])
    add_input_file(
        folder,
        "offset_commits",
        [(1, "g", "t", 0, 12), (2, "g", "t", 1, 8), (3, "g", "gone", 0, 1)],
    )
    return folder


def test_lag_report(run, small):
    output = run("lag DATA --group g", data=small)
    for row in (
        "0|12|12|0|caughtup",
        "1|8|11|3|behind",
        "2|NULL|4|4|nocommittedoffset",
    ):
        assert f"|g|t|{row}|7|1|" in output
    assert "topic'gone'ofgroup'g'doesnotexist" in output
    assert "|new|t|0|NULL|12|12|nocommittedoffset|27|3|" in run(
        "lag DATA --group new --topic t", data=small
    )
    assert "topic'typo'" in run("lag DATA --group g --topic typo", data=small)


@pytest.mark.parametrize(
    ("start", "rows"),
    [("earliest", 11), ("0", 11), ("9", 2), ("latest", 0), ("3 --max-records 4", 4)],
)
def test_read_from_starting_offset(run, small, start, rows):
    assert (
        run(f"read DATA --topic t --partitions 1 2 --start {start}", data=small).count(
            "2025-03-10"
        )
        == rows
    )


def test_offset_reset_causes_redelivery_only_with_execute_flag(run, small):
    assert run("resume DATA STORE", data=small) == "delivered5records\n"
    assert "|g|t|0|2|12|true|" in run(
        "reset-offsets DATA STORE --group g --topic t --to earliest", data=small
    )
    assert run("resume DATA STORE", data=small) == "delivered0records\n"
    run(
        "reset-offsets DATA STORE --group g --topic t --to earliest --execute",
        data=small,
    )
    assert run("resume DATA STORE", data=small) == "delivered21records\n"


def test_find_keys_lookup_and_hot_keys_commands(run, awkward):
    assert "|src_orders|customer_id|src_customers.id|" in run("find-keys DATA")
    assert "|product|" in run(
        "find-keys DATA --violations src_orders.customer_id src_customers.id",
        data=awkward,
    )
    assert "|other|07|true|" in run("lookup DATA STORE --index other 07", data=awkward)
    assert "|other|007|false|" in run(
        "lookup DATA STORE --index other 07 007", status=1, data=awkward
    )
    assert "|payments|hot|" in run(
        "hot-keys DATA --topics payments --share 0.2", data=awkward
    )


def test_relay_backfill_latency_and_deadlines_commands_print_reports(run, awkward):
    output = run("relay DATA STORE", data=awkward)
    assert all(
        f"batch0:{step}" in output for step in ("delivered", "failed", "committed")
    )
    assert "missing=" in run("backfill DATA STORE --topics orders", data=awkward)
    time_range = "--start 2025-03-10 --end 2025-03-10T05"
    assert "|p99_9_ms|" in run(
        f"latency DATA STORE --topic payments {time_range} --percentiles 99.9",
        data=awkward,
    )
    assert "|payments|timedout|" in run(
        "deadlines DATA STORE --complete-up-to 2026-01-01", data=awkward
    )
