"""Tests that stored tables, keyed tables and logs stay consistent across retries, crashes and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from logloom.operators.routing import assign_offsets
from logloom.sources import keyed_table, stored
from logloom.sources.folders import Folder
from logloom.sources.keyed_table import KeyedTable
from logloom.sources.log import StoredLog
from logloom.sources.stored import BatchId, StoredTable
from logloom.streaming.runner import run_batches
from tests.support import create_df, record, collect_tuples


def test_append_is_idempotent_per_stream_and_batch(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    assert collect_tuples(table.read()) == collect_tuples(table.read_last()) == []
    for batch_id in (
        BatchId("one", 0),
        BatchId("one", 0),
        BatchId("one", 1),
        BatchId("one", 0),
        BatchId("two", 0),
    ):
        table.append(spark.range(1), batch_id)
    assert table.read().count() == 3


def test_failed_write_commits_no_rows_or_metadata(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(2), marks={"seen": 1, "kept": "yes"})
    failing_df = spark.range(8).select(
        when(col("id") < 7, col("id")).otherwise(raise_error("lost")).alias("id")
    )
    with pytest.raises(PySparkException):
        table.append(failing_df, marks={"seen": 7})
    assert (collect_tuples(table.read()), table.marks()) == (
        [(0,), (1,)],
        {"seen": 1, "kept": "yes"},
    )
    table.append(spark.range(2, 3), marks={"seen": 2})
    assert (collect_tuples(table.read_last()), table.marks()) == (
        [(2,)],
        {"seen": 2, "kept": "yes"},
    )


def test_rename_does_not_overwrite_existing_path(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_text("a/note", "first")
    folder.write_text("b/note", "second")
    with pytest.raises(FileExistsError):
        folder.rename("b", "a")
    assert folder.read_text("a/note") == "first"


def test_concurrent_write_conflict_fails_instead_of_reusing_offsets(
    spark, tmp_path, monkeypatch
):
    df = create_df(
        spark,
        "topic string, partition_no int, n int, record_value string",
        [("t", 0, 1, "slow")],
    )

    def assign_offsets_after_concurrent_write(*args):
        StoredLog(spark, str(tmp_path)).store(
            create_df(spark, "topic_records", [record("t", 0, 0, None, "quick")])
        )
        return assign_offsets(*args)

    monkeypatch.setattr(
        "logloom.sources.log.assign_offsets", assign_offsets_after_concurrent_write
    )
    log = StoredLog(spark, str(tmp_path))
    with pytest.raises(FileExistsError, match="second writer"):
        log.publish(df, ["n"])
    assert collect_tuples(log.read(), "record_offset", "record_value") == [(0, "quick")]


def test_keyed_table_upserts_match_reference_dict_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "LAYERS_PER_MERGE", 3)
    schema = "key int, version int, write int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], ["version"])
    rng, expected = random.Random(1), {}
    for write_no in range(11):
        rows = [
            (key, rng.randrange(4), write_no)
            for key in rng.sample([None, *range(12)], 5)
        ]
        table.upsert(create_df(spark, schema, rows + rows))
        expected |= {
            row[0]: row for row in rows if row[1] >= expected.get(row[0], row)[1]
        }
        assert set(collect_tuples(table.read())) == set(expected.values())
    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    superseded_dirs = {Path(folder).name for folder in table.superseded_folders()}
    assert (len(active_dirs), len(superseded_dirs), active_dirs & superseded_dirs) == (
        3,
        8,
        set(),
    )


def test_publish_continues_from_log_end_offsets(spark, tmp_path):
    def publish(*partitions):
        rows = [("t", partition, n, "v") for n, partition in enumerate(partitions)]
        schema = "topic string, partition_no int, n int, record_value string"
        StoredLog(spark, str(tmp_path)).publish(create_df(spark, schema, rows), ["n"])

    log = StoredLog(spark, str(tmp_path))
    log.continue_after(
        create_df(
            spark, "topic_records", [record("t", 1, 2**40), record("other", 0, 5)]
        )
    )
    publish(0, 1, 0)
    log.store(create_df(spark, "topic_records", [record("t", 2, 70)]))
    publish()
    publish(2, 1, 0)
    assert collect_tuples(log.read(), "partition_no", "record_offset") == [
        *((0, offset) for offset in (0, 1, 2)),
        *((1, 2**40 + delta) for delta in (1, 2)),
        *((2, offset) for offset in (70, 71)),
    ]
    assert log.end_offsets() == {
        ("t", 0): 3,
        ("t", 1): 2**40 + 3,
        ("t", 2): 72,
        ("other", 0): 6,
    }


def test_partition_filter_prunes_other_partitions(spark, tmp_path):
    log = StoredLog(spark, str(tmp_path))
    log.store(
        create_df(
            spark,
            "topic_records",
            [record(topic, n, 0) for topic in "ab" for n in range(2)],
        )
    )
    # Corrupt the files in all other partitions so that the read fails if it opens any of them.
    for file in tmp_path.rglob("*.parquet"):
        if "topic=b/partition_no=1" not in str(file):
            file.write_bytes(b"not parquet")
    assert collect_tuples(
        log.read().filter("topic = 'b' AND partition_no = 1"), "record_offset"
    ) == [(0,)]


@pytest.mark.parametrize(("max_pack_bytes", "folders"), [(1 << 30, 3), (0, 11)])
def test_batch_reads_use_compacted_files_and_streams_read_each_write_once(
    spark, tmp_path, job, monkeypatch, max_pack_bytes, folders
):
    monkeypatch.setattr(stored, "WRITES_PER_PACK", 3)
    monkeypatch.setattr(stored, "MAX_PACK_BYTES", max_pack_bytes)
    log = StoredLog(spark, str(tmp_path / "log"))
    positions = [("", offset % 2, offset) for offset in range(11)]
    for position in positions:
        with monkeypatch.context() as patch:
            # Simulate a writer crash before the second compaction.
            if position[2] == 5:
                patch.setattr(StoredLog, "_pack", lambda _: None)
            log.store(create_df(spark, "topic_records", [record(*position)]))
    assert collect_tuples(
        log.read(), "topic", "partition_no", "record_offset"
    ) == sorted(positions)
    assert len({Path(file).parents[2] for file in log.read().inputFiles()}) == folders
    batch_counts = []
    run_batches(
        log.read_stream(),
        lambda batch_df, _: batch_counts.append(batch_df.count()),
        job,
    )
    assert batch_counts == [11]
