"""Simulates a failover from the primary cluster to find the events a consumer group would receive twice or lose."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    coalesce,
    col,
    get,
    lit,
    min_by,
    struct,
    when,
)

from logloom.functions import json_values
from logloom.jobs.positions import GroupPositions
from logloom.model import BUSINESS_EVENT_SCHEMA, LOG_ORDER
from logloom.operators.keyed import union_all
from logloom.operators.mirroring import PRIMARY
from logloom.operators.offsets import get_current_positions
from logloom.operators.reading import filter_by_topics
from logloom.operators.skew import MAX_BROADCAST_ROWS, broadcast_if_small
from logloom.operators.validation import MISSING_FIELD, UNDECODABLE, with_event_id
from logloom.sources.dead_letters import DeadLetterQueue
from logloom.sources.keyed_table import AggregateTable
from logloom.sources.stored import BatchId, StoredTable
from logloom.streaming.once import run_deduplicated_by_offset
from logloom.streaming.runner import RunOptions

# The group reads the primary up to its committed offsets, then the standby's mirrored topic, then its local topic.
PHASES = ["primary", "mirror", "standby"]
LOST = "lost"

_CUTOVER_SCHEMA = "partition_no int, committed_offset bigint, resume_offset bigint"

_LEDGER_SCHEMA = """
    event_id string, deliveries bigint,
    first struct<phase_no: int, partition_no: int, record_offset: bigint, order_id: string, amount: double>
"""


class FailoverDrill:
    """Consumes one topic as one consumer group through all `PHASES`, upserting into a ledger keyed by event id.

    `positions` and `dead_letters` are keyed by cluster. Records without an event id are dead-lettered.
    """

    def __init__(
        self, spark: SparkSession, folder: str, group_id: str, topic: str, standby: str
    ) -> None:
        self.folder = folder
        self.group_id = group_id
        self.topic = topic
        self.standby = standby
        clusters = (PRIMARY, standby)
        self.ledger = AggregateTable(
            spark,
            f"{folder}/ledger",
            _LEDGER_SCHEMA,
            ["event_id"],
            deliveries=F.sum,
            first=F.min,
        )
        self.positions = {
            name: GroupPositions(spark, f"{folder}/positions/{name}")
            for name in clusters
        }
        self.dead_letters = {
            name: DeadLetterQueue(spark, f"{folder}/dead_letters/{name}", group_id)
            for name in clusters
        }
        self._cut = StoredTable(spark, f"{folder}/cut_over", _CUTOVER_SCHEMA)

    def cut_over(self, commits_df: DataFrame, syncs_df: DataFrame) -> None:
        """Persist the group's committed offsets at failover and its resume offsets. A restarted drill reuses both.

        Each committed offset is translated using the nearest offset sync at or before it, so no records are skipped.
        """
        if self._cut.last_commit():
            return
        positions_df = get_current_positions(
            filter_by_topics(commits_df, self.topic).filter(
                col("group_id") == self.group_id
            )
        )
        committed_df = broadcast_if_small(
            positions_df.filter(col("committed_offset") >= 0)
        )
        joined_df = filter_by_topics(syncs_df, self.topic).join(
            committed_df, "partition_no"
        )
        resume_offset = min_by(
            "target_offset", struct(bitwise_not("source_offset"), "target_offset")
        )
        prior_syncs = joined_df.filter(
            col("source_offset") <= col("committed_offset")
        ).groupBy("partition_no")
        self._cut.append(
            committed_df.join(
                prior_syncs.agg(resume_offset.alias("resume_offset")),
                "partition_no",
                "left",
            )
        )

    def run(
        self, primary: DataFrame, remote: DataFrame, options: RunOptions = RunOptions()
    ) -> None:
        """Consume both clusters' log streams. Call `cut_over` first. Only the last phase can run continuously."""
        cutover_df = self._cut.read()
        offset = col("record_offset")
        cutover_df = (
            broadcast(cutover_df)
            if cutover_df.count() <= MAX_BROADCAST_ROWS
            else cutover_df
        )
        standby_df = remote.filter(col("cluster_name") == self.standby)
        pre_failover_df = (
            filter_by_topics(primary, self.topic)
            .join(cutover_df, "partition_no")
            .filter(offset < col("committed_offset"))
        )
        mirrored_df = filter_by_topics(standby_df, f"{PRIMARY}.{self.topic}").join(
            cutover_df, "partition_no", "left"
        )
        phases = (
            (PRIMARY, pre_failover_df, RunOptions()),
            (
                self.standby,
                mirrored_df.filter(offset >= coalesce("resume_offset", offset)),
                RunOptions(),
            ),
            (self.standby, filter_by_topics(standby_df, self.topic), options),
        )
        for phase_no, (cluster, stream_df, phase_options) in enumerate(phases):
            write_batch = partial(self._write, phase_no, cluster)
            folder = f"{self.folder}/phases/{PHASES[phase_no]}"
            run_deduplicated_by_offset(
                stream_df.select(*primary.columns),
                write_batch,
                folder,
                phase_options,
                prepare=_decoded,
            )

    def reconcile(self, primary: DataFrame) -> DataFrame:
        """Return ledger events with their first delivery ``phase``, plus undelivered primary events marked `LOST`."""
        phase = get(lit(PHASES), col("first.phase_no")).alias("phase")
        ledger_df = self.ledger.read().select(
            "event_id", phase, "deliveries", "first.order_id", "first.amount"
        )
        primary_ids_df = (
            with_event_id(filter_by_topics(primary, self.topic))
            .select("event_id")
            .dropna()
            .distinct()
        )
        lost_df = primary_ids_df.join(ledger_df, "event_id", "left_anti").withColumns(
            {"phase": lit(LOST), "deliveries": lit(0)}
        )
        return union_all([ledger_df, lost_df])

    def _write(
        self, phase_no: int, cluster: str, records: DataFrame, batch: BatchId
    ) -> None:
        delivery = struct(
            lit(phase_no).alias("phase_no"), *LOG_ORDER, "order_id", "amount"
        )
        valid_df = records.filter(col("error").isNull())
        self.ledger.upsert(
            valid_df.withColumns({"deliveries": lit(1), "first": delivery}), batch
        )
        self.dead_letters[cluster].add(records, batch)
        self.positions[cluster].advance(self.group_id, records, batch)


def _decoded(records: DataFrame) -> DataFrame:
    error = (
        when(~col("readable"), UNDECODABLE)
        .when(col("event_id").isNull(), MISSING_FIELD)
        .alias("error")
    )
    return json_values.decode(records, BUSINESS_EVENT_SCHEMA).select(
        *records.columns, "event_id", "order_id", "amount", error
    )
