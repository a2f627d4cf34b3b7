"""Mirror topics to a standby cluster, along with the offset syncs and heartbeats needed for failover."""

from __future__ import annotations

import math
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from logloom.functions.json_values import encode
from logloom.functions.times import now
from logloom.model import PARTITION_COLUMNS
from logloom.operators.mirroring import (
    HEARTBEAT_TOPIC,
    MIRRORED_TOPICS,
    PRIMARY,
    get_mirrored_topic_name,
    get_original_topic_name,
)
from logloom.operators.reading import filter_by_topic_pattern
from logloom.operators.routing import SOURCE_POSITION_SCHEMA, with_source_position
from logloom.sources.log import StoredLog
from logloom.sources.stored import BatchId, StoredTable
from logloom.sources.tables import SCHEMAS
from logloom.streaming.once import find_unseen_records
from logloom.streaming.runner import RunOptions, run_batches

HEARTBEAT_INTERVAL_S = 10


class TopicMirror:
    """Replicates topics, prefixing their names with the source cluster name ``origin``.

    Records keep their partition, content and order, but are assigned new offsets. The keys and values of a ``raw``
    log are copied byte for byte.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        origin: str = PRIMARY,
        pattern: str = "|".join(MIRRORED_TOPICS),
        raw: bool = False,
    ) -> None:
        self.folder = folder
        self.origin = origin
        self.pattern = pattern
        self.target = StoredLog(spark, f"{folder}/log", SOURCE_POSITION_SCHEMA, raw)
        self.syncs = StoredTable(
            spark, f"{folder}/offset_syncs", SCHEMAS["offset_syncs"]
        )
        self.heartbeats = StoredLog(spark, f"{folder}/heartbeats")
        self._last_beat = -math.inf

    def run(self, records: DataFrame, options: RunOptions = RunOptions()) -> None:
        """Consume a stream of the source log. Late records are appended after any higher offsets already mirrored."""
        mirrored_df = filter_by_topic_pattern(records, self.pattern).withColumn(
            "topic", get_mirrored_topic_name(self.origin)
        )
        run_batches(
            mirrored_df, self._copy, self.folder, options, while_running=self._beat
        )

    def _copy(self, records: DataFrame, batch_id: BatchId) -> None:
        if not self.target.holds(batch_id):
            unseen = find_unseen_records(
                self.target, records, stored_as=[*PARTITION_COLUMNS, "source_offset"]
            )
            self.target.publish(
                with_source_position(unseen.rows).checkpoint(),
                ["source_offset"],
                batch_id,
                unseen.marks,
            )
        offset_syncs_df = self.target.read_last().withColumns(
            {
                "topic": get_original_topic_name(self.origin),
                "target_offset": col("record_offset"),
                "synced_at": now(),
            }
        )
        self.syncs.append(offset_syncs_df, batch_id)

    def _beat(self) -> None:
        if time.monotonic() - self._last_beat < HEARTBEAT_INTERVAL_S:
            return
        self._last_beat = time.monotonic()
        heartbeat_df = self.heartbeats.spark.range(1, numPartitions=1).select(
            lit(HEARTBEAT_TOPIC).alias("topic"),
            lit(0).alias("partition_no"),
            lit(self.heartbeats.last_commit()).alias("record_offset"),
            encode(lit(self.origin).alias("source")).alias("record_value"),
        )
        self.heartbeats.store(heartbeat_df)
