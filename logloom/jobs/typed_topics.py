"""Publish typed rows to a binary log and read them back, using a per-topic serialization format."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when, xxhash64

from logloom.functions.codecs import RAW, Codec
from logloom.model import DEFAULT_PARTITION_COUNT
from logloom.operators.keyed import union_all
from logloom.operators.mirroring import PRIMARY
from logloom.operators.reading import filter_by_topics
from logloom.operators.routing import route
from logloom.sources.dead_letters import DeadLetterQueue
from logloom.sources.folders import BatchSize
from logloom.sources.log import StoredLog
from logloom.sources.stored import BatchId
from logloom.streaming.mirror import TopicMirror

UNDECODABLE_KEY = "undecodable_key"
UNDECODABLE_VALUE = "undecodable_value"


class TopicFormat(NamedTuple):
    """The key and value codecs shared by a topic's producers and consumers."""

    key: Codec = RAW
    value: Codec = RAW

    def encoded(self, df: DataFrame) -> DataFrame:
        """Replace ``key`` and ``value`` with the serialized binary columns ``record_key`` and ``record_value``."""
        columns = {
            f"record_{name}": when(isnotnull(name), codec.encode(df[name]))
            for name, codec in self._parts()
        }
        return df.withColumns(columns).drop(*self._fields)

    def decoded(self, records: DataFrame) -> DataFrame:
        """Add the deserialized ``key`` and ``value`` to batch or streaming records, setting ``error`` if malformed."""
        df = records.withColumns(
            {
                name: codec.decode(records[f"record_{name}"])
                for name, codec in self._parts()
            }
        )
        df = df.withColumns(
            {
                name: when(isnotnull(f"record_{name}"), col(name))
                for name in self._fields
            }
        )
        bad_key, bad_value = (
            isnotnull(f"record_{name}") & isnull(name) for name in self._fields
        )
        return df.withColumn(
            "error", when(bad_key, UNDECODABLE_KEY).when(bad_value, UNDECODABLE_VALUE)
        )

    def _parts(self) -> list[tuple[str, Codec]]:
        return list(zip(self._fields, self))


class TypedTopics:
    """Typed access to the topics of a raw ``log`` listed in ``formats``. Malformed records go to `dead_letters`."""

    def __init__(
        self, log: StoredLog, formats: Mapping[str, TopicFormat], dead_letter_path: str
    ) -> None:
        self.log = log
        self.formats = formats
        self.dead_letters = DeadLetterQueue(
            log.spark, dead_letter_path, "deserialiser", raw=True
        )

    def publish(
        self,
        dfs: Mapping[str, DataFrame],
        partition_count: int = DEFAULT_PARTITION_COUNT,
        only_new: bool = False,
    ) -> None:
        """Append each topic's rows (``key``, ``value``) in a single commit, ordered by ``sequence`` if present.

        Rows are partitioned by their serialized key. With ``only_new``, rows already in the topic are skipped.
        """
        encoded = (
            self.formats[topic].encoded(df).withColumn("topic", lit(topic))
            for topic, df in dfs.items()
        )
        records = union_all(encoded)
        content = struct("topic", "record_key", "record_value").alias("content")
        sequence = col("sequence") if "sequence" in records.columns else lit(0)
        records = records.select(content, sequence.alias("sequence"))
        if only_new and self.log.last_commit():
            records = records.join(
                self.log.read().select(content), "content", "left_anti"
            )
        order_cols = ["sequence", "tiebreak"]
        sequenced = records.select(
            "content.*", "sequence", xxhash64("content").alias("tiebreak")
        )
        self.log.publish(
            route(sequenced, order_cols, partition_count).checkpoint(), order_cols
        )

    def read(self, topic: str) -> DataFrame:
        """Return a topic's valid records, with the deserialized ``key`` and ``value`` alongside the raw bytes."""
        self._set_malformed_aside()
        return (
            self._decoded(self.log.read(), topic)
            .filter(col("error").isNull())
            .drop("error")
        )

    def _set_malformed_aside(self) -> None:
        """Send malformed records to the dead-letter queue, scanning only the commits since the last check."""
        last_checked = self.dead_letters.last_batch("log") or 0
        latest_commit = self.log.last_commit()
        if last_checked < latest_commit:
            new_records = self.log.read_after(last_checked)
            decoded = (
                self._decoded(new_records, topic).drop(*TopicFormat._fields)
                for topic in self.formats
            )
            self.dead_letters.add(union_all(decoded), BatchId("log", latest_commit))

    def _decoded(self, records: DataFrame, topic: str) -> DataFrame:
        return self.formats[topic].decoded(filter_by_topics(records, topic))


class MirroredTopics:
    """`TypedTopics` on an ``origin`` cluster (`source`) and their origin-prefixed mirror (`standby`)."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        formats: Mapping[str, TopicFormat],
        origin: str = PRIMARY,
    ) -> None:
        self.source = TypedTopics(
            StoredLog(spark, f"{folder}/log", raw=True),
            formats,
            f"{folder}/dead_letters",
        )
        self._mirror = TopicMirror(
            spark,
            f"{folder}/mirror",
            origin,
            "|".join(map(re.escape, formats)),
            raw=True,
        )
        mirror_formats = {
            f"{origin}.{topic}": topic_format for topic, topic_format in formats.items()
        }
        self.standby = TypedTopics(
            self._mirror.target, mirror_formats, f"{folder}/mirror/dead_letters"
        )

    def round_trip(self, dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish each topic's new rows, mirror the log without decoding it, and read the topics back."""
        self.source.publish(dfs, only_new=True)
        # A micro-batch must contain whole commits, because the files within a commit are unordered.
        self._mirror.run(self.source.log.read_stream(BatchSize(None)))
        return {
            topic: self.standby.read(f"{self._mirror.origin}.{topic}")
            for topic in self.source.formats
        }
