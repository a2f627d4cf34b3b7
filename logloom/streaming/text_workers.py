"""Streaming workers for a topic of sentences: sentence enrichment and word count."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lit, posexplode, struct, xxhash64

from logloom.functions import json_values
from logloom.model import ENRICHED_SENTENCE_SCHEMA, LOG_ORDER, WORD_SNAPSHOT_SCHEMA
from logloom.operators import words
from logloom.operators.leaderboard import get_ranking_order
from logloom.operators.retention import replay_changelog
from logloom.operators.routing import (
    SOURCE_POSITION_SCHEMA,
    SOURCE_ORDER,
    restore_source_position,
    with_source_position,
    route_by_key,
)
from logloom.sources.folders import BatchSize
from logloom.sources.log import StoredLog
from logloom.sources.stored import BatchId, StoredTable
from logloom.streaming.once import run_deduplicated_by_offset, find_unseen_records
from logloom.streaming.runner import RunOptions, in_step, run_batches

CHANGELOG_TOPIC = "word-counts-changelog"

_COUNTS_SCHEMA = "word string, word_count bigint, first_seen array<bigint>"


class SentenceEnricher:
    """Publishes each sentence as keyless JSON to its source partition, preserving the input's distribution."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.output = StoredLog(spark, f"{folder}/log", SOURCE_POSITION_SCHEMA)

    def run(self, sentences: DataFrame, options: RunOptions = RunOptions()) -> None:
        """Consume a stream of sentences from a single topic."""
        run_batches(
            sentences.select(*LOG_ORDER, "record_value"),
            self._write,
            self.folder,
            options,
        )

    def read(self) -> DataFrame:
        """Return the published sentences, decoded and identified by their source position."""
        decoded_df = json_values.decode(
            restore_source_position(self.output.read()), ENRICHED_SENTENCE_SCHEMA
        )
        int_casts = {
            name: col(name).cast("int") for name in ("word_count", "char_count")
        }
        return decoded_df.select(
            *LOG_ORDER, *json_values.field_names(ENRICHED_SENTENCE_SCHEMA)
        ).withColumns(int_casts)

    def _write(self, sentences: DataFrame, batch_id: BatchId) -> None:
        if self.output.holds(batch_id):
            return
        unseen = find_unseen_records(
            self.output, sentences, LOG_ORDER, stored_as=SOURCE_ORDER
        )
        record_columns = {
            "topic": lit(words.ENRICHED_TOPIC),
            "record_value": words.build_enriched_json(),
        }
        enriched_df = with_source_position(unseen.rows.checkpoint()).withColumns(
            record_columns
        )
        self.output.publish(enriched_df, ["source_offset"], batch_id, unseen.marks)


class WordCounter:
    """Counts words across all partitions, publishing the changed counts and a top-N snapshot after each batch.

    Two streams run in lockstep. The first deduplicates records and counts each batch's words. The second sums those
    counts in Spark's state store, so a batch looks up only its own words, regardless of the vocabulary size.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.changelog = StoredLog(spark, f"{folder}/changelog")
        self.snapshots = StoredLog(spark, f"{folder}/snapshots")
        self.totals_folder = f"{folder}/totals"
        self._batch_counts = StoredTable(
            spark, f"{folder}/batch_counts", _COUNTS_SCHEMA
        )

    def run(
        self,
        sentences: DataFrame,
        options: RunOptions = RunOptions(),
        order: Sequence[Column] | None = None,
    ) -> None:
        """Consume a stream of sentences from a single topic.

        ``order`` determines which word was seen first when counts tie, and which sentence is last in a batch; see
        `words.get_sentence_sort_keys`.
        """
        with in_step(
            self._changes(), self._log, self.totals_folder, "update"
        ) as update_totals:
            process_batch = partial(
                self._count, order or words.get_sentence_sort_keys(), update_totals
            )
            run_deduplicated_by_offset(
                sentences, process_batch, self.folder, options, LOG_ORDER
            )

    def counts(self) -> DataFrame:
        """Return every word's count, restored from the changelog."""
        totals_df = replay_changelog(self.changelog.read())
        return totals_df.select(
            col("state_key").alias("word"), col("total").alias("word_count")
        )

    def last_snapshot(self) -> DataFrame:
        """Return the words in the latest snapshot, with their rank and count."""
        entries_df = json_values.decode(
            self.snapshots.read_last(), WORD_SNAPSHOT_SCHEMA
        ).select(posexplode("top_words"))
        return entries_df.select(
            (col("pos") + 1).alias("word_rank"),
            "col.word",
            col("col.count").alias("word_count"),
        )

    def _count(
        self,
        order: Sequence[Column],
        update_totals: Callable[[], None],
        sentences: DataFrame,
        batch_id: BatchId,
    ) -> None:
        self._batch_counts.append(words.count_words(sentences, order=order), batch_id)
        update_totals()
        self._write_snapshot(sentences.orderBy(*map(desc, order)).limit(1), batch_id)

    def _changes(self) -> DataFrame:
        """Return a stream of updated totals as records. It reads whole commits, so no partial count is published."""
        by_word = self._batch_counts.read_stream(BatchSize(None)).groupBy("word")
        totals_df = by_word.agg(
            F.sum("word_count").alias("word_count"),
            F.min("first_seen").alias("first_seen"),
        )
        record_columns = {
            "topic": lit(CHANGELOG_TOPIC),
            "record_key": col("word"),
            "record_value": col("word_count"),
            "any_order": xxhash64("word"),
        }
        return route_by_key(totals_df.withColumns(record_columns))

    def _log(self, changes_df: DataFrame, batch_id: BatchId) -> None:
        """Publish the changed counts and update the leaderboard.

        Counts only increase, so the new top N must come from the previous top N and the top N changed words.
        """
        top_changed = (
            changes_df.select("word", "word_count", "first_seen")
            .orderBy(*get_ranking_order())
            .take(words.LEADERBOARD_SIZE)
        )
        candidates = {entry[0]: entry for entry in [*self._leaders(), *top_changed]}
        top_words = sorted(
            candidates.values(), key=lambda entry: (-entry[1], entry[2])
        )[: words.LEADERBOARD_SIZE]
        self.changelog.publish(
            changes_df, ["any_order"], batch_id, {"leaders": top_words}
        )

    def _leaders(self) -> list[list]:
        return self.changelog.marks().get("leaders", [])

    def _write_snapshot(self, last_sentence_df: DataFrame, batch_id: BatchId) -> None:
        """Write a snapshot of the top words. All snapshots go to one partition so readers can identify the latest."""
        top_words = self._leaders()
        entries = (
            struct(lit(word).alias("word"), lit(count).alias("count"))
            for word, count, _ in top_words
        )
        snapshot_df = last_sentence_df.select(
            lit(words.SNAPSHOT_TOPIC).alias("topic"),
            lit(0).alias("partition_no"),
            lit(self.snapshots.last_commit()).alias("record_offset"),
            words.build_snapshot_json(array(*entries), col("record_value")).alias(
                "record_value"
            ),
        )
        self.snapshots.store(snapshot_df, batch_id)
