"""End-to-end pipelines. Each stage checkpoints its own progress, so a rerun resumes where it left off."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from logloom.jobs.poller import TablePoller
from logloom.jobs.producer import Producer
from logloom.operators.words import get_sentences
from logloom.sources.log import StoredLog
from logloom.streaming.consumers import monitor_outputs
from logloom.streaming.sinks import IndexSink
from logloom.streaming.text_workers import SentenceEnricher, WordCounter

ENRICHER_INPUT = "stream-input"
COUNTER_INPUT = "wordcount-input"


class IndexPipeline:
    """Source tables -> log -> search indexes."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.poller = TablePoller(StoredLog(spark, f"{folder}/log"))
        self.sink = IndexSink(spark, f"{folder}/sink")

    def run(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Publish new rows, index any unprocessed records, and return all documents."""
        self.poller.poll_new_rows(tables)
        self.sink.run(self.poller.log.read_stream())
        return self.sink.indexes.read()


class SentencePipeline:
    """Text lines -> two input topics -> enricher and word counter -> two output topics -> monitor."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.producer = Producer(
            StoredLog(spark, f"{folder}/log"), ENRICHER_INPUT, COUNTER_INPUT
        )
        self.enricher = SentenceEnricher(spark, f"{folder}/enricher")
        self.counter = WordCounter(spark, f"{folder}/counter")

    def run(self, lines: DataFrame) -> DataFrame:
        """Process new lines with both workers and return the monitor's cumulative output."""
        self.producer.send_sentences(lines)
        input_stream = self.producer.log.read_stream()
        sentence_no = substring_index("record_key", "-", -1).cast("bigint")
        self.enricher.run(get_sentences(input_stream, ENRICHER_INPUT))
        self.counter.run(
            get_sentences(input_stream, COUNTER_INPUT), order=[sentence_no]
        )
        output_stream = self.enricher.output.read_stream().unionByName(
            self.counter.snapshots.read_stream(), allowMissingColumns=True
        )
        return monitor_outputs(output_stream, f"{self.folder}/monitor")
