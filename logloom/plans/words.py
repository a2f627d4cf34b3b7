"""Text queries: sentence enrichment, word counts and word rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, lag, lit

from logloom.functions.json_values import decode
from logloom.functions.text import count_bar, format_word_counts
from logloom.functions.times import timestamp_literal
from logloom.model import LOG_ORDER, WORD_SNAPSHOT_SCHEMA
from logloom.operators import words
from logloom.operators.keyed import distinct_records, union_all
from logloom.session import new_work_folder
from logloom.sources.log import RewrittenLog
from logloom.sources.stored import StoredTable
from logloom.sources.tables import SCHEMAS, Tables
from logloom.streaming.consumers import monitor_outputs
from logloom.streaming.flows import SentencePipeline
from logloom.streaming.runner import RunOptions
from logloom.streaming.state import StateHistory
from logloom.streaming.text_workers import SentenceEnricher, WordCounter

SENTENCES = "sentences"


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document into one row per word with its position, excluding stop words."""
    return words.tokens(Tables(spark, data_dir).read("documents"), "text")


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words across all sentences, excluding stop words, each with a histogram bar."""
    top_ten = words.leaders(words.count_words(_read_sentences(spark, data_dir)))
    return top_ten.select(
        "word_rank", "word", "word_count", count_bar("word_count").alias("bar")
    )


def running_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's running count at every occurrence."""
    return words.compute_running_counts(_read_sentences(spark, data_dir))


def top_words_after_each_sentence(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a top-ten snapshot per sentence to the snapshot topic, at the same partition and offset, and read it back."""
    rankings = words.rank_words_per_sentence(_read_sentences(spark, data_dir))
    snapshot_json = words.build_snapshot_json(col("leaders"), col("record_value"))
    output_log = RewrittenLog(spark, folder or new_work_folder(spark, "snapshots"))
    output_log.store(
        rankings.select(
            lit(words.SNAPSHOT_TOPIC).alias("topic"),
            *LOG_ORDER,
            snapshot_json.alias("record_value"),
        )
    )
    snapshots = decode(output_log.read(), WORD_SNAPSHOT_SCHEMA)
    return snapshots.select(
        *LOG_ORDER, format_word_counts("top_words").alias("top_words")
    )


def hourly_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten words by cumulative count at the end of each hour that contains a sentence."""
    return words.rank_words_per_period(
        _read_sentences(spark, data_dir)
    ).withColumnRenamed("period_start", "hour_start")


def enrich_sentences_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Stream the sentences through the enricher, and decode its output topic."""
    sentences = words.get_sentences(
        Tables(spark, data_dir, options.batch_size).record_stream(), SENTENCES
    )
    enricher = SentenceEnricher(spark, folder or new_work_folder(spark, "enricher"))
    enricher.run(sentences, options)
    return enricher.read()


def word_count_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Stream the sentences through the word counter, and restore the counts from its changelog."""
    sentences = words.get_sentences(
        Tables(spark, data_dir, options.batch_size).record_stream(), SENTENCES
    )
    counter = WordCounter(spark, folder or new_work_folder(spark, "word-counter"))
    counter.run(sentences, options)
    return counter.counts()


def state_history_stream(
    spark: SparkSession,
    data_dir: str,
    stops: Sequence[str] = ("2025-03-10 00:00:00", "2025-03-13 00:00:00"),
) -> DataFrame:
    """Run a streaming word count over incoming lines, stopping and resuming at each timestamp in ``stops``.

    The counts at the end of each run are then restored from the state change history and returned alongside the
    previous run's counts.
    """
    lines = Tables(spark, data_dir).lines(SENTENCES)
    folder = new_work_folder(spark, "state-history")
    input_table = StoredTable(spark, f"{folder}/inbox", SCHEMAS["text_lines"])
    counts = (
        words.tokens(input_table.read_stream(), "line_text")
        .groupBy("word")
        .agg(count("*").alias("word_count"))
    )
    history = StateHistory(counts, ["word"], folder)
    last_batch_ids = []
    line_run_index = sum(
        ((col("received_at") >= timestamp_literal(stop)).cast("int") for stop in stops),
        lit(0),
    )
    for run_index in range(len(stops) + 1):
        input_table.append(lines.filter(line_run_index == run_index))
        last_batch_ids.append(history.run())
    history.verify()
    previous_count = (
        lag("word_count", default=0)
        .over(Window.partitionBy("word").orderBy("place"))
        .alias("previous_count")
    )
    return history.as_of_each(last_batch_ids).select(
        (col("place") + 1).alias("run_no"), "word", "word_count", previous_count
    )


def monitor_output_topics_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Consume both text workers' output topics in a single stream and summarize each record."""
    records = Tables(spark, data_dir, options.batch_size).record_stream()
    return monitor_outputs(
        records, folder or new_work_folder(spark, "monitor"), options
    )


def sentences_end_to_end(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the producer, both workers and the monitor; return a row per enriched sentence and the final top five words."""
    lines = Tables(spark, data_dir).lines(SENTENCES)
    pipeline = SentencePipeline(
        spark, folder or new_work_folder(spark, "sentence-flow")
    )
    enriched = pipeline.run(lines).filter(col("topic") == words.ENRICHED_TOPIC)
    top_five = pipeline.counter.last_snapshot().filter(col("word_rank") <= 5)
    word_counts = top_five.select(
        lit("word-count").alias("kind"), col("word").alias("preview"), "word_count"
    )
    return union_all(
        [enriched.select("kind", "preview", "word_count", "char_count"), word_counts]
    )


def _read_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_records(
        words.get_sentences(Tables(spark, data_dir).records(), SENTENCES)
    )
