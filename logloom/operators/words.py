"""Text operators: sentence enrichment, word counts, rankings, and summaries of the text workers' output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from logloom.functions import json_values, text
from logloom.functions.times import floor_time, format_iso_utc, now, to_micros
from logloom.model import (
    ENRICHED_SENTENCE_SCHEMA,
    LOG_ORDER,
    POSITION_COLUMNS,
    WORD_SNAPSHOT_SCHEMA,
)
from logloom.operators.leaderboard import get_ranking_order, with_running_leaderboard
from logloom.operators.reading import filter_by_topics
from logloom.operators.running import row_number, with_running_aggregates

LEADERBOARD_SIZE = 10

ENRICHED_TOPIC = "enriched-output"
SNAPSHOT_TOPIC = "snapshot-output"

SENTENCE_ORDER = ["record_ts", *LOG_ORDER]


def get_sentences(records: DataFrame, topic: str) -> DataFrame:
    """Return the records of a text topic that have a non-null value. Empty strings and duplicates are kept."""
    return (
        filter_by_topics(records, topic).dropna(subset=["record_value"]).drop("headers")
    )


def build_enriched_json(sentence_col: str = "record_value") -> Column:
    """Serialize a sentence to JSON with its upper-case form, word and character counts, and processing time."""
    return json_values.encode(
        col(sentence_col).alias("original"),
        text.upper(sentence_col).alias("upper"),
        text.piece_count(sentence_col).alias("word_count"),
        length(sentence_col).alias("char_count"),
        format_iso_utc(now()).alias("processed_at"),
    )


def build_snapshot_json(top_words: Column, sentence: Column) -> Column:
    """Serialize a (word, count) leaderboard snapshot to JSON with a timestamp and the last sentence counted."""
    return json_values.encode(
        format_iso_utc(now()).alias("timestamp"),
        sentence.alias("sentence"),
        top_words.alias("top_words"),
    )


def tokens(df: DataFrame, column: str = "record_value") -> DataFrame:
    """Explode a text column into one row per meaningful ``word``, with a 1-based ``word_position``."""
    words = df.select(
        "*", posexplode(text.meaningful_words(column)).alias("word_position", "word")
    )
    return words.drop(column).withColumn("word_position", col("word_position") + 1)


def get_sentence_sort_keys() -> list[Column]:
    """Return integer expressions that sort sentences by timestamp, then log order."""
    return [to_micros("record_ts"), *map(col, LOG_ORDER)]


def get_word_occurrences(sentences: DataFrame) -> DataFrame:
    """Return `tokens` with a ``word_count`` of 1 and a ``first_seen`` sort key (sentence order, then position)."""
    first_seen = array(*get_sentence_sort_keys(), "word_position")
    return tokens(sentences).withColumns(
        {"word_count": lit(1), "first_seen": first_seen}
    )


def count_words(
    sentences: DataFrame, *group_cols: str, order: Sequence[Column] | None = None
) -> DataFrame:
    """Aggregate ``word_count`` and ``first_seen`` (see `get_word_occurrences`) by word and any ``group_cols``.

    ``order`` overrides `get_sentence_sort_keys`. Spark uses a sort-based aggregate for the minimum of an array
    column, which would sort every token. To avoid that, each task sorts only its sentences and hash-aggregates
    their tokens, tracking each word's first occurrence. Only these partial results are then compared.
    """
    sort_keys = {
        f"_place_{i}": expr for i, expr in enumerate(order or get_sentence_sort_keys())
    }
    sorted_df = (
        sentences.withColumns(sort_keys)
        .select(*group_cols, *sort_keys, "record_value")
        .sortWithinPartitions(*sort_keys)
    )
    tokens_df = tokens(sorted_df).withColumns(
        {"_task": spark_partition_id(), "_no": monotonically_increasing_id()}
    )
    first_in_task = array(
        *(min_by(name, "_no") for name in [*sort_keys, "word_position"])
    )
    partial_counts = tokens_df.groupBy("word", *group_cols, "_task").agg(
        count("*").alias("n"), first_in_task.alias("first")
    )
    return partial_counts.groupBy("word", *group_cols).agg(
        F.sum("n").alias("word_count"), F.min("first").alias("first_seen")
    )


def leaders(counts: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``size`` words from the output of `count_words`, with their ``word_rank``."""
    leaderboard = sort_array(
        collect_list(struct(*get_ranking_order(), "word", "word_count"))
    )
    entries = (
        counts.orderBy(*get_ranking_order())
        .limit(size)
        .agg(leaderboard.alias("board"))
        .select(posexplode("board"))
    )
    return entries.select(
        (col("pos") + 1).alias("word_rank"),
        "col.word",
        "col.word_count",
        "col.first_seen",
    )


def compute_running_counts(sentences: DataFrame) -> DataFrame:
    """Return one row per word occurrence, with the word's ``running_count`` up to and including that row."""
    words = tokens(sentences.select(*SENTENCE_ORDER, "record_value")).checkpoint()
    running_counts = with_running_aggregates(
        words, ["word"], [*SENTENCE_ORDER, "word_position"], running_count=row_number()
    )
    return running_counts.drop("record_ts")


def rank_words_per_sentence(
    sentences: DataFrame, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Add a ``leaders`` column with the top words by cumulative count, up to and including each sentence."""
    checkpointed_df = sentences.select(*SENTENCE_ORDER, "record_value").checkpoint()
    return with_running_leaderboard(
        checkpointed_df, get_word_occurrences(checkpointed_df), SENTENCE_ORDER, size
    )


def rank_words_per_period(
    sentences: DataFrame, period_s: int = 3600, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Rank the top words by cumulative count at the end of each period that contains a sentence."""
    sentences_with_period = sentences.withColumn(
        "period_start", floor_time("record_ts", period_s)
    )
    periods = sentences_with_period.select("period_start").distinct()
    counts = count_words(sentences_with_period, "period_start").checkpoint()
    leaderboards = with_running_leaderboard(periods, counts, ["period_start"], size)
    return leaderboards.select("period_start", posexplode("leaders")).select(
        "period_start",
        (col("pos") + 1).alias("word_rank"),
        "col.word",
        col("col.count").alias("word_count"),
    )


def monitor_lines(records: DataFrame) -> DataFrame:
    """Summarize each parseable record of the two output topics using its topic's schema. Supports streaming input."""
    outputs = filter_by_topics(records, ENRICHED_TOPIC, SNAPSHOT_TOPIC)
    decoded = json_values.decode(
        outputs, f"{ENRICHED_SENTENCE_SCHEMA}, {WORD_SNAPSHOT_SCHEMA}"
    ).filter("readable")
    is_enriched = col("topic") == ENRICHED_TOPIC
    preview = when(is_enriched, text.preview("original", 60)).otherwise(
        text.preview("sentence", 55)
    )
    return decoded.select(
        *POSITION_COLUMNS,
        when(is_enriched, "transform").otherwise("word-count").alias("kind"),
        preview.alias("preview"),
        when(is_enriched, col("word_count")).alias("word_count"),
        when(is_enriched, col("char_count")).alias("char_count"),
        when(is_enriched, text.preview("processed_at", 19)).alias("processed_at"),
        when(~is_enriched, text.format_word_counts(F.slice("top_words", 1, 5))).alias(
            "top_five"
        ),
    )
