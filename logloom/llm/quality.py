"""A quality filter that combines two fixed rules with boosted trees over per-text statistics."""

from __future__ import annotations

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from logloom.llm.arrays import (
    RollingHash,
    TokenizedTexts,
    segment_indices,
    run_bounds,
    splitmix64,
    split_words,
    segment_sums,
    to_bytes,
    sliding_windows,
)
from logloom.llm.frames import (
    apply_text_udf,
    prepare_session,
    share,
    sanitize_text,
    with_struct_fields,
)
from logloom.llm.trees import BoostingConfig, Forest, fit_forest

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
MIN_SCORE = 0.5
MAX_TRAINING_ROWS = 20_000

# Character classes to count, keyed by output column.
CHARACTER_CLASSES = {
    "n_spaces": string.whitespace,
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_stops": ".,;:",
    "n_exclamations": "!?",
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_short_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *CHARACTER_CLASSES,
)

# Model features as (numerator, denominator, monotonic constraint). Regardless of the labels, increasing a feature
# with constraint -1 never raises the score, and increasing one with +1 never lowers it.
FEATURES = (
    ("n_words", None, +1),
    ("word_chars", "n_words", 0),
    ("n_short_words", "n_words", 0),
    ("n_distinct_words", "n_words", 0),
    ("n_repeat_words", "n_words", -1),
    ("n_words", "n_lines", 0),
    ("n_dup_lines", "n_lines", -1),
    ("n_symbols", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_stops", "n_words", 0),
    ("n_exclamations", "n_words", -1),
)

_SHORT_WORD_LENGTH = 3
_STATISTICS_SCHEMA = ", ".join(f"{name} bigint" for name in STATISTICS)


def score_quality(
    docs: DataFrame, forest: Forest, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add the `STATISTICS` of each row's full ``text`` and its quality results, replacing columns of the same name.

    ``base_failed``: the text has fewer than 10 words, or more than 20% of its words are in repeated 5-word windows.
    ``quality_score``: the predicted probability that the text is good. ``kept``: it passes both rules and scores at
    least ``min_score``. A value exactly at any threshold passes. Null text is treated as empty and therefore fails.
    Only ``text`` is read, duplicate rows are preserved, and empty input gives empty output. No shuffle is needed.
    """
    broadcast_forest = share(docs.sparkSession, forest)

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        stats = text_statistics(texts)
        n_words = stats["n_words"]
        failed = (n_words < MIN_WORDS) | (
            100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        )
        score = broadcast_forest.value.predict(build_feature_matrix(stats))
        return {
            **stats,
            "base_failed": failed,
            "quality_score": score,
            "kept": ~failed & (score >= min_score),
        }

    schema = (
        f"{_STATISTICS_SCHEMA}, base_failed boolean, quality_score double, kept boolean"
    )
    return with_struct_fields(
        docs, apply_text_udf(score_batch, schema, sanitize_text())
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit a model to ``labels`` (``doc_id``, ``quality`` 0 or 1) on at most ``max_rows`` of ``docs``, sampled by hash.

    Null labels, ids and texts are ignored, and multiple labels for one document are averaged.
    With no labels the model scores every text 0.5, so only the fixed rules decide what is kept.
    """
    prepare_session(docs.sparkSession)
    targets = (
        labels.groupBy("doc_id")
        .agg(avg(col("quality").cast("double")).alias("target"))
        .dropna()
    )
    matched_targets = targets.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_targets = matched_targets.orderBy(xxhash64("doc_id")).limit(max_rows)
    texts = (
        docs.select("doc_id", "text")
        .dropna()
        .join(broadcast(sampled_targets), "doc_id")
    )
    stats_df = with_struct_fields(
        texts, apply_text_udf(text_statistics, _STATISTICS_SCHEMA, sanitize_text())
    ).drop("text")
    sample = (
        stats_df.distinct()
        .orderBy(xxhash64(*stats_df.columns))
        .limit(max_rows)
        .toArrow()
    )
    features = build_feature_matrix(
        {name: sample[name].to_numpy() for name in STATISTICS}
    )
    return fit_forest(
        features,
        sample["target"].to_numpy(),
        [constraint for *_, constraint in FEATURES],
        config,
    )


def build_feature_matrix(stats: Mapping[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row of `FEATURES` per text."""
    return np.column_stack(
        [
            stats[numerator] / (stats[denominator].clip(min=1) if denominator else 1)
            for numerator, denominator, _ in FEATURES
        ]
    )


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the `STATISTICS` of each text. Words are split on ASCII whitespace, and blank lines are not counted."""
    words = split_words(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    n_lines, n_distinct_lines = _line_counts(texts)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": segment_sums(word_lengths, words.bounds),
        "n_short_words": segment_sums(word_lengths <= _SHORT_WORD_LENGTH, words.bounds),
        "n_distinct_words": _distinct_counts(
            segment_indices(words.bounds), words.ids, len(texts)
        ),
        "n_repeat_words": segment_sums(_in_repeated_window(words), words.bounds),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        **_character_counts(texts),
    }


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    class_by_byte = np.zeros(256, np.uint8)
    n_classes = len(CHARACTER_CLASSES) + 1
    for class_id, characters in enumerate(CHARACTER_CLASSES.values(), 1):
        class_by_byte[list(characters.encode())] = class_id
    data, bounds = to_bytes(texts)
    counts = np.bincount(
        segment_indices(bounds) * n_classes + class_by_byte[data],
        minlength=len(texts) * n_classes,
    )
    return dict(zip(CHARACTER_CLASSES, counts.reshape(-1, n_classes).T[1:]))


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())).to_numpy() > 0
    )
    text_indices = segment_indices(lines.offsets.to_numpy())[has_word]
    line_ids = pc.dictionary_encode(lines.flatten()).indices.to_numpy()[has_word]
    return np.bincount(text_indices, minlength=len(texts)), _distinct_counts(
        text_indices, line_ids, len(texts)
    )


def _distinct_counts(
    text_indices: np.ndarray, ids: np.ndarray, texts: int
) -> np.ndarray:
    pairs = np.sort(text_indices.astype(np.int64) << 32 | ids)
    return np.bincount(pairs[run_bounds(pairs)[:-1]] >> 32, minlength=texts)


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in the same text."""
    starts, bounds = sliding_windows(words.bounds, REPEAT_WINDOW)
    keys = RollingHash(splitmix64(words.ids.astype(np.uint64) + 1)).between(
        starts, starts + REPEAT_WINDOW
    )
    keys += segment_indices(bounds).astype(np.uint64)
    order = np.argsort(keys)
    run_sizes = np.diff(run_bounds(keys[order]))
    repeated_starts = starts[order[np.repeat(run_sizes > 1, run_sizes)]]
    covered = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeated_starts + offset] = True
    return covered
