"""Tokenization, case conversion and formatting. Whitespace and case follow Unicode regardless of the JVM locale."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collate,
    concat,
    concat_ws,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    repeat,
    substring,
    transform,
)

# English articles, conjunctions, auxiliaries, prepositions and pronouns excluded from all word counts.
STOP_WORDS = """
    a an the and or but is are was were be been being have has had do does did
    to of in for on with at by from as into through that this it its they them
""".split()

# Characters removed before tokenization.
PUNCTUATION = ".,!?;:\"'()-"

BAR_BLOCK = "█"
BAR_WIDTH = 30

# Matches a run of characters other than Unicode whitespace and the four ASCII separator control characters.
_TOKEN_PATTERN = r"[^\p{IsWhite_Space}\x1c-\x1f]+"


def lower(text: Column | str) -> Column:
    """Convert to lowercase using full Unicode case mapping."""
    return collate(F.lower(collate(text, "UNICODE")), "UTF8_BINARY")


def upper(text: Column | str) -> Column:
    """Convert to uppercase using full Unicode case mapping, so ß becomes SS."""
    return collate(F.upper(collate(text, "UNICODE")), "UTF8_BINARY")


def piece_count(text: Column | str) -> Column:
    """Count the non-empty, whitespace-separated tokens."""
    return regexp_count(text, lit(_TOKEN_PATTERN))


def meaningful_words(text: Column | str) -> Column:
    """Tokenize into lowercase words without `PUNCTUATION` or `STOP_WORDS`, preserving order and duplicates."""
    normalized = regexp_replace(lower(text), f"[{re.escape(PUNCTUATION)}]", "")
    return F.filter(
        regexp_extract_all(normalized, lit(_TOKEN_PATTERN), 0),
        lambda word: ~word.isin(STOP_WORDS),
    )


def preview(text: Column | str, length: int) -> Column:
    """Truncate to ``length`` code points for monitor output. Null becomes an empty string."""
    return substring(coalesce(text, lit("")), 1, length)


def count_bar(count: Column | str) -> Column:
    """Render a count as a text bar with one block per unit, capped at `BAR_WIDTH`."""
    return repeat(lit(BAR_BLOCK), least(count, lit(BAR_WIDTH)).cast("int"))


def format_word_counts(entries: Column | str) -> Column:
    """Format a (word, count) array as ``a=3, b=2``, skipping incomplete entries. Null becomes an empty string."""
    pairs = transform(
        entries,
        lambda entry: concat(entry["word"], lit("="), entry["count"].cast("string")),
    )
    return concat_ws(", ", pairs)
