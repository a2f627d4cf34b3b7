"""Detect personal data (PII) by bootstrapping from well-formed examples (Agichtein and Gravano, 2000).

Addresses and numbers with a fixed format are the *seeds*. The words around them form context *patterns*, such as
"call me at _". A pattern is trusted if most of the distinct values it matches are believed to be personal, and a
value's belief score comes from the trusted patterns it matches. Iterating discovers identifiers in formats that the
seed regexes do not cover. Everything runs on built-in Spark operators.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    explode,
    forall,
    get,
    inline,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from logloom.llm.frames import (
    DOC_KEY,
    LookupTable,
    doc_key,
    checkpoint_df,
    join_doc_results,
)

DISCOVERED_KIND = "id"

# A context word or a line boundary. Boundaries count as words so that a label such as "Tel:" forms a pattern.
_CONTEXT_WORD = r"[\p{L}\p{N}]++|\n"
_TWO_WORDS = rf"\A(?:[^\p{{L}}\p{{N}}\n]*+(?:{_CONTEXT_WORD})){{0,2}}"


class PiiKind(NamedTuple):
    """A type of personal data, defined by the leftmost matches of ``pattern`` that pass ``is_valid``."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for pattern bootstrapping.

    A pattern's confidence is the total belief of its distinct values divided by (their count + ``doubt``), and it is
    trusted at ``min_confidence`` or above. Seeds have belief 1; other values have ``decay`` times the confidence of
    their best trusted pattern. Scoring repeats until no new pattern is trusted, or at most ``iterations`` times if set.
    """

    iterations: int | None = None
    min_confidence: float = 0.8
    doubt: float = 2.0
    decay: float = 0.95


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        term = digit.cast("int") * (position % 2 + 1)
        return when(term > 9, term - 9).otherwise(term)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return when(length(_extract_digits(value)).between(14, 19), passes_luhn).otherwise(
        False
    )


# Possessive quantifiers and lookbehinds keep matching linear-time and avoid stack overflows on any input.
SEED_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda value: forall(
            split(value, r"\."), lambda octet: octet.cast("double") <= 255
        ),
    ),
    PiiKind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
    ),
)
_SEED_PREFILTER_PATTERN = "[0-9@]"

# Candidate identifiers: a token containing a digit or an at sign, plus any trailing digit groups; a handle with a
# leading at sign, inner dots or underscores, or an inner capital; or a name made of several capitalised words.
_IDENTIFIER_PATTERN = (
    r"[+(]?(?=[\p{L}_./+-]*+[0-9@])[\p{L}0-9]++(?:[_@./+-][\p{L}0-9]++)*+"
    r"(?:\)?\x20[0-9]++(?:[./-][0-9]++)*+(?!\p{L}))*+"
)
_HANDLE_PATTERN = (
    r"@[\p{L}0-9_]++|\p{L}++(?:[_.]\p{L}++)++|\p{Lu}?\p{Ll}++\p{Lu}\p{L}*+"
)
_NAME_PATTERN = r"\p{Lu}\p{Ll}++(?:\x20\p{Lu}\p{Ll}++(?![\p{L}0-9_@]))++"
CANDIDATE_KIND = PiiKind(
    DISCOVERED_KIND,
    rf"(?<![\p{{L}}0-9_@./+-])(?:{_IDENTIFIER_PATTERN}|{_HANDLE_PATTERN}|{_NAME_PATTERN})",
    lambda _: lit(True),
)


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add or replace a ``spans`` column that locates the personal data in each row's full ``text``.

    A span has a ``kind``, a ``start`` and an exclusive ``end``, in code points. `SEED_KINDS` spans are always reported
    and may overlap each other; `DISCOVERED_KIND` spans never overlap another span. Spans are sorted by start, then by
    kind in declaration order. Null or empty text has no spans. Duplicate rows and values add no evidence. Duplicate
    rows and rows with a null or non-unique id are each returned with their own spans. Empty input gives empty output.
    """
    mentions = checkpoint_df(extract_mentions(docs))
    is_seed = col("kind") != DISCOVERED_KIND
    candidates = mentions.filter(~is_seed).withColumn("pattern", explode("patterns"))
    discovered = learn_trusted_patterns(mentions, config).onto(candidates, DOC_KEY)

    span = struct("start", "kind_no", "kind", "end").alias("span")
    spans = (
        mentions.filter(is_seed)
        .select(DOC_KEY, span)
        .unionByName(discovered.select(DOC_KEY, span))
    )
    spans_by_doc = spans.groupBy(DOC_KEY).agg(
        sort_array(collect_set("span")).alias("spans")
    )
    output_spans = transform(
        "spans",
        lambda s: struct(
            *(s[field].alias(field) for field in ("kind", "start", "end"))
        ),
    )
    return join_doc_results(
        docs,
        LookupTable(spans_by_doc, DOC_KEY, size("spans")),
        spans=coalesce(output_spans, array()),
    )


def extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract the seeds of each distinct document, plus the candidates that do not overlap a seed.

    The output columns are ``doc_key``, ``kind``, ``kind_no``, ``start``, ``end``, ``value`` and ``patterns``.
    """
    seeds = concat(
        *(_extract_matches(kind, kind_no) for kind_no, kind in enumerate(SEED_KINDS))
    )
    seed_matches = when(col("text").rlike(_SEED_PREFILTER_PATTERN), seeds).otherwise(
        array()
    )
    all_matches = concat(
        seed_matches, _extract_matches(CANDIDATE_KIND, len(SEED_KINDS))
    )
    matches = (
        docs.select(doc_key(), "text")
        .select(DOC_KEY, inline(all_matches))
        .distinct()
        .repartition(DOC_KEY)
    )

    running_window = (
        Window.partitionBy(DOC_KEY, "kind_no")
        .orderBy("match_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = matches.withColumn(
        "end", F.sum(col("gap") + length("value")).over(running_window)
    ).filter("is_valid")
    with_offsets = with_offsets.withColumn("start", col("end") - length("value"))

    is_seed = col("kind") != DISCOVERED_KIND
    prev_seed_end = F.max(when(is_seed, col("end"))).over(
        Window.partitionBy(DOC_KEY).orderBy("start")
    )
    next_seed_start = F.min(when(is_seed, col("start"))).over(
        Window.partitionBy(DOC_KEY).orderBy(desc("start"))
    )
    overlaps_seed = coalesce(
        (prev_seed_end > col("start")) | (next_seed_start < col("end")), lit(False)
    )
    mentions = with_offsets.withColumn("overlaps", overlaps_seed).filter(
        is_seed | ~col("overlaps")
    )
    patterns = _context_patterns(col("before"), col("after")).alias("patterns")
    return mentions.select(
        DOC_KEY, "kind", "kind_no", "start", "end", "value", patterns
    )


def learn_trusted_patterns(
    mentions: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> LookupTable:
    """Learn each trusted ``pattern`` and its ``confidence`` from the pattern-value graph of `extract_mentions` output."""
    occurrences = mentions.select(
        explode("patterns").alias("pattern"), xxhash64("value").alias("value"), "kind"
    )
    edges = checkpoint_df(
        occurrences.groupBy("pattern", "value").agg(
            bool_or(col("kind") != DISCOVERED_KIND).alias("is_seed")
        )
    )

    def select_trusted(edges_with_belief: DataFrame) -> LookupTable:
        belief = when(col("is_seed"), 1.0).otherwise(col("belief"))
        confidence = F.round(F.sum(belief) / (F.count("*") + config.doubt), 9).alias(
            "confidence"
        )
        pattern_scores = edges_with_belief.groupBy("pattern").agg(confidence)
        return LookupTable(
            pattern_scores.filter(col("confidence") >= config.min_confidence), "pattern"
        )

    trusted = select_trusted(edges.withColumn("belief", lit(0.0)))
    for _ in islice(count(), 1, config.iterations):
        matches_by_value = trusted.onto(edges.filter(~col("is_seed")), "value").groupBy(
            "value"
        )
        beliefs = LookupTable(
            matches_by_value.agg((config.decay * F.max("confidence")).alias("belief")),
            "value",
        )
        # Beliefs never decrease, so trusted patterns stay trusted and an unchanged count means an unchanged set.
        previous_size = trusted.size
        trusted = select_trusted(beliefs.onto(edges, "pattern", "left"))
        if trusted.size == previous_size:
            break
    return trusted


def _extract_matches(kind: PiiKind, kind_no: int) -> Column:
    """Return an array of the matches in ``text``, each with its preceding ``gap`` length and its context words."""

    def build_matches(gaps: Column) -> Column:
        def build_match(value: Column, match_no: Column) -> Column:
            reversed_prefix = concat(
                reverse(gaps[match_no]), when(match_no == 0, "\n").otherwise("")
            )
            return struct(
                lit(kind.name).alias("kind"),
                lit(kind_no).alias("kind_no"),
                match_no.alias("match_no"),
                value.alias("value"),
                kind.is_valid(value).alias("is_valid"),
                length(gaps[match_no]).alias("gap"),
                transform(_first_words(reversed_prefix), reverse).alias("before"),
                _first_words(gaps[match_no + 1]).alias("after"),
            )

        return transform(regexp_extract_all("text", lit(kind.pattern), 0), build_match)

    return transform(array(split("text", kind.pattern)), build_matches)[0]


def _first_words(text: Column) -> Column:
    """Return up to two leading context words of ``text``, regardless of the distance between them."""
    return regexp_extract_all(
        regexp_extract(text, _TWO_WORDS, 0), lit(_CONTEXT_WORD), 0
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """Build trigram patterns with the placeholder ``_`` after, between or before two context words on the same line.

    ``before`` and ``after`` list the nearest word first. Single-word patterns are excluded because any common word
    appears next to many seeds by chance.
    """
    newline, space = lit("\n"), lit(" ")
    near_left, near_right, far_right = (
        nullif(get(*args), newline) for args in ((before, 0), (after, 0), (after, 1))
    )
    tokens = (
        replace(get(before, 1), newline, lit("^")),
        near_left,
        lit("_"),
        near_right,
        far_right,
    )
    trigrams = (
        concat(first, space, second, space, third)
        for first, second, third in zip(tokens, tokens[1:], tokens[2:])
    )
    return array_compact(array(*map(lower, trigrams)))
