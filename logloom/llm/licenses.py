"""Licence notice detection using fixed phrases and an exact containment join of text blocks with notice templates.

A *window* is a span of text 1.5 times the length of a template. Its containment is the fraction of the template's
distinct words that it contains. The join finds every pair at or above a threshold without comparing all pairs. It
sorts words by ascending frequency and applies the prefix, length and positional filters of Xiao, Wang, Lin and Yu
(2008) to overlapping *blocks*; windows are scored only in blocks that pass. Only native Spark operators are used.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_sort,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode_outer,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from logloom.functions.planning import with_pushdown_barrier
from logloom.llm.frames import (
    DOC_KEY,
    LookupTable,
    doc_key,
    create_literal_df,
    lower_ascii,
    checkpoint_df,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MIN_CONTAINMENT = 0.9
MAX_TEMPLATE_WORDS = 200_000

_MIN_STRIDE = 16
_WINDOW_PER_WORD = 1.5
_PREFIX_SCHEMA = "rank int, place int, template int, label string, wanted array<int>, needed int, window int"


class LicenseNotice(NamedTuple):
    """The text of a notice and the label of the licence it identifies."""

    label: str
    text: str

    def words(self) -> list[str]:
        """Tokenize the notice in the same way as a document."""
        return re.findall(WORD_PATTERN, self.text.encode().lower().decode())

    def window(self) -> int:
        """Return the maximum number of document words that a match may span."""
        return math.ceil(len(self.words()) * _WINDOW_PER_WORD)


# Phrases that match wherever their words appear consecutively.
PHRASES = (
    LicenseNotice("cc-by", "cc by"),
    LicenseNotice("gpl", "general public license"),
    LicenseNotice("reserved", "all rights reserved"),
)

# Standard names of common licences and distinctive sentences from their texts.
TEMPLATES = (
    LicenseNotice("agpl", "GNU Affero General Public License"),
    LicenseNotice("apache", "Apache License, Version 2.0"),
    LicenseNotice("apache", "Licensed under the Apache License"),
    LicenseNotice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    LicenseNotice("cc-by", "Licensed under a Creative Commons Attribution License"),
    LicenseNotice("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseNotice("cc-by-nc", "Licensed under CC BY-NC"),
    LicenseNotice("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseNotice("cc-by-nd", "Licensed under CC BY-ND"),
    LicenseNotice("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseNotice("cc-by-sa", "Licensed under CC BY-SA"),
    LicenseNotice("cc0", "CC0 Public Domain Dedication"),
    LicenseNotice("gfdl", "under the terms of the GNU Free Documentation License"),
    LicenseNotice("gpl", "under the GNU General Public License"),
    LicenseNotice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    LicenseNotice("lgpl", "GNU Lesser General Public License"),
    LicenseNotice("mit", "Licensed under the MIT License"),
    LicenseNotice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    LicenseNotice("mit", "Released under the MIT License"),
    LicenseNotice("mpl", "subject to the terms of the Mozilla Public License"),
    LicenseNotice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# Maps a licence to the more general one whose name it contains, and which its notices therefore also match.
PARENT_LICENSES = {
    "agpl": "gpl",
    "cc-by-nc": "cc-by",
    "cc-by-nd": "cc-by",
    "cc-by-sa": "cc-by",
    "lgpl": "gpl",
}


def scan_licenses(
    docs: DataFrame,
    phrases: Sequence[LicenseNotice] = PHRASES,
    templates: Sequence[LicenseNotice] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Scan the full ``text`` of ``docs`` for licence notices, returning one row per input row.

    Text is ASCII-lowercased and tokenized with `WORD_PATTERN`. The output columns are ``doc_id`` and ``n_words``;
    for the ``phrases``, ``n_base`` (number of matches), ``first_word`` and ``last_word`` (zero-based start positions
    of the first and last match, or null) and ``base_labels``; for the ``templates``, ``notices`` (each matching
    window that begins with a word of its template: ``start``, ``end``, ``label``, ``containment``) and their highest
    ``score`` (0 if none); and the ``labels`` from both. Labels are sorted and distinct. Tied templates are all kept,
    but a notice is dropped if it overlaps a more specific one according to `PARENT_LICENSES`.

    Null text is treated as empty. Duplicate rows and rows with a null or non-unique id each get their own result.
    Other columns of ``docs`` are dropped, and empty input produces empty output.
    """
    if not 0 < min_containment <= 1 or not all(
        notice.words() for notice in (*phrases, *templates)
    ):
        raise ValueError(
            "the containment must be above 0 and at most 1, and every notice needs a word"
        )
    if sum(len(template.words()) for template in templates) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"templates are broadcast; scan for at most {MAX_TEMPLATE_WORDS} words of them at a time"
        )
    tokens = regexp_extract_all(
        lower_ascii(coalesce("text", lit(""))), lit(WORD_PATTERN), 0
    )
    tokenized = with_pushdown_barrier(
        docs.select(doc_key(), tokens.alias("words")), "words"
    )
    index = _TemplateIndex(tokenized, templates, min_containment)

    words = col("words")
    phrase_matches = with_pushdown_barrier(
        tokenized.withColumn("places", _places(words, phrases)), "places"
    )
    scanned = checkpoint_df(
        phrase_matches.select(
            DOC_KEY,
            size(words).cast("bigint").alias("n_words"),
            size("places").cast("bigint").alias("n_base"),
            array_min("places.start").cast("bigint").alias("first_word"),
            array_max("places.start").cast("bigint").alias("last_word"),
            array_sort(array_distinct("places.label")).alias("base_labels"),
            index.blocks_with_prefix_word(words).alias("blocks"),
        )
    )
    template_matches = index.join(scanned.select(DOC_KEY, inline("blocks")))
    notices = array_sort(
        collect_set(struct("start", "end", "label", "containment"))
    ).alias("notices")
    doc_notices = (
        template_matches.groupBy(DOC_KEY)
        .agg(notices)
        .withColumn("notices", _keep_most_specific(col("notices")))
    )
    lookup = LookupTable(doc_notices, DOC_KEY, weight=size("notices"))
    joined = lookup.onto(scanned.drop("blocks"), DOC_KEY, "left").withColumn(
        "notices", coalesce("notices", array())
    )
    return joined.select(
        f"{DOC_KEY}.doc_id",
        *("n_words", "n_base", "first_word", "last_word", "base_labels"),
        array_sort(array_union("base_labels", "notices.label")).alias("labels"),
        coalesce(array_max("notices.containment"), lit(0.0)).alias("score"),
        "notices",
    )


def _places(words: Column, phrases: Sequence[LicenseNotice]) -> Column:
    """Return an array with the ``start`` and ``label`` of every phrase match."""

    def find_matches(phrase: LicenseNotice) -> Column:
        def match_at(_: Column, start: Column) -> Column:
            conditions = (
                get(words, start + offset) == word
                for offset, word in enumerate(phrase.words())
            )
            phrase_match = struct(
                start.alias("start"), lit(phrase.label).alias("label")
            )
            return when(reduce(and_, conditions), phrase_match)

        has_all_words = reduce(
            and_, (array_contains(words, word) for word in phrase.words())
        )
        return when(has_all_words, array_compact(transform(words, match_at))).otherwise(
            array()
        )

    return concat(
        array().cast("array<struct<start: int, label: string>>"),
        *map(find_matches, phrases),
    )


def _keep_most_specific(notices: Column) -> Column:
    parents = map_from_arrays(
        lit(list(PARENT_LICENSES)), lit(list(PARENT_LICENSES.values()))
    )

    def supersedes(child: Column, notice: Column) -> Column:
        return (
            (try_element_at(parents, child.label) == notice.label)
            & (child.start < notice.end)
            & (notice.start < child.end)
        )

    def drop_superseded(children: Column) -> Column:
        return F.filter(
            notices,
            lambda notice: ~exists(children, lambda child: supersedes(child, notice)),
        )

    return transform(
        array(F.filter(notices, lambda notice: notice.label.isin(*PARENT_LICENSES))),
        drop_superseded,
    )[0]


class _TemplateIndex:
    """Prefix index of templates as sets of word ranks, where rank 0 is the rarest template word in ``tokenized``.

    A block missing at most m of a template's words must contain one of its m + 1 rarest, so only these (the *prefix*)
    are indexed. Blocks overlap by half and the stride covers the longest window, so every window fits within a block.
    """

    def __init__(
        self,
        tokenized: DataFrame,
        templates: Sequence[LicenseNotice],
        min_containment: float,
    ) -> None:
        spark = tokenized.sparkSession
        words_by_rarity = _sort_by_rarity(
            tokenized, {word for template in templates for word in template.words()}
        )
        word_ranks = {word: rank for rank, word in enumerate(words_by_rarity)}
        prefixes = (
            _prefix_entries(template, word_ranks, min_containment)
            for template in templates
        )
        entries = [
            {"template": template_id, **entry}
            for template_id, prefix in enumerate(prefixes)
            for entry in prefix
        ]
        self._stride = max([_MIN_STRIDE, *map(LicenseNotice.window, templates)])
        self._prefix_words = sorted(
            {words_by_rarity[entry["rank"]] for entry in entries}
        )
        self._ranks = create_literal_df(
            spark,
            [{"word": w, "rank": r} for w, r in word_ranks.items()],
            "word string, rank int",
        )
        self._prefixes = create_literal_df(spark, entries, _PREFIX_SCHEMA)

    def blocks_with_prefix_word(self, words: Column) -> Column:
        """Apply the prefix filter, returning an array with the ``block_start`` and ``words`` of each candidate block."""

        def block_at(start: Column) -> Column:
            block_words = F.slice(words, start + 1, 2 * self._stride)
            return when(
                has_prefix_word(block_words),
                struct(start.alias("block_start"), block_words.alias("words")),
            )

        def has_prefix_word(tokens: Column) -> Column:
            return exists(tokens, lambda word: word.isin(self._prefix_words))

        last_start = greatest(size(words) - self._stride - 1, lit(0))
        blocks = array_compact(
            transform(sequence(lit(0), last_start, lit(self._stride)), block_at)
        )
        return when(has_prefix_word(words), blocks)

    def join(self, blocks: DataFrame) -> DataFrame:
        """Return the ``start``, ``end``, ``label`` and ``containment`` of each window that matches a template."""
        ranked = blocks.select("*", posexplode("words").alias("at", "word")).join(
            broadcast(self._ranks), "word"
        )
        hits = collect_set(
            struct((col("block_start") + col("at")).alias("at"), "rank")
        ).alias("hits")
        rank_sets = ranked.groupBy(DOC_KEY, "block_start").agg(
            sort_array(collect_set("rank")).alias("held"), hits
        )
        probes = rank_sets.select("*", posexplode("held").alias("held_place", "rank"))
        block_size = size("held")
        template_size = size("wanted")
        min_overlap = col("needed")
        length_filter = block_size >= min_overlap
        positional_filter = (
            least(block_size - col("held_place"), template_size - col("place"))
            >= min_overlap
        )
        candidates = probes.join(broadcast(self._prefixes), "rank").filter(
            length_filter & positional_filter
        )
        overlap = array_intersect("held", "wanted")
        return _find_matching_windows(
            candidates.filter(
                (size(overlap) >= min_overlap) & (array_min(overlap) == col("rank"))
            )
        )


def _find_matching_windows(pairs: DataFrame) -> DataFrame:
    """Find matching windows by counting their distinct template words in one sweep per (block, template) pair.

    An occurrence of a word counts towards the windows that contain it and start after its previous occurrence.
    """
    pair_keys = [DOC_KEY, "block_start", "template"]
    position = col("at")
    template_hits = F.filter("hits", lambda hit: array_contains("wanted", hit["rank"]))
    hits = pairs.select(
        *pair_keys,
        "label",
        "needed",
        "window",
        size("wanted").alias("size"),
        inline(template_hits),
    )
    hits = hits.withColumn(
        "before", lag("at").over(Window.partitionBy(*pair_keys, "rank").orderBy("at"))
    )
    deltas = (
        (greatest("before", position - col("window")) + 1, 1),
        (position, 0),
        (position + 1, -1),
    )
    events = array(
        *(
            struct(start.alias("start"), lit(delta).alias("change"))
            for start, delta in deltas
        )
    )
    overlap = F.sum("change").over(Window.partitionBy(*pair_keys).orderBy("start"))
    matches = (
        hits.select("*", inline(events))
        .withColumn("shared", overlap)
        .filter("change = 0 AND shared >= needed")
    )
    # A window truncated at the end of one block is complete in the next, so take the maximum.
    windows = matches.groupBy(
        DOC_KEY,
        "template",
        "label",
        "start",
        (col("start") + col("window")).alias("end"),
    )
    return windows.agg(F.max(col("shared") / col("size")).alias("containment"))


def _sort_by_rarity(tokenized: DataFrame, vocabulary: set[str]) -> list[str]:
    """Sort the template words by ascending corpus frequency. Other words cannot overlap, so they are not counted."""
    vocabulary_df = create_literal_df(
        tokenized.sparkSession, [{"word": word} for word in vocabulary], "word string"
    )
    occurrences = tokenized.select(explode_outer("words").alias("word")).join(
        broadcast(vocabulary_df), "word", "left_semi"
    )
    counts = dict(occurrences.groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _prefix_entries(
    template: LicenseNotice, word_ranks: Mapping[str, int], min_containment: float
) -> list[dict]:
    ranks = sorted({word_ranks[word] for word in template.words()})
    min_overlap = math.ceil(round(min_containment * len(ranks), 9))
    fields = {
        "label": template.label,
        "wanted": ranks,
        "needed": min_overlap,
        "window": template.window(),
    }
    return [
        {"rank": rank, "place": position, **fields}
        for position, rank in enumerate(ranks[: len(ranks) - min_overlap + 1])
    ]
