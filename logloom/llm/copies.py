"""Boilerplate removal for a corpus that has not been deduplicated yet.

When an article is copied to many sites, all of its lines look like boilerplate, and removing them would erase every
copy. A text is classified as a *copy* if removal would leave it no unique content: either no lines at all, or only
lines that also appear on another site, possibly with minor edits. Copies keep their body so that near-duplicate
removal can retain one of them. Uses only built-in Spark operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    ceil,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from logloom.llm.boilerplate import (
    MIN_SITES,
    explode_line_hashes,
    trimmed_lines,
    find_cross_site_lines,
    remove_lines,
)
from logloom.llm.frames import (
    DOC_KEY,
    TEXT_HASH,
    LookupTable,
    packed,
    checkpoint_df,
    text_hash,
)

_SHINGLE_WORDS = 4
_SAMPLES_PER_LINE = 4
_MAX_COPIES_PER_ORIGINAL = 4


def remove_boilerplate_around_copies(
    docs: DataFrame, site: Column | str = "source", min_sites: int = MIN_SITES
) -> DataFrame:
    """Remove boilerplate but preserve the body of copies. Edge cases are otherwise handled as in `remove_boilerplate`.

    *Originals* (texts with any unique content) have every cross-site line removed, however little text remains.
    Copies lose only the boilerplate around their body: lines that also appear in originals on ``min_sites`` sites.
    If originals make up less than a fifth of the distinct texts containing a line, they are assumed to be quoting
    it and the copies keep it. A text that itself appears on at least ``min_sites`` sites is never emptied.
    """
    lines = explode_line_hashes(docs, site).withColumn(
        TEXT_HASH, col(DOC_KEY)[TEXT_HASH]
    )
    candidates = packed(
        LookupTable(find_cross_site_lines(lines, min_sites), "line").onto(
            lines, DOC_KEY
        )
    )
    flagged = LookupTable(_find_copies(docs, candidates, min_sites), TEXT_HASH).onto(
        candidates, DOC_KEY, "left"
    )

    is_copy = col("is_spread").isNotNull()
    line_stats = flagged.groupBy("line").agg(
        count_distinct(when(~is_copy, col("site"))).alias("original_sites"),
        count_distinct(when(~is_copy, col(TEXT_HASH))).alias("originals"),
        count_distinct(when(is_copy, col(TEXT_HASH))).alias("copies"),
    )
    is_quoted = col("copies") > _MAX_COPIES_PER_ORIGINAL * col("originals")
    boilerplate = line_stats.filter(
        (col("original_sites") >= min_sites) & (col("copies") > 0) & ~is_quoted
    )
    copy_boilerplate = LookupTable(boilerplate.select("line"), "line").onto(
        flagged.filter(is_copy), DOC_KEY
    )
    copy_removals = copy_boilerplate.groupBy(DOC_KEY, "is_spread", "n_lines").agg(
        collect_set("line_no").alias("lost")
    )
    safe_removals = copy_removals.filter(
        ~col("is_spread") | (size("lost") < col("n_lines"))
    )
    original_removals = flagged.filter(~is_copy).select(DOC_KEY, "line_no")
    return remove_lines(
        docs, original_removals.union(safe_removals.select(DOC_KEY, explode("lost")))
    )


def _find_copies(docs: DataFrame, candidates: DataFrame, min_sites: int) -> DataFrame:
    """Return each copy's ``text_hash``, non-blank ``n_lines``, and ``is_spread`` (on at least ``min_sites`` sites).

    A few shingles are sampled deterministically from across each line. A text is a copy if at least half of the
    shingles sampled from its remaining lines, weighted by line length, were also sampled on another site.
    """
    is_spread = (count_distinct("site") >= min_sites).alias("is_spread")
    site_range = F.min("site").alias("min_site"), F.max("site").alias("max_site")
    affected = candidates.groupBy(TEXT_HASH).agg(
        collect_set("line_no").alias("shared"), is_spread, *site_range
    )
    texts = LookupTable(affected, TEXT_HASH, size("shared")).onto(
        docs.select(text_hash(), "doc_id", "text"), "doc_id"
    )

    def group_samples(samples: Column) -> Column:
        remaining_line_nos = array_except(sequence(lit(0), size(samples) - 1), "shared")
        remaining = array_compact(
            transform(remaining_line_nos, lambda line_no: samples[line_no])
        )
        return struct(
            flatten(array_compact(samples["drawn"])).alias("all_drawn"),
            remaining.alias("remaining"),
        )

    sample_cols = inline(
        transform(array(transform(trimmed_lines(), _sample_shingles)), group_samples)
    )
    sampled = checkpoint_df(texts.select(*affected.columns, sample_cols))
    by_shingle = sampled.withColumn("shingle", explode("all_drawn")).groupBy("shingle")
    cross_site_shingles = by_shingle.agg(
        (F.min("min_site") < F.max("max_site")).cast("int").alias("is_known")
    ).filter("is_known = 1")

    n_lines = (size("shared") + size("remaining")).alias("n_lines")
    remaining = sampled.select(
        TEXT_HASH, "is_spread", n_lines, inline_outer("remaining")
    )
    shingles = remaining.select("*", explode_outer("drawn").alias("shingle")).drop(
        "drawn"
    )
    joined = LookupTable(cross_site_shingles, "shingle").onto(
        shingles, TEXT_HASH, "left"
    )
    overlap_score = F.sum(col("weight") * coalesce("is_known", lit(-1))).alias(
        "balance"
    )
    scored = joined.groupBy(TEXT_HASH, "is_spread", "n_lines").agg(overlap_score)
    return scored.filter(zeroifnull("balance") >= 0).drop("balance")


def _sample_shingles(content: Column) -> Column:
    """Return a line's bottom-k shingle hashes and their ``weight`` (words per sample), or null for a blank line."""

    def sample_from_words(words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - _SHINGLE_WORDS, lit(0)))
        hashes = transform(
            starts,
            lambda start: xxhash64(
                *(get(words, start + i) for i in range(_SHINGLE_WORDS))
            ),
        )
        weight = ceil(size(words) / least(size(starts), lit(_SAMPLES_PER_LINE)))
        return struct(
            F.slice(sort_array(hashes), 1, _SAMPLES_PER_LINE).alias("drawn"),
            weight.alias("weight"),
        )

    return when(
        content != "", transform(array(split(content, " ")), sample_from_words)[0]
    )
