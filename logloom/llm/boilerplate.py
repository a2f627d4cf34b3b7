"""Remove boilerplate lines that appear on many sites, such as menus, cookie notices and footers.

Raw line frequency is a poor signal, since one site may repeat its own tagline a million times. The only criterion
is the number of distinct sites that contain the line. Uses only built-in Spark operators.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from logloom.llm.frames import (
    DOC_KEY,
    LookupTable,
    doc_key,
    checkpoint_df,
    join_doc_results,
)

MIN_SITES = 3
SKETCH_BITS = 10

_WHITE_SPACE = " \t\v\f\r"
_MARGIN_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Return every row of ``docs``, removing from ``text`` the lines found on at least ``min_sites`` sites.

    Adds or overwrites ``n_lines`` (the count before removal) and ``removed_lines`` (zero-based line numbers).
    Lines are split on ``\\n``, trimmed of ASCII whitespace and compared by 64-bit hash. Blank lines are kept.
    Null text stays null and, like empty text, has no lines. A text containing only boilerplate becomes empty, as
    does one duplicated on that many sites; use `copies.remove_boilerplate_around_copies` to preserve duplicates.
    Null sites count as one site. Duplicate rows do not increase the site count and are all returned, as are rows
    with a null or duplicate id. Texts are never truncated, and empty input produces empty output.
    """
    lines = explode_line_hashes(docs, site)
    return remove_lines(
        docs,
        LookupTable(find_cross_site_lines(lines, min_sites, sketch_bits), "line").onto(
            lines, DOC_KEY
        ),
    )


def find_cross_site_lines(
    lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return each ``line`` on at least ``min_sites`` distinct sites, given rows of (``doc_key``, ``site``, ``line``).

    Each task builds a HyperLogLog sketch of each line's sites, using at most 2 ** ``sketch_bits`` registers, and the
    aggregation merges the sketches, so even a line on every page shuffles one small row per task. Exact distinct
    counts are computed only for lines whose estimate is within six standard errors of the threshold.
    """
    margin = math.ceil(
        min_sites * _MARGIN_STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    )
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    candidates = checkpoint_df(
        lines.groupBy("line")
        .agg(estimate.alias("sites"))
        .filter(col("sites") >= min_sites - margin)
    )
    is_certain = col("sites") > min_sites + margin

    borderline = LookupTable(candidates.filter(~is_certain).select("line"), "line")
    exact_counts = (
        borderline.onto(lines, DOC_KEY)
        .groupBy("line")
        .agg(count_distinct("site").alias("sites"))
    )
    return (
        candidates.filter(is_certain)
        .unionByName(exact_counts.filter(col("sites") >= min_sites))
        .select("line")
    )


def explode_line_hashes(docs: DataFrame, site: Column | str) -> DataFrame:
    """Return one row per non-blank line, with its ``doc_key``, ``site``, ``line_no`` and hash (``line``)."""
    hashes = transform(
        trimmed_lines(), lambda content: when(content != "", xxhash64(content))
    ).alias("lines")
    hashed = checkpoint_df(docs.select(doc_key(), xxhash64(site).alias("site"), hashes))
    return hashed.select(
        DOC_KEY, "site", posexplode("lines").alias("line_no", "line")
    ).dropna(subset=["line"])


def trimmed_lines() -> Column:
    """Split ``text`` into lines and trim the surrounding whitespace from each."""
    return transform(
        _split_lines(col("text")), lambda line: btrim(line, lit(_WHITE_SPACE))
    )


def remove_lines(docs: DataFrame, lines_to_remove: DataFrame) -> DataFrame:
    """Remove the given (``doc_key``, ``line_no``) pairs from ``docs``. See `remove_boilerplate` for the output."""
    removals = lines_to_remove.groupBy(DOC_KEY).agg(
        collect_set("line_no").alias("removed")
    )
    original_text = col("text")
    removed = col("removed")
    return join_doc_results(
        docs,
        LookupTable(removals, DOC_KEY, weight=size(removed)),
        text=when(removed.isNull(), original_text).otherwise(
            _remove_lines_from_text(original_text, removed)
        ),
        n_lines=size(_split_lines(original_text)).cast("bigint"),
        removed_lines=coalesce(sort_array(removed), array()),
    )


def _split_lines(text: Column) -> Column:
    return when(text != "", split(text, "\n")).otherwise(array())


def _remove_lines_from_text(text: Column, line_numbers: Column) -> Column:
    """Concatenate the slices between removed lines, so the cost stays linear however many lines are removed."""

    def get_remaining_lines(lines: Column) -> Column:
        removed = sort_array(line_numbers)
        starts = array_prepend(removed, -1)
        ends = array_append(removed, size(lines))
        return flatten(
            zip_with(
                starts,
                ends,
                lambda start, end: F.slice(lines, start + 2, end - start - 1),
            )
        )

    return array_join(
        transform(array(_split_lines(text)), get_remaining_lines)[0], "\n"
    )
