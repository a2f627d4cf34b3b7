"""Tests for removing boilerplate lines that appear on multiple sites."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, xxhash64

from logloom.llm.boilerplate import remove_boilerplate, find_cross_site_lines
from logloom.llm.copies import remove_boilerplate_around_copies
from logloom.llm.queries import texts_without_boilerplate
from logloom.llm.queries_sql import TEXTS_WITHOUT_BOILERPLATE
from tests.llm.corpora import (
    assert_columns_match_sql,
    collect_by_doc_id,
    documents,
    query_tables,
    sentence,
)
from tests.support import create_df, collect_tuples


def test_query_matches_sql_reference(spark, corpus):
    assert_columns_match_sql(
        texts_without_boilerplate(spark, corpus), corpus, TEXTS_WITHOUT_BOILERPLATE
    )


def test_threshold_counts_distinct_sites_not_occurrences(spark, without_broadcasts):
    rows = [
        *[(0, "motto\nmenu\nown\n\nmenu", "a")] * 5,
        (1, "\tmenu \r\nmotto\npair\n", "a"),
        (2, "menu\npair", "b"),
        (3, "menu", None),
        (4, None, "c"),
    ]
    cleaned_df = remove_boilerplate(
        create_df(spark, "doc_id bigint, text string, host string", rows),
        "host",
        min_sites=3,
    )
    assert collect_tuples(cleaned_df, "doc_id", "text", "n_lines", "removed_lines") == [
        *[(0, "motto\nown\n", 5, [1, 4])] * 5,
        (1, "motto\npair\n", 4, [0]),
        (2, "pair", 2, [0]),
        (3, "", 1, [0]),
        (4, None, 0, []),
    ]


def test_query_matches_python_reference(spark, corpus):
    rows = query_tables(corpus, "SELECT doc_id, text, source FROM documents").fetchall()
    sites_by_line = defaultdict(set)
    for _, text, source in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(" \t\v\f\r")].add(source)
    sites_by_line.pop("", None)

    def clean_text(text):
        return text and "\n".join(
            line
            for line in text.split("\n")
            if len(sites_by_line[line.strip(" \t\v\f\r")]) < 3
        )

    actual = collect_tuples(texts_without_boilerplate(spark, corpus), "doc_id", "text")
    assert Counter(actual) == Counter(
        (doc_id, clean_text(text)) for doc_id, text, _ in rows
    )


@pytest.mark.parametrize(
    "remove", [remove_boilerplate, remove_boilerplate_around_copies]
)
def test_removes_shared_lines_regardless_of_body_length_or_prefix(spark, remove):
    headers = [
        "We use cookies.",
        *(
            "\n".join(sentence(size * 100 + n, 9) for n in range(size))
            for size in (12, 40)
        ),
    ]
    bodies = [
        *(
            f"Breaking international headlines today {sentence(n, 200)}"
            for n in range(20)
        ),
        *(sentence(n, 25) for n in range(20, 40)),
        *(sentence(n, 40 if n % 2 else 2) for n in range(40, 60)),
    ]
    texts = [f"{headers[i // 20]}\n{text}" for i, text in enumerate(bodies)]
    assert collect_by_doc_id(remove(documents(spark, texts)), "text") == bodies


def test_preserves_duplicate_documents_but_removes_lines_quoted_from_them(
    spark, without_broadcasts
):
    duplicates = [*[f"{sentence(0)}\n{sentence(1)}"] * 12, *[sentence(3)] * 12]
    bodies = [sentence(seed) for seed in range(4, 8)]
    quoting_texts = [
        f"{bodies[0]}\n{sentence(1)}",
        *(f"{text}\n{sentence(3)}" for text in bodies[1:]),
    ]
    assert (
        collect_by_doc_id(
            remove_boilerplate_around_copies(
                documents(spark, duplicates + quoting_texts)
            ),
            "text",
        )
        == duplicates + bodies
    )


def test_removes_line_on_three_sites_unless_documents_are_duplicates(spark):
    bodies = [sentence(seed) for seed in range(5)]
    unchanged = [
        *(f"{text}\nOn two sites" for text in bodies[3:]),
        *[f"{sentence(5)}\n{sentence(6)}"] * 3,
    ]
    texts = [*(f"{text}\nOn three sites" for text in bodies[:3]), *unchanged]
    assert collect_by_doc_id(
        remove_boilerplate_around_copies(documents(spark, texts)), "text"
    ) == [*bodies[:3], *unchanged]


def test_preserves_near_duplicates_whose_edited_lines_are_below_site_threshold(spark):
    lines = [sentence(seed, 60) for seed in range(6)]
    texts = [
        "\n".join(
            f"{line} edited" if i == edited_index else line
            for i, line in enumerate(lines)
        )
        for edited_index in range(3)
    ]
    assert (
        collect_by_doc_id(
            remove_boilerplate_around_copies(documents(spark, texts)), "text"
        )
        == texts
    )


def test_site_threshold_is_exact_with_low_precision_sketch(spark):
    doc_key_col = explode(sequence(lit(1), "id")).alias("doc_key")
    lines_df = spark.range(100, 600, 3).select(col("id").alias("line"), doc_key_col)
    result_df = find_cross_site_lines(
        lines_df.withColumn("site", xxhash64("line", "doc_key")),
        min_sites=301,
        sketch_bits=7,
    )
    assert collect_tuples(result_df) == [(line,) for line in range(301, 600, 3)]
