"""Tests comparing license phrase matching with SQL, and the containment join with a brute-force reference."""

import math
import random
from itertools import cycle, product

import pytest

from logloom.llm.licenses import TEMPLATES, LicenseNotice, scan_licenses
from logloom.llm.queries import document_licenses
from logloom.llm.queries_sql import LICENSE_PHRASES
from tests.llm.corpora import (
    assert_columns_match_sql,
    collect_by_doc_id,
    documents,
    sentence,
)


def test_phrase_labels_match_sql_reference_and_are_subset_of_labels(spark, corpus):
    scanned_df = document_licenses(spark, corpus)
    assert_columns_match_sql(scanned_df, corpus, LICENSE_PHRASES)
    for row in scanned_df.collect():
        assert (
            set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
            and 0 <= row.score <= 1
        )


@pytest.mark.parametrize("threshold", [0.7, 1.0])
def test_candidate_filters_have_no_false_negatives(
    spark, without_broadcasts, threshold
):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(40)]
    sizes = [1, 3, 5, 10, 10, 14]
    templates = [
        LicenseNotice(f"t{i}", " ".join(rng.sample(vocabulary, size)))
        for i, size in enumerate(sizes)
    ]
    texts = [
        rng.choices(vocabulary, range(1, 41), k=rng.randint(0, 90)) for _ in range(150)
    ]

    def find_notices(words):
        for (start, word), (label, text) in product(enumerate(words), templates):
            end = start + math.ceil(1.5 * len(text.split()))
            containment = len(set(text.split()) & set(words[start:end])) / len(
                text.split()
            )
            if containment >= threshold and word in text.split():
                yield start, end, label, containment

    for words, (_, text) in zip(texts[:60], cycle(templates)):
        for word in text.split():
            words.insert(20 + rng.randrange(len(text.split())), word)
    scanned_df = scan_licenses(
        documents(spark, map(" ".join, texts)), [], templates, threshold
    )
    expected = [sorted(find_notices(words)) for words in texts]
    assert len({label for notices in expected for _, _, label, _ in notices}) == len(
        templates
    )
    assert [
        list(map(tuple, notices))
        for notices in collect_by_doc_id(scanned_df, "notices")
    ] == expected


def test_ignores_scattered_words_and_prefers_more_specific_license(spark):
    attribution = "Licensed under a Creative Commons Attribution"
    texts = [
        "The MIT student was released under bail after the court took a driving license away",
        f"{attribution}-NonCommercial-NoDerivatives License",
        f"{attribution}-ShareAlike License. {sentence(1)} {attribution} License",
        "under the GNU Lesser General Public License",
        f"{sentence(2)} {sentence(3, 400)}",
    ]
    scanned_df = scan_licenses(
        documents(spark, texts),
        templates=[*TEMPLATES, LicenseNotice("long", sentence(3, 400))],
    )
    expected = [
        [],
        ["cc-by-nc", "cc-by-nd"],
        ["cc-by", "cc-by-sa"],
        ["gpl", "lgpl"],
        ["long"],
    ]
    assert collect_by_doc_id(scanned_df, "labels") == expected


def test_detects_wrapped_reordered_or_slightly_edited_notices(spark):
    texts = [
        f"{sentence(1, 27)}\n# Permission is hereby granted, free of charge,\n"
        "# to any one obtaining a copy of this software",
        "Version 2.0 of the APACHE license applies. All rights reserved.",
        "Released under the Apache License",
        f"released under {sentence(2)} the MIT license",
    ]
    assert collect_by_doc_id(scan_licenses(documents(spark, texts)), "labels") == [
        ["mit"],
        ["apache", "reserved"],
        [],
        [],
    ]


def test_phrase_matching_works_without_templates(spark):
    assert collect_by_doc_id(
        scan_licenses(documents(spark, ["CC BY"]), templates=[]), "labels"
    ) == [["cc-by"]]
