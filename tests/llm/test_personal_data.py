"""Tests for PII seed detection (against reference regexes) and pattern bootstrapping. All personal data is synthetic."""

import hashlib
import random
import re
from collections import Counter
from itertools import count

import pytest

from logloom.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    learn_trusted_patterns,
)
from logloom.llm.queries import personal_data_spans
from tests.llm.corpora import collect_by_doc_id, documents, random_words, query_tables
from tests.support import create_df, collect_tuples


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_seed_spans(text):
    formats = PII_FORMATS.items() if re.search("[0-9@]", text) else []
    spans = [
        (kind, *match.span())
        for kind, (regex, is_valid) in formats
        for match in re.finditer(regex, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def discover_ids(spark, texts, config):
    spans_per_doc = collect_by_doc_id(
        find_personal_data(documents(spark, texts), config), "spans"
    )
    return [
        text[start:end]
        for text, spans in zip(texts, spans_per_doc)
        for kind, start, end in spans
        if kind == "id"
    ]


def test_query_seed_counts_and_digests_match_reference(spark, corpus):
    expected = Counter()
    for doc_id, text in query_tables(
        corpus, "SELECT doc_id, coalesce(text, '') FROM documents"
    ).fetchall():
        seeds = reference_seed_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in seeds)
        counts = [sum(span[0] == kind for span in seeds) for kind in PII_FORMATS]
        expected[
            doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized
        ] += 1
    rows = personal_data_spans(spark, corpus).collect()
    seeds_per_doc = [
        ",".join(span for span in row.spans.split(",") if not span.startswith("id:"))
        for row in rows
    ]
    assert (
        Counter((*row[:6], doc_seeds) for row, doc_seeds in zip(rows, seeds_per_doc))
        == expected
    )


def test_seed_spans_match_reference_on_fuzzed_and_long_texts(spark):
    rng = random.Random(1)
    fragments = [
        *" .-+@_(\n😀é",
        "a@b.c",
        "1.2",
        "255",
        "256",
        "007",
        "4111 1111",
        "11111111",
        "+49 30",
        "x",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1 " * 50_000,
        "a@b" + ".c" * 50_000,
        "1.2.3.4, " * 5_000,
        "1.2.3." + "9" * 400,
    ]
    actual = collect_by_doc_id(
        find_personal_data(documents(spark, texts), BootstrapConfig(iterations=1)),
        "spans",
    )
    expected = [reference_seed_spans(text) for text in texts]
    assert {span[0] for spans in expected for span in spans} == set(PII_FORMATS)
    assert [
        [tuple(span) for span in spans if span.kind != "id"] for spans in actual
    ] == expected


def test_bootstrapping_discovers_new_formats_and_patterns_across_iterations(
    spark, without_broadcasts
):
    local_numbers = [f"555-01{number:02}" for number in range(40)]
    texts = [
        *(f"Call me at +1 555 010 {number:04}" for number in range(800)),
        *(f"call me at: {number}" for number in local_numbers),
        *(f"Her direct line {number}" for number in local_numbers),
        "Her direct line (030) 5550 199",
        *(f"see part number AX-{number:04}" for number in range(40)),
        *["see part number ann@example.com"] * 900,
        "call me at noon",
    ]
    assert discover_ids(spark, texts, BootstrapConfig(iterations=1)) == local_numbers
    assert discover_ids(spark, texts, BootstrapConfig()) == [
        *local_numbers,
        *local_numbers,
        "(030) 5550 199",
    ]


def test_detects_short_distant_and_non_numeric_ids_but_ignores_stopword_context(spark):
    identifiers = ["55012", "555-0124", "@night_owl", "ann.lee", "nightOwl", "Ann Lee"]
    texts = [
        *(f"reach me at user{i}@example.com" for i in range(60)),
        *(
            f"reach me at {'.' * 200 * (i % 2)} {identifier}"
            for i, identifier in enumerate(identifiers)
        ),
        *(
            f"{word} der user{i}@example.com"
            for i, word in enumerate(dict.fromkeys(random_words(1, 60)))
        ),
        "in der 4711",
        *(f"Tel: +1 555 010 {number:04}" for number in range(30)),
        "far away\ntel. 0815",
    ]
    assert discover_ids(spark, texts, BootstrapConfig()) == [*identifiers, "0815"]


def reference_bootstrap(edges, config):
    """Return the trusted patterns for a set of (pattern, value, is_seed) edges and the number of scoring iterations."""
    trusted, value_scores, pattern_counts = (
        None,
        {},
        Counter(pattern for pattern, _, _ in edges),
    )
    for iteration in count(1):
        support = Counter()
        for pattern, value, is_seed in edges:
            support[pattern] += 1 if is_seed else value_scores.get(value, 0)
        pattern_scores = {
            pattern: support[pattern] / (num_values + config.doubt)
            for pattern, num_values in pattern_counts.items()
        }
        previous, trusted = trusted, {
            key: score
            for key, score in pattern_scores.items()
            if score >= config.min_confidence
        }
        if previous is not None and previous.keys() == trusted.keys():
            return trusted, iteration
        for pattern, value, _ in (edge for edge in edges if edge[0] in trusted):
            value_scores[value] = max(
                value_scores.get(value, 0), config.decay * trusted[pattern]
            )


def test_pattern_scores_match_reference_at_convergence(spark):
    rng = random.Random(2)
    config = BootstrapConfig(min_confidence=0.15, decay=0.99)
    # Chain the patterns: each matches one level of values and the next level, which is a quarter of the size.
    levels = [[f"v{level}-{i}" for i in range(4 ** (5 - level))] for level in range(6)]
    matches = [
        (f"link {level}", value)
        for level in range(5)
        for value in levels[level] + levels[level + 1]
    ]
    matches += [
        (f"other {rng.randrange(30)}", rng.choice([*levels[4], *"abcdefgh"]))
        for _ in range(150)
    ]
    edges = {(pattern, value, value.startswith("v0")) for pattern, value in matches}
    rows = [
        ([pattern], value, "ip" if is_seed else "id")
        for pattern, value, is_seed in edges
    ]
    expected, num_iterations = reference_bootstrap(edges, config)
    actual = learn_trusted_patterns(
        create_df(spark, "patterns array<string>, value string, kind string", rows * 2),
        config,
    )
    assert (
        dict(collect_tuples(actual.rows)) == pytest.approx(expected)
        and num_iterations > 4
    )
