"""Tests for near-duplicate clustering against an exact all-pairs comparison."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from logloom.llm import near_duplicates, neighbourhoods
from logloom.llm.components import connected_components
from logloom.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from logloom.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    weighted_shingles,
)
from logloom.llm.queries import near_duplicate_classes, read_table
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    WORD_PATTERN,
    collect_by_doc_id,
    documents,
    random_words,
    query_tables,
    sentence,
)
from tests.support import create_df, collect_tuples


def compute_shingle_weights(text):
    words = WORD_PATTERN.findall((text or "").lower())
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def similarity(x, y):
    weight_pair_counts = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x.keys() | y.keys()
    )
    shared = [(a, b, count) for (a, b), count in weight_pair_counts.items() if a and b]
    return sum(
        count / sum(n * max(c / a, d / b) for (c, d), n in weight_pair_counts.items())
        for a, b, count in shared
    )


def find_component_roots(num_nodes, edges):
    roots = list(range(num_nodes))
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        roots = [low if root == high else root for root in roots]
    return roots


def compute_exact_clusters(texts):
    weights = [compute_shingle_weights(text) for text in texts]
    inverted_index = defaultdict(list)
    for doc_id, doc_weights in enumerate(weights):
        for shingle in doc_weights:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }
    return find_component_roots(
        len(texts),
        [(a, b) for a, b in pairs if similarity(weights[a], weights[b]) >= 0.8 - 1e-9],
    )


def generate_near_duplicates(seed, num_texts):
    """Generate texts by slightly mutating earlier ones, so that many pairs are close to the similarity threshold."""
    rng = random.Random(seed)
    variants = [random_words(seed, 70) + random_words(seed + 1, 12) * 3]
    while len(variants) < num_texts:
        words = list(rng.choice(variants[:12]))
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 3)] = rng.choices(
                ["x", "y"], k=rng.randint(0, 2)
            )
        variants.append(words)
    return [" ".join(words) for words in variants]


def test_query_matches_all_pairs_comparison(spark, corpus):
    rows = query_tables(
        corpus, "SELECT doc_id, text FROM documents ORDER BY doc_id NULLS LAST"
    ).fetchall()
    roots = compute_exact_clusters([text for _, text in rows])
    expected = Counter(
        (doc_id, rows[root][0], roots.count(root))
        for (doc_id, _), root in zip(rows, roots)
    )
    actual = near_duplicate_classes(spark, corpus).collect()
    assert Counter(row[:3] for row in actual) == expected
    assert all(row.kept == (row.doc_id == row.class_id) for row in actual)


def test_clusters_are_exact_when_all_texts_share_one_bucket(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(
        near_duplicates,
        "band_keys",
        lambda shingles, *_: np.zeros((len(shingles.bounds) - 1, 1), np.int64),
    )
    passage = sentence(7, 80)
    texts = [
        *generate_near_duplicates(1, 70),
        *generate_near_duplicates(3, 50),
        *(f"{passage} {sentence(n, n)}" for n in range(8, 30)),
    ]
    expected = compute_exact_clusters(texts)
    assert 10 < len(set(expected)) < len(texts) - 40
    clusters_df = group_near_duplicates(documents(spark, texts))
    assert collect_by_doc_id(clusters_df, "class_id") == expected


def generate_templated_pages(num_pages):
    """Generate pages with twelve low-cardinality slots, giving a similarity of about 0.6; some have a closer variant."""
    rng = random.Random(4)
    template = random_words(9, 200)
    pages = []
    while len(pages) < num_pages:
        values = rng.choices(range(8), k=12)
        variants = [[*values[:8], *rng.choices(range(8), k=4)]] * (rng.random() < 0.3)
        for slot_values in (values, *variants):
            words = list(template)
            words[8::16] = (f"value{value}" for value in slot_values)
            pages.append((slot_values, " ".join(words)))
    return pages[:num_pages]


def test_templated_pages_have_bounded_candidate_pairs_and_high_recall(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbourhoods, "NEIGHBOURHOOD_BYTES", 1 << 20)
    pair_counts = []
    original_verify = near_duplicates._verified

    def verify_spy(candidates_df, *args):
        pair_counts.append(candidates_df.select("node", "other").distinct().count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    slots, texts = zip(*generate_templated_pages(1_200))
    class_ids = collect_by_doc_id(
        group_near_duplicates(documents(spark, texts)), "class_id"
    )

    # Each differing slot changes five of 196 shingles, so pages are near-duplicates if at most four slots differ.
    hamming_distances = (np.array(slots)[:, None] != np.array(slots)).sum(axis=2)
    edges = np.argwhere(np.triu(hamming_distances <= 4, 1)).tolist()
    exact_roots = find_component_roots(len(texts), edges)
    assert (
        len(edges) > 200
        and np.mean([class_ids[a] == class_ids[b] for a, b in edges]) >= 0.99
    )
    assert all(
        exact_roots[doc_id] == exact_roots[class_id]
        for doc_id, class_id in enumerate(class_ids)
    )
    assert sum(pair_counts) <= 30 * len(texts)


@pytest.mark.parametrize("size", [neighbourhoods.NEIGHBOURHOOD_BYTES, 1 << 13])
def test_clusters_are_exact_regardless_of_neighbourhood_size(spark, monkeypatch, size):
    monkeypatch.setattr(
        near_duplicates,
        "band_keys",
        lambda shingles, *_: np.zeros((len(shingles.bounds) - 1, 1), np.int64),
    )
    monkeypatch.setattr(neighbourhoods, "NEIGHBOURHOOD_BYTES", size)
    texts = [
        text for seed in range(0, 80, 2) for text in generate_near_duplicates(seed, 8)
    ]
    assert collect_by_doc_id(
        group_near_duplicates(documents(spark, texts)), "class_id"
    ) == compute_exact_clusters(texts)


def test_bounded_neighbourhoods_pair_each_outsider_with_its_full_posting_list(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(neighbourhoods, "NEIGHBOURHOOD_BYTES", 1 << 16)
    postings = [(node % 2, node, node, node % 7 == 0) for node in range(150)]
    postings_df = create_df(
        spark,
        "shingle bigint, node bigint, class bigint, is_outsider boolean",
        postings,
    )
    texts_df = create_df(
        spark, "node bigint, text string", [(node, "") for node in range(150)]
    )
    blocks = neighbourhoods.assign_blocks(postings_df, texts_df)
    members = defaultdict(list)
    for distances in neighbourhoods.plan_passes(blocks):
        assignments = collect_tuples(
            neighbourhoods.assign_neighbourhoods(
                postings_df, texts_df, blocks, distances
            ),
            "node",
            "neighbourhood",
        )
        assert max(Counter(node for node, _ in assignments).values()) <= 16
        for node, neighbourhood in assignments:
            members[neighbourhood].append(node)
    covered_pairs = {
        pair for nodes in members.values() for pair in combinations(nodes, 2)
    }
    assert covered_pairs >= {
        (a, b)
        for a, b in combinations(range(150), 2)
        if a % 2 == b % 2 and 0 in (a % 7, b % 7)
    }
    assert max(map(len, members.values())) <= 8


def test_texts_without_spaces_use_character_shingles(spark):
    first, second = (
        "".join(map(chr, random.Random(seed).choices(range(0x4E00, 0x5A00), k=2_000)))
        for seed in (1, 2)
    )
    assert collect_by_doc_id(
        group_near_duplicates(documents(spark, [first, second, f"{first[:-1]}の"])),
        "class_id",
    ) == [0, 1, 0]


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(random_words(seed, 104)[:size])
        for seed, size in ((1, 104), (1, 84), (2, 104), (2, 83))
    ]
    assert collect_by_doc_id(
        group_near_duplicates(documents(spark, texts)), "class_id"
    ) == [0, 0, 2, 3]


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark, odd_corpus):
    docs_df = read_table(spark, odd_corpus, "documents")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        EDGE_CASE_DOCUMENTS[root]
        for root in set(compute_exact_clusters([row[1] for row in EDGE_CASE_DOCUMENTS]))
    ]
    assert Counter(row[:5] for row in deduplicated_df.collect()) == Counter(expected)


def test_probability_jaccard_and_signature_estimate_match_reference():
    texts = [
        *generate_near_duplicates(5, 6),
        "a b c d e " * 50,
        "a b c d e " * 3 + sentence(1, 6),
        "a b",
        "A  b",
        "",
    ]
    shingles = weighted_shingles(pa.array(texts), 5)
    signatures = compute_signatures(shingles, 4000)
    for a, b in combinations(range(len(texts)), 2):
        expected = similarity(
            compute_shingle_weights(texts[a]), compute_shingle_weights(texts[b])
        )
        assert probability_jaccard(shingles.of(a), shingles.of(b)) == pytest.approx(
            expected
        )
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            expected, abs=0.03
        )


def test_signatures_are_independent_of_batching():
    texts = pa.array(["one", sentence(1, 3000), sentence(2, 20)])
    batch_signatures = compute_signatures(weighted_shingles(texts, 5), 64)
    assert batch_signatures.tolist() == [
        compute_signatures(weighted_shingles(texts[n : n + 1], 5), 64)[0].tolist()
        for n in range(3)
    ]


def test_connected_components_span_multiple_tasks(spark):
    nodes = random.Random(1).sample(range(90), 90)
    edges = [
        *zip(nodes[:30], nodes[1:31]),
        *((nodes[40], leaf) for leaf in nodes[41:80]),
        (nodes[85], nodes[86]),
    ]
    components_df = connected_components(
        create_df(spark, "a bigint, b bigint", edges), links_per_task=20
    )
    assert collect_tuples(components_df) == [
        (node, root)
        for node, root in enumerate(find_component_roots(90, edges))
        if node != root
    ]


def test_connected_components_handle_high_id_hub_self_loops_and_duplicate_edges(
    spark, without_broadcasts
):
    edges = [
        *((leaf, 59) for leaf in range(10, 50)),
        *[(3, 2), (2, 3), (7, 7)] * 4,
        (55, 49),
    ]
    components_df = connected_components(
        create_df(spark, "a bigint, b bigint", edges).repartition(6), links_per_task=8
    )
    assert collect_tuples(components_df) == [
        (node, root)
        for node, root in enumerate(find_component_roots(60, edges))
        if node != root
    ]
