"""Tests comparing the backtracking BPE encoder with the tokenizers library."""

import hashlib
import os
import random
import sys
from collections import Counter
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from logloom.llm.bpe import Tokenizer, decode_tokens, encode_texts
from logloom.llm.queries import TOKENIZER_FILE, load_tokenizer, token_digests
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    collect_by_doc_id,
    documents,
    query_tables,
    with_conflicting_columns,
)
from tests.support import create_df, collect_tuples

FRAGMENTS = [
    *"aeT1 \n\t\r\x1c\x85\u00a0\u2003.-'é語😀",
    "  ",
    "'s",
    "'ll",
    "the",
    "ing",
    "<|endoftext|>",
    "<|",
    "====",
]


@pytest.fixture(scope="module")
def ours():
    return load_tokenizer()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )


def assert_same_token_ids(tokenizer, reference, texts):
    encoded = tokenizer.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert tokenizer.decode(encoded).to_pylist() == texts


def test_query_matches_library(spark, corpus, library):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = Counter()
    for doc_id, text in query_tables(
        corpus, "SELECT doc_id, text FROM documents"
    ).fetchall():
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected[
            doc_id,
            len(ids),
            digest(",".join(map(str, ids))),
            digest(library.decode(ids, False)),
        ] += 1
    assert Counter(map(tuple, token_digests(spark, corpus).collect())) == expected


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
            "".join
        ),
        max_size=4,
    )
)
def test_encoding_matches_library_for_arbitrary_text(ours, library, texts):
    assert_same_token_ids(ours, library, texts)


def test_pretokenization_matches_library_across_unicode_range(ours, library):
    code_points = [
        code_point
        for code_point in range(0, sys.maxunicode, 101)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_same_token_ids(
        ours,
        library,
        [f"{chr(code_point)}'s {chr(code_point)}" for code_point in code_points],
    )


@pytest.mark.parametrize("seed", range(3))
def test_handles_vocabularies_with_ties_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    merges = []
    tokens = ["a", "b"]
    while len(merges) < 40:
        if "".join(pair := tuple(rng.choices(tokens[:12], k=2))) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    vocabulary = [*sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet()), *tokens[2:]]
    reference = tokenizers.Tokenizer(
        tokenizers.models.BPE({token: n for n, token in enumerate(vocabulary)}, merges)
    )
    reference.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=False
    )
    texts = [
        "".join(rng.choices("ab", [3, 1], k=rng.randint(1, 40))) for _ in range(500)
    ]
    assert_same_token_ids(Tokenizer(reference.to_str()), reference, texts)


def test_whitespace_runs_are_not_split_before_special_tokens_or_at_end_of_text():
    # Vocabulary files encode a space as Ġ and a newline as Ċ.
    merges = [
        ("Ġ", "Ġ"),
        ("Ċ", "Ċ"),
        ("Ċ", "Ġ"),
        ("Ġ", "Ċ"),
        ("Ġ", "a"),
        ("a", "a"),
        (".", "."),
    ]
    vocabulary = [
        *sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet()),
        *map("".join, merges),
    ]
    reference = tokenizers.Tokenizer(
        tokenizers.models.BPE({token: n for n, token in enumerate(vocabulary)}, merges)
    )
    reference.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=False
    )
    reference.add_special_tokens(["<a.>"])
    texts = list(map("".join, product(["a", " ", "\n", ".", "<a.>", ""], repeat=5)))
    assert_same_token_ids(Tokenizer(reference.to_str()), reference, texts)


def test_decodes_arbitrary_token_ids(spark, ours, library):
    id_lists = [[], [50256, 64], [127], [8582, 246], [64, 10**6]]
    id_lists += [random.Random(seed).sample(range(400), 9) for seed in range(40)]
    df = create_df(
        spark,
        "doc_id bigint, token_ids array<int>",
        enumerate([*id_lists, None, [None, -1, 64]]),
    )
    assert collect_by_doc_id(decode_tokens(df, ours), "decoded_text") == [
        *(library.decode(ids, False) for ids in id_lists),
        "",
        "a",
    ]


def test_encode_decode_round_trip(spark, ours):
    decoded_df = decode_tokens(
        encode_texts(documents(spark, ["It's 42 °C.\n", None]), ours), ours
    )
    assert collect_by_doc_id(decoded_df, "decoded_text") == ["It's 42 °C.\n", ""]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="supported"):
        Tokenizer.from_file(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_decodes_long_duplicate_and_null_arrays_with_conflicting_columns(spark, ours):
    ((token,),) = ours.encode(pa.array([" the"])).to_pylist()
    df = create_df(
        spark,
        "token_ids array<int>, decoded_text int",
        [([token] * 1_000_000, 1), *[([token], 2)] * 2, ()],
    )
    decoded_df = decode_tokens(with_conflicting_columns(df), ours)
    assert decoded_df.columns == ["token_ids", *CONFLICTING_COLUMNS, "decoded_text"]
    assert collect_tuples(decoded_df, "decoded_text") == [
        ("",),
        (" the",),
        (" the",),
        (" the" * 1_000_000,),
    ]
    assert decode_tokens(df.limit(0), ours).count() == 0
