"""Tests for the helpers shared by all corpus operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, least, lit, struct, unhex, when

from logloom.llm import arrays, varints
from logloom.llm.frames import (
    DOC_KEY,
    LookupTable,
    doc_key,
    apply_text_udf,
    sanitize_text,
    with_struct_fields,
    join_doc_results,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    WORD_PATTERN,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
)
from tests.support import collect_tuples


@settings(deadline=None, database=None)
@given(
    st.lists(st.text(" \t\n\v\f\r\u00a0\x1cab😀", max_size=8), min_size=2, max_size=6)
)
def test_splits_words_on_ascii_whitespace(texts):
    words = arrays.split_words(pa.array(texts)[1:])
    actual = arrays.to_list_array(words.vocabulary.take(words.ids), words.bounds)
    assert actual.to_pylist() == [*map(WORD_PATTERN.findall, texts[1:])]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.integers(0, 2**64 - 1) | st.sampled_from([127, 128, 2**63]), max_size=4
        ),
        max_size=4,
    )
)
def test_varints_round_trip(int_lists):
    values = np.array(
        [value for int_list in int_lists for value in int_list], np.uint64
    )
    bounds = arrays.bounds_from_sizes(
        np.array([len(int_list) for int_list in int_lists], int)
    )
    actual_values, actual_bounds = varints.unpack(varints.pack(values, bounds))
    assert (actual_values.tolist(), actual_bounds.tolist()) == (
        values.tolist(),
        bounds.tolist(),
    )


def test_chunking_preserves_whole_texts_and_row_order(spark):
    texts = [
        "x" * size
        for size in (0, arrays.CHUNK_BYTES, 3, 5 * arrays.CHUNK_BYTES, 1, 1, 2000)
    ]
    size_struct = apply_text_udf(
        lambda chunk: {"size": [len(text) for text in chunk.to_pylist()]},
        "size int",
        sanitize_text(),
    )
    assert collect_by_doc_id(
        with_struct_fields(documents(spark, texts), size_struct), "size"
    ) == [len(text) for text in texts]


def test_udf_receives_invalid_utf8_as_replacement_characters(spark):
    # Deliberately corrupted for the test.
    docs_df = spark.range(1).select(unhex(lit("61FF")).cast("string").alias("text"))
    result_struct = apply_text_udf(
        lambda chunk: {"seen": chunk.to_pylist()}, "seen string", sanitize_text()
    )
    assert collect_tuples(with_struct_fields(docs_df, result_struct), "seen") == [
        ("a\ufffd",)
    ]


def test_results_overwrite_same_name_columns_and_preserve_others(spark):
    docs_df = with_conflicting_columns(documents(spark, ["a", "b"]))
    score_lookup = LookupTable(
        docs_df.filter("doc_id = 1").select(doc_key(), lit(7).alias("score")), DOC_KEY
    )
    joined_df = join_doc_results(docs_df, score_lookup, kept=col("score"))
    mapped_df = with_struct_fields(
        docs_df, struct(when(col("doc_id") == 1, 7).alias("kept"))
    )
    for result_df in (joined_df, mapped_df):
        assert result_df.columns == [
            *(name for name in docs_df.columns if name != "KEPT"),
            "kept",
        ]
        assert [row[5:] for row in collect_tuples(result_df)] == [
            (*["mine"] * (len(CONFLICTING_COLUMNS) - 1), value) for value in (None, 7)
        ]


def test_lookup_table_above_threshold_is_not_broadcast(spark, without_broadcasts):
    facts_df = spark.range(3000).select("id", least("id", lit(5)).alias("key"))
    joined_df = LookupTable(spark.range(6).toDF("key"), "key").onto(facts_df, "id")
    assert joined_df.count() == 3000
    assert (
        "SortMergeJoin [key"
        in joined_df._jdf.queryExecution().executedPlan().toString()
    )
