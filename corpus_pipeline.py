"""Corpus pipeline from raw documents to token IDs: quality filtering, deduplication, decontamination and BPE.

Every stage takes a session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. All but the last return `DOCUMENT_COLUMNS`; extra input columns are dropped, regardless of
their names. Texts are never truncated, nulls in columns other than the text are passed through, and empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from logloom.llm.bpe import encode_texts
from logloom.llm.copies import remove_boilerplate_around_copies
from logloom.llm.decontamination import flag_contaminated
from logloom.llm.near_duplicates import drop_near_duplicates
from logloom.llm.quality import fit_quality_model, score_quality
from logloom.llm.queries import load_tokenizer, read_table
from logloom.session import new_work_folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or the tree model, including null and empty texts.

    Duplicate rows get the same result, and a score equal to the threshold passes.
    """
    quality_model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, quality_model).filter("kept").select(DOCUMENT_COLUMNS)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and recompute ``n_chars`` for the modified texts.

    A text that would have no content of its own left is treated as a duplicate and keeps its body, so that the next
    stage can choose which copy to retain. Lines whose source count equals the threshold are removed, as are documents
    that lose all their words. Null and empty texts are kept unchanged. Duplicate rows get the same result.
    """
    is_changed = size("removed_lines") > 0
    cleaned_df = remove_boilerplate_around_copies(docs).filter(
        ~is_changed | col("text").rlike(r"\S")
    )
    n_chars = when(is_changed, length("text")).otherwise(col("n_chars"))
    return cleaned_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest ID in each cluster of exact and near duplicates.

    Identical rows are deduplicated too. All null, empty and blank texts count as duplicates of each other.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match.

    Duplicate rows get the same result, and coverage equal to the threshold counts as contamination.
    """
    flagged_df = flag_contaminated(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged_df.filter(~col("contaminated")).select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, its token count, and whether the tokens decode to the original text.

    Null text is treated as empty, and duplicate rows are each encoded. Tied merges are applied leftmost first.
    """
    encoded_df = encode_texts(docs, load_tokenizer(), decode_again=True)
    is_lossless = (col("decoded_text") == coalesce("text", lit(""))).alias(
        "is_lossless"
    )
    n_tokens = size("token_ids").cast("bigint").alias("n_tokens")
    return encoded_df.select(
        "doc_id", "lang", "source", "token_ids", n_tokens, is_lossless
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the ``documents`` table, materializing each stage's output in a new shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    work_dir = new_work_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
