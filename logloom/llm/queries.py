"""Queries that run each corpus operator with default settings, given a session and a directory of Parquet tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    lit,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from logloom.llm.boilerplate import remove_boilerplate
from logloom.llm.bpe import Tokenizer, encode_texts
from logloom.llm.decontamination import flag_contaminated
from logloom.llm.digests import EMPTY_SHA256, ordered_sha256_by_key
from logloom.llm.edits import FAULTS
from logloom.llm.language import fit_language_model, identify_languages
from logloom.llm.licenses import scan_licenses
from logloom.llm.likelihood import score_texts
from logloom.llm.near_duplicates import group_near_duplicates
from logloom.llm.personal_data import DISCOVERED_KIND, SEED_KINDS, find_personal_data
from logloom.llm.quality import fit_quality_model, score_quality
from logloom.llm.repair import repair_conversations
from logloom.llm.toxicity import fit_toxicity_model, score_toxicity
from logloom.llm.trie import Trie, build_trie
from logloom.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    fit_url_model,
    classify_urls,
)
from logloom.operators.keyed import union_all
from logloom.session import configure

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

TOKENIZER_FILE = "byte_bpe_50k.json"

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

_ID_BLOCK_BITS = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS`, including any extra columns in its files."""
    return configure(spark).read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def load_tokenizer(folder: str | None = None) -> Tokenizer:
    """Load the byte-level BPE tokenizer from ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Tokenizer.from_file(
        Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by three or more sources, returning each text with its original and removed line counts."""
    cleaned = remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "text",
        "n_lines",
        size("removed_lines").cast("bigint").alias("n_removed"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near duplicates into classes identified by their smallest id, marking that document ``kept``."""
    grouped = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return grouped.select(
        "doc_id", "class_id", "class_size", col("is_first").alias("kept")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, reporting the best-covered item with its coverage and tile count."""
    flagged = flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
        "coverage",
        size("tiles").alias("n_tiles"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main statistics and whether it passes the fixed rules and a model fit to the labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select(
        "doc_id", *stat_columns, "base_failed", "kept", "quality_score"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability. A tenth of the documents are ``held_out`` from training.

    ``base_score`` comes from the unigram model and ``score`` from the backoff automaton.
    """
    scored = score_texts(
        read_table(spark, data_dir, "documents"), learn_from=~_in_fold(0, of=10)
    )
    held_out = (~col("learned_from")).alias("held_out")
    base_score = col("unigram_score").alias("base_score")
    return scored.select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        "train_tokens",
        base_score,
        "score",
        "perplexity",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and of the decoded text."""
    encoded = encode_texts(
        read_table(spark, data_dir, "documents"),
        load_tokenizer(tokenizer_dir),
        decode_again=True,
    )
    return encoded.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to fetch each page using `URL_RULES`, falling back to models fit to the rule-labelled URLs."""
    pages = read_table(spark, data_dir, "pages")
    classified = classify_urls(
        pages, URL_RULES, fit_url_model(apply_rules(pages, URL_RULES))
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences each document mentions, using fixed phrases (``base_labels``) as well as templates."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents")).drop("notices")
    return scanned.withColumns(
        {name: array_join(name, ",") for name in ("base_labels", "labels")}
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the seed spans."""
    with_spans = find_personal_data(read_table(spark, data_dir, "documents"))

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = sha2(
        format_spans(F.filter("spans", lambda span: span.kind != DISCOVERED_KIND)), 256
    ).alias("base_sha256")
    counts = (count_spans(kind.name) for kind in SEED_KINDS)
    return with_spans.select(
        "doc_id", *counts, digest, format_spans(col("spans")).alias("spans")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. The labels of a fifth of the documents are ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    scored = score_toxicity(
        docs,
        fit_toxicity_model(
            docs, read_table(spark, data_dir, "labels").filter(~held_out)
        ),
    )
    predicted = col("is_toxic").cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), col("toxicity").alias("score"), predicted
    )


def repair_report(repaired: DataFrame, conversations: DataFrame) -> DataFrame:
    """Return the repair counts, audit trail and digest of the result for each ``conv_id`` in ``conversations``.

    ``repaired`` is the output of `repair_conversations`. The digest is computed over the ``role:text`` lines. A
    conversation with no turns gets zero counts, an empty audit trail and the digest of the empty string.
    """
    count_columns = ["gaps", *FAULTS, "illegal", "cost"]
    lines = array_join(
        transform("turns", lambda turn: concat_ws(":", turn.role, turn.text)), "\n"
    )
    unsplit = repaired.filter("is_whole").withColumn("sha256", sha2(lines, 256))
    split_parts = repaired.filter(~col("is_whole"))
    nonempty_parts = split_parts.filter(size("turns") > 0).withColumn("lines", lines)
    digests = ordered_sha256_by_key(nonempty_parts, "conv_id", "part_no", "lines", "\n")
    combined = union_all(
        [
            unsplit.drop("turns"),
            split_parts.drop("turns"),
            digests,
            conversations.select("conv_id").distinct(),
        ]
    )
    return combined.groupBy("conv_id").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in count_columns),
        array_join(
            sort_array(collect_list(struct("part_no", "audit")))["audit"], ""
        ).alias("audit"),
        coalesce(F.max("sha256"), lit(EMPTY_SHA256)).alias("repaired_sha256"),
    )


def trie_report(trie: Trie) -> DataFrame:
    """Return each node, keyed by smallest ``conv_id`` and depth, with counts and a digest of the sorted ids ending there."""
    ids = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    ).alias("ids")
    id_blocks = (
        trie.ends.dropna()
        .groupBy("node", shiftright("conv_id", _ID_BLOCK_BITS).alias("block"))
        .agg(ids)
    )
    with_digests = trie.nodes.join(
        ordered_sha256_by_key(id_blocks, "node", "block", "ids", ","), "node", "left"
    )
    count_columns = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    digest = coalesce("sha256", lit(EMPTY_SHA256)).alias("ends_sha256")
    return with_digests.select(
        "conv_id", "depth", "parent_conv_id", *count_columns, digest
    )


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair all conversations and return the `repair_report`."""
    turns = read_table(spark, data_dir, "conversations")
    return repair_report(repair_conversations(turns), turns)


def shared_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prefix trie of all conversations and return the `trie_report`."""
    return trie_report(build_trie(read_table(spark, data_dir, "conversations")))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether a row is in ``fold``, assigned by the CRC-32 of its decimal ``doc_id``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
