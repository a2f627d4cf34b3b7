"""Small test corpora and related helpers. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from logloom.llm.queries import SCHEMAS
from tests.support import add_input_file, create_arrow_table, create_df, collect_tuples

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def random_words(seed: int, count: int, letters: str = "bdgklmnprst") -> list[str]:
    """Generate ``count`` synthetic words. Different seeds are very unlikely to share a run of several words."""
    rng = random.Random(seed)
    syllable_counts = (rng.randint(1, 4) for _ in range(count))
    return [
        "".join(rng.choice(letters) + rng.choice("aeiou") for _ in range(size))
        for size in syllable_counts
    ]


def sentence(seed: int, count: int = 40) -> str:
    """Return the output of `random_words` as one space-separated line."""
    return " ".join(random_words(seed, count))


BENCHMARK_ITEM = sentence(900, 30)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f\n",
    "one",
    "12 34 !?",
    "Ünï ÇODE\u00a0no\u2003split 😀 İK\x00nul",
    "x" * 100_000,
    sentence(1, 30_000),
    "same line\n" * 40,
    "a a a a a a a a a a a a",
    "### *** $$$ %%% &&& ||| <<< >>> ### ***",
    f"{sentence(2)}\nAll rights reserved. CC BY-NC, cc by\nGNU GENERAL\npublic-license",
    f"{sentence(3)} ann@example.com 10.0.0.1 4111 1111 1111 1111 +1 (555) 010-0000 <|endoftext|>",
    f"{sentence(4)} {BENCHMARK_ITEM}",
]

# The edge-case texts, plus exact duplicate rows, an ID shared by two texts, null IDs, and nulls in the other columns.
EDGE_CASE_DOCUMENTS = [
    *(
        (doc_id, text, "en", f"site{doc_id}", len(text or ""))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *[(50, sentence(5), "en", "site0", 1)] * 3,
    (50, sentence(6), "en", "site0", 1),
    (None, sentence(7), None, None, None),
    (None, sentence(8), "en", "site1", 1),
    (None, None, None, None, None),
    *(
        (
            60 + n,
            f" Home | About\r\n{sentence(10 + n)}\n\nHome | About",
            "de",
            f"site{n}",
            1,
        )
        for n in range(10)
    ),
]

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/no-scheme",
    "://",
    "http://example.com",
    "HTTP://WWW.Example.COM/en/a?b#c",
    "http://example.com/EN/",
    "http://a.www.example.com/en/",
    "http://notexample.com/en/",
    "http://example.com:80/en/",
    "http://com/",
    "http://ÉX.net/es/\nline",
    "http://a.net?/fr/",
    "x://a.net/fr/y://b.com/",
    "http://a.org/" + "long/" * 20_000,
]

# Column names that collide with operator output or intermediate columns, or that need quoting.
CONFLICTING_COLUMNS = [
    "score",
    "KEPT",
    "spans",
    "doc_key",
    "text_hash",
    "node",
    "row",
    "line",
    "words",
    "column_0",
    "a.b",
    "c`d",
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0 and a distinct site for each text."""
    rows = [
        (doc_id, text, "en", f"site{doc_id}", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, SCHEMAS["documents"], rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant column to ``df`` for each name in `CONFLICTING_COLUMNS`."""
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def write_corpus(folder: Path, **tables: list[tuple]) -> Path:
    """Write every corpus table with `CONFLICTING_COLUMNS` appended. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = create_arrow_table(schema, tables.get(name, []))
        constant_values = create_arrow_table(
            "value string", [("mine",)] * table.num_rows
        )["value"]
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(column, constant_values)
        add_input_file(folder, name, table)
    return folder


def query_tables(folder: Path, sql: str) -> duckdb.DuckDBPyRelation:
    """Run DuckDB SQL over the corpus tables in ``folder``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = folder / f"{name}.parquet"
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(name)
    return connection.sql(sql)


def assert_columns_match_sql(result_df: DataFrame, folder: Path, sql: str) -> None:
    """Assert that ``result_df`` matches the SQL result on the columns the query selects, ignoring row order."""
    expected = query_tables(folder, sql)
    assert sorted(collect_tuples(result_df, *expected.columns), key=repr) == sorted(
        expected.fetchall(), key=repr
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect the values of ``column``, ordered by ``doc_id``."""
    return [
        value
        for _, value in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row[0]
        )
    ]
