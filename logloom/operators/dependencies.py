"""Discover unique keys and foreign key relationships from table data.

Checking every column combination would take exponentially many aggregations. However, two rows that match on a set
of columns (an agree set) rule out all its subsets as keys, so only the minimal candidates not yet ruled out are
checked (Papenbrock and Naumann, 2017). Most agree sets come from a sample; the remaining candidates are then
validated against the full table, which may yield more.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    min_by,
    posexplode,
    struct,
    xxhash64,
)

from logloom.functions.planning import create_local_df
from logloom.operators.keyed import union_all
from logloom.operators.skew import salted_join

SAMPLE_ROWS = 10_000

_ColumnIndexSet = frozenset[int]
_PAIR_SCHEMA = (
    "own int, key int, table_name string, column_name string, referenced string"
)


class TableColumn(NamedTuple):
    """A column reference qualified by its table name."""

    table: str
    name: str

    def __str__(self) -> str:
        return f"{self.table}.{self.name}"


def find_minimal_keys(
    rows: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> list[tuple[str, ...]]:
    """Return all minimal column combinations that uniquely identify a row, treating nulls as equal.

    Each key lists its columns in schema order. A table with duplicate rows has no keys. ``sample_rows`` affects
    only performance, not the result.
    """
    columns = [_quote_column(name) for name in rows.columns]
    sample = (
        rows.select(*(xxhash64(column) for column in columns))
        .limit(sample_rows)
        .toArrow()
    )
    candidates = {frozenset([index]) for index in range(len(columns))}
    candidates = _refine_key_candidates(
        candidates,
        partial(_find_agree_sets_in_sample, np.column_stack(sample.columns)),
        len(columns),
    )
    candidates = _refine_key_candidates(
        candidates, partial(_find_agree_sets, rows, columns), len(columns)
    )
    return [
        tuple(rows.columns[index] for index in indices)
        for indices in sorted(map(sorted, candidates))
    ]


def check_referential_integrity(
    tables: Mapping[str, DataFrame], keys: Sequence[TableColumn]
) -> DataFrame:
    """Check whether each of the ``keys`` contains all non-null values of every other column of the same type.

    ``violating_rows`` and ``missing_values`` count the unmatched rows and distinct values. Columns of the same type
    are aggregated by value together, so each is shuffled once regardless of how many keys it is checked against.
    """
    columns_by_type = defaultdict(list)
    for table, df in tables.items():
        for field in df.schema:
            columns_by_type[field.dataType].append(TableColumn(table, field.name))
    spark = next(iter(tables.values())).sparkSession
    empty_df = create_local_df(
        spark, [], f"{_PAIR_SCHEMA}, violating_rows bigint, missing_values bigint"
    )
    column_groups = (
        columns
        for columns in columns_by_type.values()
        if len(columns) > 1 and set(columns) & set(keys)
    )
    results = union_all(
        [
            empty_df,
            *(
                _check_references_for_type(tables, columns, keys)
                for columns in column_groups
            ),
        ]
    )
    return results.drop("own", "key").withColumn("holds", col("violating_rows") == 0)


def violating_rows(
    rows: DataFrame, column: str, referenced_df: DataFrame, key: str
) -> DataFrame:
    """Return the ``rows`` whose ``column`` is non-null and has no match in the ``key`` column of ``referenced_df``."""
    values = rows.select(
        _quote_column(column).alias("value"), struct("*").alias("row")
    ).dropna(subset=["value"])
    missing_values = (
        values.select("value")
        .distinct()
        .subtract(referenced_df.select(_quote_column(key)))
    )
    return salted_join(values, missing_values, ["value"], ["row"]).select("row.*")


def _refine_key_candidates(
    candidates: set[_ColumnIndexSet],
    find_agree_sets: Callable[[list[_ColumnIndexSet]], Iterable[_ColumnIndexSet]],
    num_columns: int,
) -> set[_ColumnIndexSet]:
    """Replace non-unique candidates with their minimal supersets until no more can be ruled out.

    For each non-unique candidate, ``find_agree_sets`` returns all columns on which some of its duplicates match.
    """
    checked = set()
    while unchecked := sorted(candidates - checked, key=sorted):
        checked |= candidates
        for agree_set in set(find_agree_sets(unchecked)):
            non_unique = {indices for indices in candidates if indices <= agree_set}
            candidates = candidates - non_unique
            supersets = {
                indices | {index}
                for indices in non_unique
                for index in range(num_columns)
                if index not in agree_set
            }
            candidates |= {
                indices
                for indices in supersets
                if not any(other <= indices for other in candidates)
            }
    return candidates


def _find_agree_sets_in_sample(
    hashes: np.ndarray, candidates: list[_ColumnIndexSet]
) -> Iterator[_ColumnIndexSet]:
    for indices in map(sorted, candidates):
        sorted_hashes = hashes[np.lexsort(hashes[:, indices].T)]
        matches = sorted_hashes[1:] == sorted_hashes[:-1]
        if len(duplicate_matches := matches[matches[:, indices].all(axis=1)]):
            yield frozenset(
                np.flatnonzero(
                    duplicate_matches[duplicate_matches.sum(axis=1).argmax()]
                ).tolist()
            )


def _find_agree_sets(
    rows: DataFrame, columns: Sequence[Column], candidates: list[_ColumnIndexSet]
) -> Iterator[_ColumnIndexSet]:
    """Yield an agree set for each candidate that is not unique in the full table.

    The first pass shuffles a 128-bit hash per row and candidate. If it finds duplicates, a second pass inspects one
    duplicate group per candidate.
    """

    def build_fingerprint(indices: _ColumnIndexSet) -> Column:
        # Hash each column separately first so that the position of a null affects the fingerprint.
        key_columns = [columns[index] for index in sorted(indices)]
        return struct(
            *(
                xxhash64(*(xxhash64(lit(seed), column) for column in key_columns))
                for seed in range(2)
            )
        )

    hashes = (
        xxhash64(column).alias(f"hash_{index}") for index, column in enumerate(columns)
    )
    fingerprints = rows.select(
        posexplode(array(*map(build_fingerprint, candidates))).alias(
            "candidate", "print"
        ),
        *hashes,
    )
    duplicates = (
        fingerprints.groupBy("candidate", "print").count().filter(col("count") > 1)
    )
    examples = (
        duplicates.groupBy("candidate")
        .agg(min_by("print", "count").alias("print"))
        .toArrow()
    )
    if examples.num_rows:
        duplicate_groups = fingerprints.join(
            broadcast(rows.sparkSession.createDataFrame(examples)),
            ["candidate", "print"],
        )
        match_exprs = (
            F.min(f"hash_{index}") == F.max(f"hash_{index}")
            for index in range(len(columns))
        )
        for _, *matches in (
            duplicate_groups.groupBy("candidate").agg(*match_exprs).collect()
        ):
            yield frozenset(np.flatnonzero(matches).tolist())


def _check_references_for_type(
    tables: Mapping[str, DataFrame],
    columns: Sequence[TableColumn],
    keys: Sequence[TableColumn],
) -> DataFrame:
    """Check referential integrity among ``columns`` of the same type, identifying each by its list index."""
    key_indices = [index for index, column in enumerate(columns) if column in keys]
    values = union_all(
        tables[table].select(
            lit(index).alias("own"), _quote_column(name).alias("value")
        )
        for index, (table, name) in enumerate(columns)
    )
    value_counts = (
        values.filter(col("value").isNotNull()).groupBy("value", "own").count()
    )
    columns_by_value = value_counts.groupBy("value").agg(
        collect_list(struct("own", "count")).alias("holders")
    )
    unmatched = columns_by_value.withColumn(
        "key", explode(array_except(lit(key_indices), "holders.own"))
    )
    aggregations = F.sum("count").alias("violating_rows"), count("*").alias(
        "missing_values"
    )
    violations = (
        unmatched.select("key", inline("holders"))
        .groupBy("own", "key")
        .agg(*aggregations)
    )

    pairs = [
        (index, key_index, *columns[index], str(columns[key_index]))
        for index in range(len(columns))
        for key_index in key_indices
    ]
    pairs_df = create_local_df(values.sparkSession, pairs, _PAIR_SCHEMA).filter(
        "own != key"
    )
    return pairs_df.join(violations, ["own", "key"], "left").fillna(0)


def _quote_column(name: str) -> Column:
    return col(f"`{name.replace('`', '``')}`")
