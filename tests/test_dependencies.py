"""Tests for candidate key and foreign key discovery."""

import random
from itertools import combinations

import pytest

from logloom.jobs.source_catalog import SourceCatalog
from logloom.operators.dependencies import TableColumn, find_minimal_keys
from logloom.plans.source_tables import discover_source_keys
from logloom.sources.tables import SOURCE_TABLES, Tables
from tests.support import create_df, collect_tuples


def reference_candidate_keys(columns):
    """Find the minimal keys by brute force over all subsets of ``columns``, a mapping of column name to values."""
    keys = []
    for names in (
        names
        for size in range(len(columns))
        for names in combinations(columns, size + 1)
    ):
        rows = list(zip(*map(columns.get, names)))
        if len(set(rows)) == len(rows) and not any(
            set(key) <= set(names) for key in keys
        ):
            keys.append(names)
    return keys


def test_discover_source_keys_matches_brute_force_search(spark, folder):
    tables = {
        name: Tables(spark, str(folder)).read_as_stored(name).toArrow()
        for name in SOURCE_TABLES.values()
    }
    keys = [
        (name, key)
        for name, table in tables.items()
        for key in reference_candidate_keys(table.to_pydict())
    ]
    expected = {
        ("key", name, ",".join(key), "", True, None, None) for name, key in keys
    }
    columns = {
        (name, column): table[column]
        for name, table in tables.items()
        for column in table.column_names
    }
    for key in ((name, *key) for name, key in keys if len(key) == 1):
        valid_values = {None, *columns[key].to_pylist()}
        for foreign_key in (
            column
            for column in columns
            if column != key and columns[column].type == columns[key].type
        ):
            missing_values = [
                value
                for value in columns[foreign_key].to_pylist()
                if value not in valid_values
            ]
            expected.add(
                (
                    "reference",
                    *foreign_key,
                    ".".join(key),
                    not missing_values,
                    len(missing_values),
                    len(set(missing_values)),
                )
            )
    result_df = discover_source_keys(spark, str(folder))
    assert result_df.columns[3:] == [
        "referenced",
        "holds",
        "violating_rows",
        "missing_values",
    ]
    assert collect_tuples(result_df) == sorted(expected)


@pytest.mark.parametrize(
    ("seed", "sample_rows"), [(0, 0), (1, 12), (2, 10_000), (3, 10_000)]
)
def test_finds_composite_keys_with_nulls_regardless_of_sample_size(
    spark, seed, sample_rows
):
    rng = random.Random(seed)
    columns = {
        name: rng.choices([None, *range(rng.randint(1, 9))], k=25) for name in "abcdef"
    }
    df = create_df(
        spark, ", ".join(f"{name} int" for name in columns), zip(*columns.values())
    )
    assert (
        sorted(find_minimal_keys(df, sample_rows))
        == sorted(reference_candidate_keys(columns))
        != []
    )


def test_duplicate_rows_yield_no_key_and_null_position_is_significant(spark):
    schema = "`a.b` string, count string"
    rows = [(None, "x"), ("x", None), (None, None), ("x", "x")]
    assert find_minimal_keys(create_df(spark, schema, rows), sample_rows=0) == [
        ("a.b", "count")
    ]
    assert find_minimal_keys(create_df(spark, schema, rows * 2), sample_rows=1) == []


def test_catalog_reports_keys_columns_and_foreign_key_violations(spark, tmp_path):
    spark.sql(f"CREATE DATABASE keyed_shop LOCATION '{tmp_path}'")
    create_df(spark, "id bigint, name string", [(1, "a"), (2, "a")]).write.saveAsTable(
        "keyed_shop.buyers"
    )
    sales = [(1, 1, 1), (1, 2, 9), (2, 1, 9), (2, 2, None), (2, 3, 9), (3, 1, 9)]
    create_df(spark, "day int, no int, buyer bigint", sales).write.saveAsTable(
        "keyed_shop.sales"
    )
    catalog = SourceCatalog.of_database(spark, "keyed_shop")

    assert catalog.keys == {"buyers": [("id",)], "sales": [("day", "no")]}
    assert ("sales", 2, "no", "int", True, ["day,no"]) in collect_tuples(
        catalog.columns()
    )
    assert collect_tuples(catalog.references()) == [
        ("sales", "buyer", "buyers.id", 4, 1, False)
    ]
    violations_df = catalog.violations(
        TableColumn("sales", "buyer"), TableColumn("buyers", "id")
    )
    assert collect_tuples(violations_df) == [row for row in sales if row[2] == 9]
