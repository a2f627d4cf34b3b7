"""Profile the schemas, candidate keys and foreign keys of source tables to help choose record keys."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from logloom.functions.planning import create_local_df
from logloom.operators.dependencies import (
    TableColumn,
    find_minimal_keys,
    check_referential_integrity,
    violating_rows,
)
from logloom.operators.keyed import union_all

_COLUMN_SCHEMA = """
    table_name string, column_position int, column_name string, data_type string, nullable boolean, keys array<string>
"""


class SourceCatalog:
    """One or more named tables. Declared keys are ignored: keys and references are inferred from all rows."""

    def __init__(self, tables: Mapping[str, DataFrame]) -> None:
        if not tables:
            raise ValueError("there are no tables to look at")
        self.tables = dict(tables)
        self._spark = next(iter(tables.values())).sparkSession

    @classmethod
    def of_database(
        cls, spark: SparkSession, database: str, pattern: str | None = None
    ) -> Self:
        """Load a database's tables from any Spark catalog, such as JDBC, optionally filtered by ``pattern``."""
        permanent_tables = (
            table
            for table in spark.catalog.listTables(database, pattern)
            if not table.isTemporary
        )
        return cls(
            {
                table.name: spark.table(f"{database}.`{table.name}`")
                for table in permanent_tables
            }
        )

    @cached_property
    def keys(self) -> dict[str, list[tuple[str, ...]]]:
        """The candidate keys of each table, as returned by `find_minimal_keys`."""
        return {name: find_minimal_keys(df) for name, df in self.tables.items()}

    def columns(self) -> DataFrame:
        """Return each column's data type, declared nullability and the keys it belongs to."""
        column_rows = [
            (
                table,
                position,
                field.name,
                field.dataType.simpleString(),
                field.nullable,
                self._keys_of(table, field.name),
            )
            for table, df in self.tables.items()
            for position, field in enumerate(df.schema, 1)
        ]
        return create_local_df(self._spark, column_rows, _COLUMN_SCHEMA)

    def references(self) -> DataFrame:
        """Run `check_referential_integrity` against all single-column keys."""
        single_column_keys = [
            TableColumn(table, *key)
            for table, keys in self.keys.items()
            for key in keys
            if len(key) == 1
        ]
        return check_referential_integrity(self.tables, single_column_keys)

    def violations(self, column: TableColumn, key: TableColumn) -> DataFrame:
        """Return the rows that violate a foreign key from ``column`` to ``key``."""
        return violating_rows(
            self.tables[column.table], column.name, self.tables[key.table], key.name
        )

    def findings(self) -> DataFrame:
        """Return the union of `keys` and `references`, distinguished by the ``kind`` column."""
        key_rows = [
            ("key", table, ",".join(key), "", True)
            for table, keys in self.keys.items()
            for key in keys
        ]
        schema = "kind string, table_name string, column_names string, referenced string, holds boolean"
        references_df = self.references().withColumnRenamed(
            "column_name", "column_names"
        )
        return union_all(
            [
                create_local_df(self._spark, key_rows, schema),
                references_df.withColumn("kind", lit("reference")),
            ]
        )

    def _keys_of(self, table: str, column: str) -> list[str]:
        return [",".join(key) for key in self.keys[table] if column in key]
