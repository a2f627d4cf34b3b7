"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import importlib
import json
import math
import os
import threading
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logloom.plans.catalog import QUERIES
from logloom.sources.folders import Folder
from logloom.sources.tables import SCHEMAS

START_TIME = datetime(2025, 3, 10)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after `START_TIME`."""
    return START_TIME + timedelta(seconds=seconds)


def record(
    topic, partition_no, record_offset, key=None, value=None, seconds=0, headers=()
) -> dict:
    """Build a log record. A dict value is serialized as JSON."""
    return {
        "topic": topic,
        "partition_no": partition_no,
        "record_offset": record_offset,
        "record_key": key,
        "record_value": json.dumps(value) if isinstance(value, dict) else value,
        "record_ts": at(seconds),
        "headers": headers
        and [
            {"key": header_key, "value": header_value}
            for header_key, header_value in headers
        ],
    }


def create_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from dicts or tuples, filling missing fields with null.

    ``schema`` is a DDL string or the name of an input table.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Build a DataFrame. See `create_arrow_table` for the accepted ``schema`` and ``rows``."""
    return spark.createDataFrame(
        create_arrow_table(schema, rows),
        StructType.fromDDL(SCHEMAS.get(schema, schema)),
    )


def add_input_file(
    folder: Path, table: str, rows: Iterable[Mapping | Sequence] | pa.Table
) -> None:
    """Append a Parquet file to an input table. Streaming sources read the files in the order they were added."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    file_path = table_dir / f"part-{file_index:04d}.parquet"
    pq.write_table(
        rows if isinstance(rows, pa.Table) else create_arrow_table(table, rows),
        file_path,
    )
    os.utime(file_path, (START_TIME.timestamp() + file_index,) * 2)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, selecting only ``columns`` if given."""
    return _sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


@contextmanager
def crash_after_one_write() -> Iterator[None]:
    """Inject a crash right after the batch handler's first commit and assert that the streaming query fails.

    The handler runs in its own thread, so commits on the main thread are unaffected.
    """
    original_rename = Folder.rename

    def rename_and_crash(folder: Folder, name: str, new_name: str) -> None:
        original_rename(folder, name, new_name)
        if threading.current_thread() is not threading.main_thread():
            raise RuntimeError("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(Folder, "rename", rename_and_crash)
        yield


def run_sql(folder: Path | str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run DuckDB SQL over the input tables in ``folder``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(name)
    return connection.sql(sql)


def get_reference_sql(query_name: str) -> str | None:
    """Return the reference SQL for a query's full result, or None if there is none."""
    return getattr(
        importlib.import_module(f"{QUERIES[query_name].__module__}_sql"),
        query_name.upper(),
        None,
    )


def assert_matches_sql(result_df: DataFrame, folder: Path | str, sql: str) -> None:
    """Assert that ``result_df`` has the same columns and rows as the result of ``sql``.

    Doubles are compared with a tolerance because summation order affects their last digits.
    """
    expected = run_sql(folder, sql)
    assert result_df.columns == expected.columns
    actual_rows = collect_tuples(result_df)
    expected_rows = _sort_rows(expected.fetchall())
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not all(map(_values_match, left, right))
    ]
    assert mismatches[:3] == []
    assert len(actual_rows) == len(expected_rows)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right and type(left) is type(right)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
