"""Query plan helpers that avoid re-evaluating expensive expressions and starting Python workers for small data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def with_pushdown_barrier(df: DataFrame, column: str) -> DataFrame:
    """Block predicate pushdown on ``column`` so that later filters reuse its computed value. Rows are unchanged.

    Spark pushes a filter down by inlining the full expression of each column it references, regardless of cost.
    It does not push such filters through a generator.
    """
    return df.withColumn(column, explode(array(column)))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from tuples, using Arrow so that the data is held in the JVM."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type).coalesce(1)
