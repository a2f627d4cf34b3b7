"""JDBC source tables. The database's JDBC driver jar must be on Spark's classpath."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


@dataclass(frozen=True)
class Database:
    """A JDBC URL, connection ``properties`` such as user and password, and a limit on concurrent connections."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16

    def rows_above(
        self, spark: SparkSession, table: str, high_water_mark: int
    ) -> DataFrame:
        """Read rows with ``id`` above ``high_water_mark`` in parallel, pushing range filters down to the database."""
        if not re.fullmatch(r"\w+(\.\w+)?", table):
            raise ValueError(f"not a table name: {table!r}")
        bounds_query = f"SELECT MIN(id) AS lowest, MAX(id) AS highest FROM {table} WHERE id > {int(high_water_mark)}"
        min_id, max_id = self.load(spark, query=bounds_query).first()
        if min_id is None:
            return self.load(spark, dbtable=table).limit(0)
        partition_options = {
            "partitionColumn": "id",
            "lowerBound": min_id,
            "upperBound": max_id,
        }
        df = self.load(
            spark,
            dbtable=table,
            numPartitions=self.max_connections,
            **partition_options,
        )
        return df.filter(col("id").between(min_id, max_id))

    def load(self, spark: SparkSession, **options: str | int) -> DataFrame:
        """Read with the given Spark JDBC options. Timestamps without a time zone are read as ``timestamp_ntz``."""
        return spark.read.load(
            format="jdbc",
            url=self.url,
            preferTimestampNTZ=True,
            **self.properties,
            **options,
        )
