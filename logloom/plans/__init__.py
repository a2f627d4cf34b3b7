"""Built-in queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that persist data take a ``folder``, which defaults to a new directory under ``spark.checkpoint.dir``.
Rerunning with the same folder resumes from the stored state. Queries that recompute a whole table, such as
compaction, write a new version that subsequent reads use. Each module has a companion ``*_sql.py`` that defines
the expected results in DuckDB SQL for the tests.
"""

# Default reference time for queries that compute ages. It is fixed so that reports are reproducible.
REPORT_TIME = "2025-03-17 00:00:00"
