"""SparkSession configuration required by the jobs, and the shared directory for their intermediate data."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import PurePosixPath
from urllib.parse import urlparse

from pyspark import cloudpickle
from pyspark.sql import SparkSession

import logloom

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Required for correct results: stored timestamps are UTC, and the last value wins for duplicate JSON keys.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These can only be set at session startup and matter most for long-running jobs. They make Spark clean up
# unreferenced checkpoints, skip capturing the call site of each expression, and cache more generated code.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(app_name: str = "logloom") -> SparkSession:
    """Get or create a configured SparkSession. The master and resources come from ``spark-submit``."""
    return configure(
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's required configuration to an existing session. This is idempotent."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    shared_dir = _get_shared_folder(spark)
    if not _parse_path(spark.sparkContext.getCheckpointDir() or "").is_relative_to(
        _parse_path(shared_dir)
    ):
        spark.sparkContext.setCheckpointDir(shared_dir)
    # Pickle the few Python functions that run in tasks by value, so executors don't need the package installed.
    cloudpickle.register_pickle_by_value(logloom)
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark config values within a ``with`` block and restore them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks: the shuffle partition count if explicitly set, otherwise the core count."""
    configured_partitions = spark.conf.get(SHUFFLE_PARTITIONS, None)
    if configured_partitions is not None:
        return int(configured_partitions)
    num_cores = spark.sparkContext.defaultParallelism
    # A cluster may still be scaling up, so use Spark's default shuffle partition count as a lower bound.
    return (
        num_cores
        if _is_local_mode(spark)
        else max(num_cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )


def new_work_folder(spark: SparkSession, name: str) -> str:
    """Return a unique working directory path that is accessible to all executors."""
    return f"{_get_shared_folder(spark).rstrip('/')}/logloom/{name}-{uuid.uuid4().hex}"


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not _is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.mkdtemp(prefix="logloom-")


def _parse_path(folder: str) -> PurePosixPath:
    return PurePosixPath(urlparse(folder).path)


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
