"""Consumer group lag: current lag, lag over time, and episodes of sustained growth.

The log and the commits are first aggregated to one row per partition (and period). All later steps scale with the
size of the report rather than with traffic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    when,
    zeroifnull,
)

from logloom.functions.times import floor_time, add_seconds
from logloom.model import (
    GROUP_PARTITION_COLUMNS,
    GROUP_TOPIC_COLUMNS,
    PARTITION_COLUMNS,
)
from logloom.operators.keyed import union_all
from logloom.operators.offsets import (
    get_declared_partitions,
    get_declared_offset_ranges,
    get_group_partitions,
    get_valid_committed_offset,
    get_subscriptions,
)
from logloom.session import get_parallelism

BEHIND = "behind"
CAUGHT_UP = "caught up"
NO_COMMIT = "no committed offset"

HOUR = 3600


def compute_partition_lag(
    records: DataFrame, positions: DataFrame, configs: DataFrame
) -> DataFrame:
    """Compute each group's lag and status on every declared partition of its topics, with per-topic totals."""
    group_partitions = get_group_partitions(
        positions, get_declared_offset_ranges(records, configs)
    )
    partition_lag = _with_lag(
        group_partitions.select(
            *GROUP_PARTITION_COLUMNS,
            "committed_offset",
            col("next_offset").alias("log_end"),
        )
    )
    topic_window = Window.partitionBy(*GROUP_TOPIC_COLUMNS)
    return partition_lag.withColumns(
        {
            "total_lag": F.sum("lag").over(topic_window),
            "partitions_without_commit": count_if(col("status") == NO_COMMIT).over(
                topic_window
            ),
        }
    )


def compute_topic_lag(
    records: DataFrame, positions: DataFrame, configs: DataFrame
) -> DataFrame:
    """Compute each group's total lag per topic, with partition counts by status."""
    return (
        compute_partition_lag(records, positions, configs)
        .groupBy(*GROUP_TOPIC_COLUMNS)
        .agg(
            F.sum("lag").alias("total_lag"),
            count_if(col("status") == BEHIND).alias("partitions_behind"),
            count_if(col("status") == CAUGHT_UP).alias("partitions_caught_up"),
            count_if(col("status") == NO_COMMIT).alias("partitions_without_commit"),
        )
    )


def find_unknown_topics(positions: DataFrame, configs: DataFrame) -> DataFrame:
    """Return the (group, topic) pairs in ``positions`` whose topic does not exist in ``configs``."""
    return get_subscriptions(positions).join(configs, "topic", "left_anti")


def compute_lag_over_time(
    records: DataFrame, commits: DataFrame, configs: DataFrame, interval_s: int = HOUR
) -> DataFrame:
    """Compute the lag on every declared partition ``as_of`` the end of each period in which a record was written."""
    offsets = _forward_fill_offsets(
        _get_end_offsets_per_period(records, interval_s),
        commits,
        get_declared_partitions(configs),
        interval_s,
    )
    return _with_lag(offsets)


def find_lag_growth_episodes(
    records: DataFrame, commits: DataFrame, min_checks: int = 3, interval_s: int = HOUR
) -> DataFrame:
    """Find episodes in which a group's lag on a topic grew for at least ``min_checks`` consecutive checks.

    A temporary spike clears on its own, whereas sustained growth means the group cannot keep up with its producers.
    """
    end_offsets = _get_end_offsets_per_period(records, interval_s)
    offsets = _forward_fill_offsets(
        end_offsets,
        commits,
        end_offsets.select(*PARTITION_COLUMNS).distinct(),
        interval_s,
    )
    topic_lag = (
        _with_lag(offsets)
        .groupBy(*GROUP_TOPIC_COLUMNS, "as_of")
        .agg(F.sum(greatest("lag", lit(0))).alias("lag"))
    )
    topic_window = Window.partitionBy(*GROUP_TOPIC_COLUMNS).orderBy("as_of")
    lag_increased = coalesce(col("lag") > col("lag_before"), lit(False))
    return (
        topic_lag.withColumn("lag_before", F.lag("lag").over(topic_window))
        .withColumn("episode", count_if(~lag_increased).over(topic_window))
        .filter(lag_increased)
        .groupBy(*GROUP_TOPIC_COLUMNS, "episode")
        .agg(
            F.min("as_of").alias("first_check"),
            F.max("as_of").alias("last_check"),
            count("*").alias("check_count"),
            F.min("lag_before").alias("lag_before"),
            F.max("lag").alias("peak_lag"),
        )
        .filter(col("check_count") >= min_checks)
        .drop("episode")
    )


def _with_lag(offsets: DataFrame) -> DataFrame:
    """Add ``lag`` and ``status``. Lag equals the log end offset if there is no commit, and is never negative."""
    has_no_commit = col("committed_offset").isNull()
    unread_count = greatest(col("log_end") - col("committed_offset"), lit(0))
    lag = when(has_no_commit, col("log_end")).otherwise(unread_count)
    status = when(has_no_commit, NO_COMMIT).when(lag == 0, CAUGHT_UP).otherwise(BEHIND)
    return offsets.withColumns({"lag": lag, "status": status})


def _get_period_end(timestamp_col: str, interval_s: int) -> Column:
    return add_seconds(floor_time(timestamp_col, interval_s), interval_s).alias("as_of")


def _get_end_offsets_per_period(records: DataFrame, interval_s: int) -> DataFrame:
    per_period = records.groupBy(
        *PARTITION_COLUMNS, _get_period_end("record_ts", interval_s)
    )
    return per_period.agg((F.max("record_offset") + 1).alias("log_end")).checkpoint()


def _forward_fill_offsets(
    end_offsets: DataFrame, commits: DataFrame, partitions: DataFrame, interval_s: int
) -> DataFrame:
    """Forward-fill the log end offset and committed offset to every check time, per group and partition."""
    latest_commits = commits.groupBy(
        *GROUP_PARTITION_COLUMNS, _get_period_end("committed_at", interval_s)
    ).agg(
        F.max("commit_id").alias("commit_id"),
        max_by("committed_offset", "commit_id").alias("committed_offset"),
    )
    group_partitions = get_subscriptions(commits).join(partitions, "topic")
    # The array has one entry per period (about 9,000 for a year of hourly checks), regardless of log volume.
    check_times = end_offsets.agg(collect_set("as_of")).scalar()
    repartitioned = group_partitions.repartition(
        get_parallelism(group_partitions.sparkSession), *GROUP_PARTITION_COLUMNS
    )
    checks = repartitioned.withColumns(
        {"as_of": explode(check_times), "is_check": lit(True)}
    )
    running_window = Window.partitionBy(*GROUP_PARTITION_COLUMNS).orderBy("as_of")
    return (
        union_all(
            [
                checks,
                group_partitions.join(end_offsets, PARTITION_COLUMNS),
                latest_commits,
            ]
        )
        .withColumns(
            {
                "log_end": zeroifnull(F.max("log_end").over(running_window)),
                "committed_offset": max_by("committed_offset", "commit_id").over(
                    running_window
                ),
            }
        )
        .filter("is_check")
        .select(
            *GROUP_PARTITION_COLUMNS,
            "as_of",
            "log_end",
            get_valid_committed_offset().alias("committed_offset"),
        )
    )
