"""Exact percentiles for arbitrarily large groups.

Spark's ``percentile`` collects all distinct values of a group in a single task. This module counts and ranks the
values in parallel, then selects only the two values on either side of each requested rank.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, struct, when

from logloom.operators.running import running_sum, with_running_aggregates
from logloom.operators.skew import broadcast_if_small


def compute_distribution_stats(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, float],
) -> DataFrame:
    """Compute ``count``, ``negative_count``, ``mean``, ``max`` and the named percentiles per group, ignoring nulls.

    Each percentile p (a fraction) is linearly interpolated at zero-based index p * (n - 1) of the n sorted values.
    """
    histogram = (
        df.filter(col(value_column).isNotNull())
        .groupBy(*keys, col(value_column).alias("value"))
        .agg(count("*").alias("weight"))
        .select(struct(*keys).alias("group"), "value", "weight")
        .checkpoint()
    )
    group_sizes = broadcast_if_small(
        histogram.groupBy("group").agg(F.sum("weight").alias("count"))
    )
    ranked = with_running_aggregates(
        histogram, ["group"], ["value"], up_to_here=running_sum("weight")
    ).join(group_sizes, "group")

    def get_value_at_rank(rank: Column) -> Column:
        return F.min(when(col("up_to_here") > rank, col("value")))

    def interpolate_percentile(fraction: float) -> Column:
        position = (col("count") - 1) * fraction
        lower = get_value_at_rank(floor(position))
        upper = get_value_at_rank(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    summary = ranked.groupBy("group", "count").agg(
        F.sum(when(col("value") < 0, col("weight")).otherwise(0)).alias(
            "negative_count"
        ),
        (F.sum(col("value").cast("double") * col("weight")) / col("count")).alias(
            "mean"
        ),
        F.max("value").alias("max"),
        *(
            interpolate_percentile(fraction).alias(name)
            for name, fraction in percentiles.items()
        ),
    )
    return summary.select("group.*", "*").drop("group")
