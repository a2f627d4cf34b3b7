"""Profile the fields and types observed in each topic, and detect schema changes between event versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    first,
    lag,
    lit,
    map_from_arrays,
    min_by,
    struct,
    when,
)

from logloom.functions.json_values import (
    field,
    json_type,
    members,
    parse,
    readable,
    shape,
    resolve_field_name,
)
from logloom.operators.keyed import distinct_records

VERSION_COLUMNS = ["topic", "event_version"]
FIELD_COLUMNS = ["field_level", "field_name"]

_RECORD_LEVEL = "record"


def profile_fields(records: DataFrame) -> DataFrame:
    """Count records by topic, event version, field (top-level or in ``data``) and JSON type."""
    is_record_level = col("field_level") == _RECORD_LEVEL
    version_records = F.max(when(is_record_level, col("record_count"))).over(
        Window.partitionBy(*VERSION_COLUMNS)
    )
    non_null_type_count = count_if(col("json_type") != "null").over(
        Window.partitionBy(*VERSION_COLUMNS, *FIELD_COLUMNS)
    )
    profile = _count_fields(records).withColumns(
        {"version_records": version_records, "mixed_types": non_null_type_count > 1}
    )
    return profile.filter(~is_record_level)


def detect_schema_changes(records: DataFrame) -> DataFrame:
    """Return the fields added, removed or retyped in each event version. Only additions are non-breaking.

    Each version uses a field's most common type, so that a few malformed records are not reported as a change.
    """
    counts = (
        _count_fields(records).filter(col("event_version").isNotNull()).checkpoint()
    )
    old_version = lag("event_version").over(
        Window.partitionBy("topic").orderBy("event_version")
    )
    version_pairs = (
        counts.filter(col("field_level") == _RECORD_LEVEL)
        .select(
            "topic",
            col("event_version").alias("new_version"),
            old_version.alias("old_version"),
        )
        .filter(col("old_version").isNotNull())
        .withColumn("event_version", explode(array("old_version", "new_version")))
    )

    def get_most_common_type(version_col: str) -> Column:
        sort_key = struct(-col("record_count"), "json_type")
        return min_by(
            "json_type", when(col("event_version") == col(version_col), sort_key)
        )

    change_kind = (
        when(col("old_type").isNull(), "added")
        .when(col("new_type").isNull(), "removed")
        .otherwise("retyped")
    )
    return (
        counts.filter(col("json_type") != "null")
        .join(version_pairs, VERSION_COLUMNS)
        .groupBy("topic", "new_version", *FIELD_COLUMNS, "old_version")
        .agg(
            get_most_common_type("old_version").alias("old_type"),
            get_most_common_type("new_version").alias("new_type"),
        )
        .filter(~col("old_type").eqNullSafe(col("new_type")))
        .withColumns(
            {"change_kind": change_kind, "breaking": col("old_type").isNotNull()}
        )
    )


def _count_fields(records: DataFrame) -> DataFrame:
    """Count records per field and type, plus a total for each topic and version under `_RECORD_LEVEL`."""
    json_objects = parse(
        distinct_records(records.filter(col("record_value").contains("{")))
    ).filter(readable())
    # There are few distinct JSON structures, so explode one example of each and weight it by its record count.
    examples = json_objects.groupBy(
        "topic", field("event_version", "bigint").alias("event_version"), shape()
    ).agg(count("*").alias("alike"), first("record_value").alias("record_value"))
    members_by_level = map_from_arrays(
        lit([_RECORD_LEVEL, "top", "data"]),
        array(lit(None), members(), members("data")),
    )
    return (
        parse(examples)
        .select(
            *VERSION_COLUMNS,
            "alike",
            "record_value",
            explode(members_by_level).alias("field_level", "members"),
        )
        .select("*", explode_outer("members").alias("key", "content"))
        .withColumn("field_name", resolve_field_name(col("key")))
        .groupBy(
            *VERSION_COLUMNS,
            *FIELD_COLUMNS,
            json_type(col("content")).alias("json_type"),
        )
        .agg(F.sum("alike").alias("record_count"))
        .filter(col("field_name").isNotNull() | (col("field_level") == _RECORD_LEVEL))
    )
