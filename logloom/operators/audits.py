"""Audit producer delivery and consumer processing using client-side logs and the record log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    bitwise_not,
    bool_or,
    bround,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    greatest,
    grouping,
    min_by,
    sort_array,
    struct,
    try_divide,
    when,
)

from logloom.functions.records import header_text
from logloom.functions.times import add_seconds, seconds_between
from logloom.model import (
    GROUP_PARTITION_COLUMNS,
    GROUP_POSITION_COLUMNS,
    GROUP_TOPIC_COLUMNS,
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
)
from logloom.operators.keyed import deduplicate_attempts, distinct_records, union_all
from logloom.operators.offsets import get_offset_ranges, get_subscriptions
from logloom.operators.running import (
    previous_row,
    row_number,
    running_min,
    running_sum,
    with_running_aggregates,
)
from logloom.operators.skew import broadcast_if_small, salted_join
from logloom.operators.validation import with_event_id

MAX_FAILURES = 3
PROBE_TIMEOUT_S = 10


def is_delivered() -> Column:
    """Return whether a send was acknowledged, as opposed to failed or still pending."""
    return col("error_name").isNull() & col("finished_at").isNotNull()


def succeeded() -> Column:
    """Return whether a consumer's attempt to process a record succeeded."""
    return col("error_message").isNull()


def get_first_successes(attempts: DataFrame, *scope_columns: str) -> DataFrame:
    """Return each record's earliest successful ``processed_at``, overall or per ``scope_columns`` such as the group."""
    return (
        attempts.filter(succeeded())
        .groupBy(*scope_columns, *POSITION_COLUMNS)
        .agg(F.min("processed_at").alias("processed_at"))
    )


def producer_runs(sends: DataFrame) -> DataFrame:
    """Summarize send outcomes, elapsed time and throughput per producer run and profile."""
    runs = sends.groupBy("run_id", "profile").agg(
        count("*").alias("sent"),
        count_if(is_delivered()).alias("delivered"),
        count("error_name").alias("failed"),
        count_if(col("error_name").isNull() & col("finished_at").isNull()).alias(
            "pending"
        ),
        seconds_between(
            F.min("sent_at"), F.max(greatest("sent_at", "finished_at"))
        ).alias("elapsed_s"),
    )
    return runs.withColumns(
        {
            "messages_per_s": try_divide("sent", "elapsed_s"),
            "ms_per_message": 1000 * col("elapsed_s") / col("sent"),
        }
    )


def round_for_display(runs: DataFrame) -> DataFrame:
    """Round the timing and throughput metrics of `producer_runs` for display."""
    decimals = {"elapsed_s": 3, "messages_per_s": 1, "ms_per_message": 2}
    return runs.withColumns(
        {name: bround(name, scale) for name, scale in decimals.items()}
    )


def reconcile_events(sends: DataFrame, records: DataFrame) -> DataFrame:
    """Reconcile sends with stored records, giving a verdict for each event ID sent or stored on the producers' topics."""
    stored = records.join(
        broadcast_if_small(sends.select("topic").distinct()), "topic", "left_semi"
    )
    events = union_all(
        [
            sends.select("topic", "event_id", is_delivered().alias("delivered")),
            with_event_id(stored).select(*POSITION_COLUMNS, "event_id").distinct(),
        ]
    )
    is_acknowledged = col("delivered_sends") > 0
    stored_count = col("stored_records")
    verdict = (
        when(
            is_acknowledged,
            when(stored_count == 0, "missing")
            .when(stored_count == 1, "matched")
            .otherwise("duplicated"),
        )
        .when(stored_count > 0, "unexpected")
        .otherwise("not written")
    )
    return (
        events.filter(col("event_id").isNotNull())
        .groupBy("topic", "event_id")
        .agg(
            count_if("delivered").alias("delivered_sends"),
            count_if(~col("delivered")).alias("other_sends"),
            count("record_offset").alias("stored_records"),
        )
        .withColumn("verdict", verdict)
    )


def audit_acknowledged_sends(sends: DataFrame, records: DataFrame) -> DataFrame:
    """Check sends against the records at their acknowledged offsets, counting statuses per topic and producer profile.

    A send is 'intact' if the record at its offset has the same event ID, 'damaged' if not, and 'lost' if there is no
    record, unless the offset precedes the partition's earliest offset and may have 'expired'. Profiles that wait for
    fewer acknowledgements are faster; this shows the cost in durability.
    """
    acknowledged = sends.filter(is_delivered()).dropna(subset=POSITION_COLUMNS)
    topic_records = records.join(
        broadcast_if_small(sends.select("topic").distinct()), "topic", "left_semi"
    )
    stored = (
        with_event_id(topic_records)
        .select(*POSITION_COLUMNS, struct("event_id").alias("stored"))
        .distinct()
    )
    offset_ranges = broadcast_if_small(get_offset_ranges(topic_records))
    is_same_event = col("event_id").isNull() | col("event_id").eqNullSafe(
        col("stored.event_id")
    )
    status = (
        when(
            col("stored").isNotNull(),
            when(is_same_event, "intact").otherwise("damaged"),
        )
        .when(col("record_offset") < col("earliest_offset"), "expired")
        .otherwise("lost")
    )
    status_counts = [
        count_if(status == name).alias(name)
        for name in ("intact", "damaged", "expired", "lost")
    ]
    return (
        salted_join(
            acknowledged.join(offset_ranges, PARTITION_COLUMNS, "left"),
            stored,
            POSITION_COLUMNS,
            ["send_id"],
            "left",
        )
        .groupBy("topic", "profile")
        .agg(count("*").alias("acknowledged"), *status_counts)
        .withColumn("loss_share", col("lost") / col("acknowledged"))
    )


def evaluate_probe_runs(
    sends: DataFrame,
    records: DataFrame,
    attempts: DataFrame,
    timeout_s: int = PROBE_TIMEOUT_S,
) -> DataFrame:
    """Check, for each probe run on one topic, that every acknowledged probe was read back by the run's deadline.

    A run reads each partition that it wrote to, starting at the first offset it wrote there. Its deadline is
    ``timeout_s`` after its last acknowledgement.
    """
    probes = sends.filter(is_delivered()).dropna(
        subset=["event_id", "partition_no", "record_offset"]
    )
    run_window = Window.partitionBy("run_id")
    read_ranges = (
        probes.groupBy("run_id", "partition_no")
        .agg(
            F.min("record_offset").alias("record_offset"),
            F.max("finished_at").alias("finished_at"),
        )
        .withColumn(
            "deadline", add_seconds(F.max("finished_at").over(run_window), timeout_s)
        )
        .withColumn("partitions_read", count("*").over(run_window))
    )
    lookups = salted_join(
        probes.select("run_id", "event_id").distinct(),
        read_ranges,
        ["run_id"],
        identity=["event_id"],
    )
    stored = (
        with_event_id(records)
        .select(*POSITION_COLUMNS, "event_id")
        .filter(col("event_id").isNotNull())
        .distinct()
    )
    consumed = stored.join(get_first_successes(attempts), POSITION_COLUMNS).drop(
        "topic"
    )
    # In descending offset order, each lookup row follows all the records in its range. Joining on the event ID
    # instead would produce a many-to-many join of runs and records wherever runs reuse an ID.
    combined = (
        union_all([consumed, lookups])
        .withColumn("backwards", -col("record_offset"))
        .checkpoint()
    )
    with_first_read = with_running_aggregates(
        combined,
        ["event_id", "partition_no"],
        ["backwards", "run_id"],
        first_read=running_min("processed_at"),
    )
    return (
        with_first_read.filter(col("run_id").isNotNull())
        .groupBy("run_id", "partitions_read", "event_id")
        .agg(bool_or(col("first_read") <= col("deadline")).alias("in_time"))
        .groupBy("run_id", "partitions_read")
        .agg(count("*").alias("expected"), count_if("in_time").alias("found"))
        .select(
            "run_id",
            "expected",
            "partitions_read",
            "found",
            (col("expected") - col("found")).alias("missing"),
        )
        .withColumn("passed", col("missing") == 0)
    )


def summarize_consumption(attempts: DataFrame) -> DataFrame:
    """Count attempts, successes and distinct records per consumer and partition, per consumer, and per group."""
    consumer_columns = ["group_id", "consumer_name"]
    summary_level = (
        when(grouping("consumer_name") == 1, "group")
        .when(grouping("topic") == 1, "consumer")
        .otherwise("partition")
    )
    counts = (
        deduplicate_attempts(attempts)
        .withColumn("position", struct(*POSITION_COLUMNS))
        .groupingSets(
            [[*consumer_columns, *PARTITION_COLUMNS], consumer_columns, ["group_id"]],
            *consumer_columns,
            *PARTITION_COLUMNS,
        )
        .agg(
            summary_level.alias("summary_level"),
            count("*").alias("received"),
            count_if(succeeded()).alias("succeeded"),
            count_distinct("position").alias("distinct_records"),
        )
    )
    return counts.select(
        "summary_level",
        *consumer_columns,
        *PARTITION_COLUMNS,
        "received",
        "succeeded",
        "distinct_records",
    )


def get_ownership_intervals(attempts: DataFrame) -> DataFrame:
    """Return the intervals in which one consumer of a group owned a partition, numbered from 1 as ``turn_no``.

    Many short intervals indicate frequent rebalancing. ``pause_s`` is how long the partition was idle when its owner
    changed. Attempts without a consumer name are excluded.
    """
    time_order = ["processed_at", "attempt_id"]
    deduplicated = deduplicate_attempts(
        attempts.dropna(subset=["consumer_name"]).drop("error_message")
    ).checkpoint()
    lagged = with_running_aggregates(
        deduplicated,
        GROUP_PARTITION_COLUMNS,
        time_order,
        before=previous_row("consumer_name", "processed_at"),
    )
    owner_changed = ~col("consumer_name").eqNullSafe(col("before.consumer_name"))
    return (
        with_running_aggregates(
            lagged.checkpoint(),
            GROUP_PARTITION_COLUMNS,
            time_order,
            turn_no=running_sum(owner_changed.cast("int")),
        )
        .groupBy(*GROUP_PARTITION_COLUMNS, "turn_no", "consumer_name")
        .agg(
            F.min("processed_at").alias("first_at"),
            F.max("processed_at").alias("last_at"),
            count("*").alias("attempts"),
            F.max(
                when(
                    owner_changed,
                    seconds_between("before.processed_at", "processed_at"),
                )
            ).alias("pause_s"),
        )
    )


def find_poison_records(
    attempts: DataFrame, records: DataFrame, max_failures: int = MAX_FAILURES
) -> DataFrame:
    """Find records that failed ``max_failures`` times in a group before any success, with details of that failure."""
    deduplicated = deduplicate_attempts(attempts).checkpoint()
    # Few records reach the failure threshold, so filter first and sort only their attempts.
    failure_counts = (
        deduplicated.filter(~succeeded()).groupBy(*GROUP_POSITION_COLUMNS).count()
    )
    candidates = failure_counts.filter(col("count") >= max_failures).drop("count")
    numbered_attempts = with_running_aggregates(
        salted_join(
            deduplicated, candidates, GROUP_POSITION_COLUMNS, identity=["attempt_id"]
        ).checkpoint(),
        GROUP_POSITION_COLUMNS,
        ["processed_at", "attempt_id"],
        try_no=row_number(),
        successes=running_sum(succeeded().cast("int")),
    )
    failure_details = struct(
        col("processed_at").alias("dead_lettered_at"), "error_message", "consumer_name"
    )
    # Until the first success, the attempt number equals the running failure count.
    consecutive_failures = when(col("successes") == 0, col("try_no"))
    dead_lettered = (
        numbered_attempts.filter(col("try_no") >= max_failures)
        .groupBy(*GROUP_POSITION_COLUMNS)
        .agg(
            F.max(consecutive_failures).alias("failures"),
            min_by(failure_details, "try_no").alias("fatal"),
            (F.max("successes") > 0).alias("later_succeeded"),
        )
        .filter(col("failures").isNotNull())
        .checkpoint()
    )
    poison_records = records.join(
        broadcast_if_small(dead_lettered.select(*POSITION_COLUMNS)),
        POSITION_COLUMNS,
        "left_semi",
    )
    return dead_lettered.join(
        distinct_records(poison_records), POSITION_COLUMNS, "left"
    ).select(
        *GROUP_POSITION_COLUMNS,
        "failures",
        "fatal.*",
        "later_succeeded",
        "record_key",
        "record_value",
    )


def find_replay_offsets(attempts: DataFrame, records: DataFrame) -> DataFrame:
    """Return the replay offset and reprocessing counts for each group and partition with records that only failed."""
    success_counts = _count_successes_per_record(attempts)
    replay_offsets = broadcast_if_small(
        success_counts.filter(col("successes") == 0)
        .groupBy(*GROUP_PARTITION_COLUMNS)
        .agg(
            count("*").alias("unresolved"), F.min("record_offset").alias("replay_from")
        )
    )
    replay_records = records.join(replay_offsets, PARTITION_COLUMNS).filter(
        col("record_offset") >= col("replay_from")
    )
    replay_counts = (
        replay_records.select(*GROUP_POSITION_COLUMNS)
        .distinct()
        .join(success_counts, GROUP_POSITION_COLUMNS, "left")
        .groupBy(*GROUP_PARTITION_COLUMNS)
        .agg(
            count("*").alias("records_to_replay"),
            count_if(col("successes") > 0).alias("already_succeeded"),
        )
    )
    return replay_offsets.join(replay_counts, GROUP_PARTITION_COLUMNS, "left").fillna(0)


def infer_delivery_guarantees(
    records: DataFrame, attempts: DataFrame, committed_offsets: DataFrame
) -> DataFrame:
    """Infer the delivery guarantee per group and topic from how records below the committed offsets were processed."""
    committed = records.join(
        broadcast_if_small(committed_offsets.filter(col("committed_offset") >= 0)),
        PARTITION_COLUMNS,
    ).filter(col("record_offset") < col("committed_offset"))
    successes = col("successes")
    counts = (
        committed.select(*GROUP_POSITION_COLUMNS)
        .distinct()
        .join(_count_successes_per_record(attempts), GROUP_POSITION_COLUMNS, "left")
        .groupBy(*GROUP_TOPIC_COLUMNS)
        .agg(
            count("*").alias("committed_records"),
            count_if(successes == 1).alias("processed_once"),
            count_if(successes > 1).alias("processed_repeatedly"),
            count_if(successes == 0).alias("only_failed"),
            count_if(successes.isNull()).alias("never_attempted"),
        )
    )
    has_losses = col("only_failed") + col("never_attempted") > 0
    has_duplicates = col("processed_repeatedly") > 0
    guarantee = (
        when(has_losses & has_duplicates, "none")
        .when(has_losses, "at most once")
        .when(has_duplicates, "at least once")
        .otherwise("exactly once")
    )
    return (
        get_subscriptions(attempts)
        .join(counts, GROUP_TOPIC_COLUMNS, "left")
        .fillna(0)
        .withColumn("guarantee", guarantee)
    )


def audit_commit_timing(attempts: DataFrame, commits: DataFrame) -> DataFrame:
    """Count, per group and partition, the processed records that were committed before processing, after it, or never.

    A record is committed by the earliest commit above its offset. If that commit preceded processing, a crash in
    between would have lost the record; otherwise ``mean_wait_s`` and ``max_wait_s`` measure the redelivery window.
    """
    valid_commits = commits.filter(col("committed_offset") >= 0).withColumn(
        "record_offset", col("committed_offset") - 1
    )
    earliest_commits = valid_commits.groupBy(*GROUP_POSITION_COLUMNS).agg(
        F.min("committed_at").alias("committed_at")
    )
    # In descending offset order, a record follows all commits that cover it, as their null processed_at sorts first.
    combined = union_all([earliest_commits, get_first_successes(attempts, "group_id")])
    combined = combined.withColumn(
        "backwards", bitwise_not("record_offset")
    ).checkpoint()
    with_commit = with_running_aggregates(
        combined,
        GROUP_PARTITION_COLUMNS,
        ["backwards", "processed_at"],
        commit=running_min("committed_at"),
    )
    wait_s = seconds_between("processed_at", "commit")
    return (
        with_commit.filter(col("processed_at").isNotNull())
        .groupBy(*GROUP_PARTITION_COLUMNS)
        .agg(
            count("*").alias("processed"),
            count_if(wait_s < 0).alias("committed_early"),
            count_if(wait_s >= 0).alias("committed_after"),
            count_if(wait_s.isNull()).alias("uncommitted"),
            avg(when(wait_s >= 0, wait_s)).alias("mean_wait_s"),
            F.max(when(wait_s >= 0, wait_s)).alias("max_wait_s"),
        )
    )


def summarize_traces(records: DataFrame, header: str = "trace-id") -> DataFrame:
    """Return the record count, topics and time range for each trace ID in the record headers."""
    traced = records.select(
        *POSITION_COLUMNS, "record_ts", header_text(header).alias("trace_id")
    )
    return (
        traced.filter(col("trace_id") != "")
        .distinct()
        .groupBy("trace_id")
        .agg(
            count("*").alias("record_count"),
            array_join(sort_array(collect_set("topic")), ",").alias("topics"),
            F.min("record_ts").alias("first_ts"),
            F.max("record_ts").alias("last_ts"),
        )
    )


def _count_successes_per_record(attempts: DataFrame) -> DataFrame:
    """Count successes per group and attempted record, capped at 2. Comparing min and max IDs avoids deduplication."""
    success_id = when(succeeded(), col("attempt_id"))
    min_id = F.min(success_id)
    max_id = F.max(success_id)
    successes = when(min_id.isNull(), 0).when(min_id == max_id, 1).otherwise(2)
    return attempts.groupBy(*GROUP_POSITION_COLUMNS).agg(successes.alias("successes"))
