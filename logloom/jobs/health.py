"""Active health check that writes probe records to a log and verifies that they can be read back."""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql.functions import lit

from logloom.operators.events import probes
from logloom.operators.routing import route_by_key
from logloom.operators.validation import with_event_id
from logloom.sources.log import StoredLog


@dataclass(frozen=True)
class ProbeResult:
    """The number of probes sent and read back, and the elapsed time."""

    expected: int
    found: int
    elapsed_s: float

    @property
    def passed(self) -> bool:
        """Whether every probe was read back."""
        return self.found == self.expected


def round_trip(log: StoredLog, topic: str = "probes", count: int = 3) -> ProbeResult:
    """Publish ``count`` probes and look up their ids in the new records. Consumer group offsets are unchanged."""
    start_time = time.perf_counter()
    previous_commit = log.last_commit()
    probes_df = probes(log.spark, uuid.uuid4().hex, count).withColumn(
        "topic", lit(topic)
    )
    log.publish(route_by_key(probes_df), ["sequence"])
    found_count = probes_df.join(
        with_event_id(log.read_after(previous_commit)),
        ["topic", "event_id"],
        "left_semi",
    ).count()
    return ProbeResult(count, found_count, time.perf_counter() - start_time)
