"""Read Spark's streaming state store and record the history of its changes."""

from __future__ import annotations

import json
from collections.abc import Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode

from logloom.operators.keyed import get_last_per_key
from logloom.sources.folders import Folder
from logloom.sources.stored import CompactedTable
from logloom.streaming.runner import RunOptions, checkpoint_folder, run_batches

NO_BATCH = -1


class ManagedState:
    """Reads the committed state of a running or stopped stream in ``folder``. Operators are numbered from the sink."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._path = checkpoint_folder(folder)

    def last_batch(self) -> int:
        """Return the number of the latest committed micro-batch, or `NO_BATCH`."""
        return max(
            map(int, Folder(self._spark, self._path).names("commits/[0-9]*")),
            default=NO_BATCH,
        )

    def read(
        self, operator_id: int = 0, join_side: str = "none", batch_no: int | None = None
    ) -> DataFrame:
        """Return an operator's ``key`` and ``value`` structs as of an existing batch, by default the latest."""
        batch_id = self.last_batch() if batch_no is None else batch_no
        return self._spark.read.load(
            self._path,
            "statestore",
            operatorId=operator_id,
            joinSide=join_side,
            batchId=batch_id,
        )

    def late_up_to_ms(self, batch_no: int) -> int:
        """Return the latest event time a running or committed batch drops as late: the previous batch's watermark."""
        if batch_no == 0:
            return 0
        _, metadata, *_ = (
            Folder(self._spark, self._path)
            .read_text(f"offsets/{batch_no - 1}")
            .splitlines()
        )
        return json.loads(metadata)["batchWatermarkMs"]

    def changes(self, first_batch: int, last_batch: int) -> DataFrame:
        """Return the change feed: ``batch_id``, ``key``, ``change_type`` ('update' or 'delete') and new ``value``."""
        batch_range = {
            "changeStartBatchId": first_batch,
            "changeEndBatchId": last_batch,
        }
        return self._spark.read.load(
            self._path, "statestore", readChangeFeed=True, **batch_range
        )


class StateMismatch(RuntimeError):
    """The state restored from the recorded changes does not match the stream's state store."""


class StateHistory:
    """Runs a streaming aggregation and records every state change so that any past state can be restored.

    ``aggregated_df`` is grouped by ``keys``, which must be its leading columns. The other columns must be aggregates
    whose buffer is just their result, such as count, min, max and integer sum. Changes come from the state store's
    change feed, which includes keys evicted by a watermark. Spark retains the feed for only 100 batches; `changes`
    persists it as rows of ``batch_no``, key, new values and a ``deleted`` flag.
    """

    def __init__(
        self, aggregated_df: DataFrame, keys: Sequence[str], folder: str
    ) -> None:
        self.folder = folder
        self._aggregated = aggregated_df
        self._keys = list(keys)
        self._recording = Lock()
        self._state = ManagedState(aggregated_df.sparkSession, folder)
        template_df = aggregated_df.select(
            lit(0).cast("bigint").alias("batch_no"), "*", lit(False).alias("deleted")
        )
        self.changes = CompactedTable(
            aggregated_df.sparkSession,
            f"{folder}/changes",
            template_df.schema.toNullable(),
        )

    def run(self, options: RunOptions = RunOptions()) -> int:
        """Resume the stream from its checkpoint and return the resulting `last_batch`."""
        # Each batch first records the previous one, so no changes are lost to the change feed's retention limit.
        run_batches(
            self._aggregated,
            self._record,
            self.folder,
            options,
            "update",
            pin=True,
            on_commit=self._record,
        )
        self._record()
        return self.last_batch()

    def last_batch(self) -> int:
        """Return the number of the latest batch whose changes are recorded, or `NO_BATCH`."""
        return self.changes.marks().get("last_batch", NO_BATCH)

    def as_of(self, batch_no: int) -> DataFrame:
        """Restore the state as of the end of a batch, using only the recorded changes."""
        return self.as_of_each([batch_no]).drop("place")

    def as_of_each(self, batch_numbers: Sequence[int]) -> DataFrame:
        """Compute `as_of` for several batches in one pass. ``place`` is the batch's zero-based index in the list."""
        if max(batch_numbers) > self.last_batch():
            raise ValueError(
                f"the changes are recorded up to batch {self.last_batch()} only"
            )
        target_batches = posexplode(lit(list(batch_numbers))).alias("place", "as_of")
        changes_df = (
            self.changes.read()
            .filter(col("batch_no") <= max(batch_numbers))
            .select("*", target_batches)
        )
        # Within a batch, Spark evicts keys after it has updated them.
        latest_df = get_last_per_key(
            changes_df.filter("batch_no <= as_of"),
            ["place", *self._keys],
            ["batch_no", "deleted"],
        )
        return latest_df.filter(~col("deleted")).select(
            "place", *self._aggregated.columns
        )

    def verify(self) -> None:
        """Raise `StateMismatch` unless the latest restored state matches the stopped stream's state store."""
        latest_batch = self._state.last_batch()
        if latest_batch != NO_BATCH:
            state_df = self._state.read().select("key.*", "value.*")
            restored_df = self.as_of(latest_batch)
            signed_df = restored_df.withColumn("_sign", lit(1)).union(
                state_df.withColumn("_sign", lit(-1))
            )
            if (
                mismatch_count := signed_df.groupBy(restored_df.columns)
                .agg(F.sum("_sign").alias("_n"))
                .filter("_n != 0")
                .count()
            ):
                raise StateMismatch(
                    f"{mismatch_count} rows are in only one of the restored and the stream's own state"
                )

    def _record(self, *_: object) -> None:
        """Append the changes of all committed batches that have not been recorded yet."""
        with self._recording:
            first_batch = self.last_batch() + 1
            last_batch = self._state.last_batch()
            if first_batch <= last_batch:
                change_feed_df = self._state.changes(first_batch, last_batch)
                changes_df = change_feed_df.select(
                    "batch_id", "key.*", "value.*", col("change_type") == "delete"
                )
                self.changes.append(
                    changes_df.toDF(*self.changes.schema.names),
                    marks={"last_batch": last_batch},
                )
