"""Exactly-once writes of micro-batches to stored tables.

After a crash, Spark replays the uncommitted batch. Each table commits the batch ID atomically
with its rows, so a batch that was already applied can be detected and skipped.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from mixfacts.concurrency import concurrently
from mixfacts.errors import StorageError
from mixfacts.session import temporary_settings
from mixfacts.sources.batches import BatchTable
from mixfacts.sources.scratch import materialize
from mixfacts.sources.tables import Notes, StoredTable

_AQE_SETTING = "spark.sql.adaptive.enabled"

_start_lock = Lock()


@dataclass(frozen=True)
class SinkTarget:
    """A table and its per-batch callback; ``update`` must persist the metadata it receives."""

    table: BatchTable | StoredTable
    update: Callable[[DataFrame, Notes], object]

    @property
    def checkpoint(self) -> str:
        """The checkpoint path, colocated with the batches because they are unusable without it."""
        is_batch_table = isinstance(self.table, BatchTable)
        return f"{self.table.path}{'/' if is_batch_table else ''}_checkpoint"

    def apply(self, batch_df: DataFrame, query_id: str, batch_id: int) -> None:
        """Apply a micro-batch to the table, skipping it if it was already committed."""
        table = self.table
        if table.notes.get("stream", query_id) != query_id:
            raise StorageError(
                f"{table.path} was filled from another checkpoint; use a new output"
            )
        if table.notes.get("batch", -1) < batch_id:
            self.update(batch_df, {"stream": query_id, "batch": batch_id})


def start(
    stream_df: DataFrame,
    targets: Sequence[SinkTarget],
    trigger_interval: str | None,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start writing a stream to the target tables at a trigger interval such as ``"5 minutes"``.

    Without an interval, the query processes the available data and stops. Stateless streams use
    append mode; stateful streams need ``"update"`` or ``"complete"``. The query uses the first
    target's checkpoint location.

    A query clones its session at startup, so ``settings`` are only set while the query starts.
    """
    # Spark disables AQE for stateful streams, but the merges are batch queries and can use it.
    merge_settings = {_AQE_SETTING: stream_df.sparkSession.conf.get(_AQE_SETTING)}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if output_mode != "append":
            # State only advances if the whole batch is computed, so do so even if no table needs it.
            batch_df = materialize(batch_df)
        with temporary_settings(spark, merge_settings):
            concurrently(
                spark,
                *(partial(t.apply, batch_df, query_id, batch_id) for t in targets),
            )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with _start_lock, temporary_settings(stream_df.sparkSession, settings or {}):
        return writer.start(checkpointLocation=targets[0].checkpoint)
