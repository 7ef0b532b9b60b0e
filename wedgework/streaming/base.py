"""Base class for streaming jobs.

State is kept in stored tables rather than in the per-key state store: a high-degree node's
neighbors would form an unbounded state entry, and finding triangles requires joins across keys.
Each micro-batch reads the tables as of the previous version and writes under its own version. When
Spark replays a batch after a restart, committed writes are skipped and the remaining writes produce
the same results.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wedgework.plans.scratch import scratch_scope
from wedgework.sources.files import exists
from wedgework.sources.store import StoredTable

# Table version of a job's first batch; 0 is reserved for an initial load.
FIRST_VERSION = 1


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under `output`.

    `result_table` is the last table written in each batch.
    """

    def __init__(self, output: str, result_table: StoredTable):
        self.checkpoint = f"{output}/checkpoint"
        self.result_table = result_table

    @abstractmethod
    def process(self, batch_df: DataFrame, version: int) -> None:
        """Process one micro-batch, writing to each table under `version`."""

    def result(self) -> DataFrame:
        """Return the results committed so far."""
        return self.result_table.read()

    def start(
        self, stream_df: DataFrame, **trigger_options: str | bool
    ) -> StreamingQuery:
        """Start or resume the job with an optional trigger, e.g. `processingTime="1 minute"`."""
        has_run = self.result_table.version >= FIRST_VERSION
        if has_run and not exists(stream_df.sparkSession, self.checkpoint):
            # Batch IDs would restart from zero, so new batches would be skipped as replays.
            raise RuntimeError(
                f"there are results, but no checkpoint at {self.checkpoint}"
            )
        writer = stream_df.writeStream.option("checkpointLocation", self.checkpoint)
        if trigger_options:
            writer = writer.trigger(**trigger_options)
        return writer.foreachBatch(self._on_batch).start()

    def drain(self, stream_df: DataFrame) -> None:
        """Resume the job, process all available data and stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.process(batch_df, version=FIRST_VERSION + batch_id)
