"""Start streaming queries that write their micro-batches to tables.

On restart, Spark may replay the last micro-batch. Every writer in this package is idempotent,
so each event takes effect exactly once.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ordermart.session import storage_settings
from ordermart.sources.table import Table


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval`` such as ``"1 minute"``, the query processes all available data and then stops.
    """

    checkpoint_dir: str
    interval: str | None = None

    def each_batch(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame], object],
        mode: str = "append",
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(lambda batch, _: write_batch(batch))
            .option("checkpointLocation", str(self.checkpoint_dir))
            .trigger(**trigger)
        )
        with storage_settings(stream.sparkSession):
            return writer.start()

    def upsert_changes(self, aggregate: DataFrame, table: Table) -> StreamingQuery:
        """Keep ``table`` in sync with a streaming aggregate, upserting only the groups each micro-batch updates."""
        table.create()
        return self.each_batch(aggregate, table.upsert, mode="update")
