"""A streaming job that pairs an input stream with its target table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crewledger.storage.incremental import KeyedTable


@dataclass(frozen=True)
class StreamJob:
    """Passes each micro-batch of ``stream`` to ``store``, which must write to ``table`` last.

    On restart, Spark replays the in-flight batch. The table commits each batch ID with its rows,
    so batches that are already committed are skipped, giving exactly-once semantics.
    """

    stream: DataFrame
    table: KeyedTable
    store: Callable[[DataFrame, int], None]
    output_mode: str = "append"

    def start(self, **trigger_options: str | bool) -> StreamingQuery:
        """Start or resume the query in the background, e.g. with ``processingTime="1 minute"``."""
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", str(self.table.folder / "_checkpoint"))
            .trigger(**trigger_options)
            .foreachBatch(self._store_once)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the target table's contents."""
        self.start(availableNow=True).awaitTermination()
        return self.table.read()

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            # Spark only commits to the state store if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store(batch_df, batch_id)
