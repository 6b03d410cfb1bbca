"""Base class and helpers for streaming jobs: output location, checkpointing and startup."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar, Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillscope.filesystem import Location
from tillscope.session import settings
from tillscope.sinks.batches import KeyedTable

# Jobs must not drop late data, so state is never evicted and has to be on disk, not on the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming query that stores its output and checkpoint under ``root``."""

    # Source table names for the input streams, in the order of ``writer``'s arguments.
    SOURCES: ClassVar[tuple[str, ...]]

    def __init__(self, root: Location):
        self.root = root

    @classmethod
    def for_tables(cls, root: Location, data_dir: str) -> Self:
        """Create the job with default settings, reading any static inputs from ``data_dir``."""
        return cls(root)

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the query from the input streams to the sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the stored result as of the last committed batch."""

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume from the checkpoint, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = self.writer(*streams).option(
            "checkpointLocation", (self.root / "progress").path
        )
        if trigger:
            writer = writer.trigger(**trigger)
        with settings(self.root.spark, _ROCKSDB_STATE_STORE_CONF):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all currently available data, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()


def build_upsert_writer(updates: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Build a writer that upserts each micro-batch of a streaming aggregation into ``table``."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # Spark commits a batch's state only when its rows are consumed, even on replay.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            table.add(batch_id, batch_df)

    return updates.writeStream.outputMode("update").foreachBatch(upsert_batch)


@contextmanager
def cached(batch: DataFrame) -> Iterator[None]:
    """Eagerly cache a micro-batch so it is fully computed once, even if its consumers are skipped.

    Spark then also knows its size and, if it is small, broadcasts it in joins with stored tables.
    """
    try:
        batch.persist().count()
        yield
    finally:
        batch.unpersist()
