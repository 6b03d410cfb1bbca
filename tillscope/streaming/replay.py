"""Replay stored tables through a streaming job to simulate a live run."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, lit, monotonically_increasing_id, pmod

from tillscope.filesystem import Location
from tillscope.operators.partitioning import estimate_num_partitions
from tillscope.scratch import new_scratch_folder
from tillscope.session import settings, run_concurrently
from tillscope.sources.tables import read_stream
from tillscope.streaming.job import StreamJob

# Assign runs of consecutive rows to batches round-robin, so most invoices stay in one batch.
_RUN_LENGTH = 64


def replay(job: StreamJob, *tables: DataFrame, num_batches: int = 3) -> DataFrame:
    """Replay every row of ``tables`` through a new job, one stream per table; return its result.

    The rows arrive as ``num_batches`` batches of files, each spanning the tables' full time range.
    The job stops after each batch and resumes from its checkpoint for the next.
    """
    spark = job.root.spark
    sources = [
        _ReplaySource(table, new_scratch_folder(spark, "feed")) for table in tables
    ]
    # Allow one open file writer per batch so tasks can skip sorting by the partition column.
    with settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": num_batches + 1}):
        run_concurrently(
            spark, *(partial(source.deal, num_batches) for source in sources)
        )
    streams = [source.stream() for source in sources]
    with settings(
        spark, {"spark.sql.shuffle.partitions": estimate_num_partitions(*tables)}
    ):
        for batch_index in range(num_batches):
            for source in sources:
                source.deliver(batch_index)
            job.catch_up(*streams)
    return job.result()


class _ReplaySource:
    """Stages a table as Parquet and moves it batch by batch into a stream's input directory."""

    def __init__(self, table: DataFrame, base_dir: Location):
        self.table = table
        self.waiting = base_dir / "waiting"
        self.inbox = base_dir / "inbox"

    def deal(self, num_batches: int) -> None:
        run_index = floor(monotonically_increasing_id() / _RUN_LENGTH)
        batched_df = self.table.withColumn(
            "delivery", pmod(run_index, lit(num_batches))
        )
        batched_df.write.parquet(self.waiting.path, partitionBy="delivery")

    def deliver(self, batch_index: int) -> None:
        partition_dir = self.waiting / f"delivery={batch_index}"
        if partition_dir.exists():
            partition_dir.move_to(self.inbox / str(batch_index))

    def stream(self) -> DataFrame:
        self.inbox.make_folder()
        return read_stream(self.table.sparkSession, self.table.schema, self.inbox.path)
