"""Helpers for starting streaming queries, and transformations shared between jobs.

Every job accepts a trigger `interval` such as "30 seconds" and then runs until it is stopped. Without
one, it processes the available data and terminates, which suits scheduled runs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from halfstar.session import register_pickle_by_value
from halfstar.sources.outputs import Output
from halfstar.sources.scratch import scratch_scope

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query. `result` reads its main output table as of the last completed batch."""

    stream: StreamingQuery
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, raise any failure, and return the result."""
        self.stream.awaitTermination()
        return self.result()


def _build_writer(
    stream: DataFrame, out: Output, name: str, interval: str | None
) -> DataStreamWriter:
    writer = stream.writeStream.option(
        "checkpointLocation", out.path(f"checkpoints/{name}")
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def append_to_files(
    stream: DataFrame, out: Output, name: str, interval: str | None
) -> RunningJob:
    """Append a stream to a Parquet folder. Spark's file sink guarantees exactly-once output."""
    query = (
        _build_writer(stream, out, name, interval)
        .format("parquet")
        .start(out.path(name))
    )
    return RunningJob(
        query, lambda: out.spark.read.schema(stream.schema).parquet(out.path(name))
    )


def for_each_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    out: Output,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Call `batch_handler` on each micro-batch of new or updated rows, then clean up the batch's scratch space."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(out.spark):
            batch_handler(batch, batch_id)

    return (
        _build_writer(stream, out, name, interval)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distinct_rows = (
            pa.table(batch)
            .group_by(batch.schema.names, use_threads=False)
            .aggregate([])
        )
        yield from distinct_rows.cast(batch.schema).to_batches()


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Keep the first row for each key, assuming that rows with the same key are exact duplicates.

    A duplicate can arrive arbitrarily late, so there is no watermark and the state retains every key.
    Duplicates within an Arrow batch are dropped before the shuffle, so that a burst of them does not
    overload a single task.
    """
    return stream.mapInArrow(_deduplicate_within_batches, stream.schema).dropDuplicates(
        list(keys)
    )
