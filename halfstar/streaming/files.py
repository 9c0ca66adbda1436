"""Stream the files that land in a folder, regardless of file name.

Spark's file source skips empty files and names that start with `_` or `.`. A separate scan finds these at
startup and then periodically, and appends them to a small manifest table that the stream also reads.
They are thus delivered exactly once like any other file, and an idle stream runs no Spark job.
"""

import logging
from collections.abc import Callable
from contextlib import suppress
from functools import partial
from threading import Thread

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from halfstar.operators.joins import anti_join_by_key
from halfstar.sources.filesystem import Folder
from halfstar.sources.listing import Listing, is_hidden, list_files, relative_input_path
from halfstar.sources.outputs import Output
from halfstar.sources.scratch import scratch_scope, stage
from halfstar.streaming.runner import for_each_batch

_log = logging.getLogger(__name__)

SWEEP_SECONDS = 600

_FILES_PER_BATCH = 10_000
_BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"
_ARRIVAL = "path string, length bigint"


def _is_skipped_by_spark() -> Column:
    return (col("length") == 0) | is_hidden(col("path"))


def _scan_skipped_files(
    folder: str, wanted: Column, out: Output, announcements: str
) -> None:
    with scratch_scope(out.spark):
        skipped_files = (
            list_files(out.spark, folder)
            .files.where(wanted & _is_skipped_by_spark())
            .select("path", "length")
        )
        if skipped_files.isEmpty():
            return
        new_files = stage(
            anti_join_by_key(
                skipped_files,
                out.spark.read.schema(_ARRIVAL).parquet(announcements),
                "path",
            )
        )
        if not new_files.isEmpty():
            new_files.write.parquet(announcements, mode="append")


def _repeat_while_running(
    stream: StreamingQuery, sweep: Callable[[], None], seconds: int
) -> None:
    # Query failures are suppressed here because they are raised to the caller awaiting the result.
    with suppress(StreamingQueryException):
        while not stream.awaitTermination(seconds):
            try:
                sweep()
            except Exception:
                _log.exception(
                    "the sweep for hidden and empty files failed, and is tried again in %d s",
                    seconds,
                )


def for_each_file_batch(
    folder: str,
    wanted: Column,
    batch_handler: Callable[[Listing, int], None],
    out: Output,
    name: str,
    interval: str | None = None,
    sweep_seconds: int = SWEEP_SECONDS,
) -> StreamingQuery:
    """Call `batch_handler` on each micro-batch of new files under a folder whose relative `path` matches `wanted`."""
    spark = out.spark
    manifest_path = out.path(f"checkpoints/{name}_overlooked")
    uri = Folder(spark, folder).uri()
    scan = partial(_scan_skipped_files, folder, wanted, out, manifest_path)
    Folder(spark, manifest_path).create()
    scan()

    def process_batch(files: DataFrame, batch_id: int) -> None:
        files = stage(files)
        n_files, n_bytes = files.agg(count("*"), F.sum("length")).first()
        if n_files:
            batch_handler(Listing(uri, files, n_bytes), batch_id)

    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE)
    source_files = reader.options(
        maxFilesPerTrigger=_FILES_PER_BATCH, recursiveFileLookup=True
    ).load(folder)
    visible_files = source_files.select(
        relative_input_path(spark, folder).alias("path"), "length"
    ).where(wanted & ~_is_skipped_by_spark())
    all_files = visible_files.union(
        spark.readStream.schema(_ARRIVAL).parquet(manifest_path)
    )
    query = for_each_batch(all_files, process_batch, out, name, interval)
    if interval:
        Thread(
            target=_repeat_while_running, args=(query, scan, sweep_seconds), daemon=True
        ).start()
    return query
