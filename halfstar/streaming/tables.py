"""Tables that a stream appends to or upserts into, once per micro-batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from halfstar.operators.joins import Keyed, join_lookups
from halfstar.session import create_local_dataframe
from halfstar.sources.outputs import Output
from halfstar.sources.scratch import stage

_BATCH_ID_KEY = "batch_id"
_COMPACTION_INTERVAL = 8


def _count_parts_to_compact(version: int) -> int:
    """Return how many of the most recent parts to merge into this version, using tiered compaction.

    Both the number of parts and the number of times a row is rewritten grow logarithmically with
    the number of batches.
    """
    return (
        0
        if version % _COMPACTION_INTERVAL
        else _COMPACTION_INTERVAL
        - 1
        + _count_parts_to_compact(version // _COMPACTION_INTERVAL)
    )


class StreamTable:
    """A table to which each batch writes only its own rows. With `keys`, the rows are upserted (merge-on-read).

    Rows are partitioned by the `partition_by` columns and sorted by `sort_by` within each partition, so
    that readers can skip most of a long history.
    """

    def __init__(
        self,
        out: Output,
        name: str,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        self._table = out.table(name)
        self._keys = list(keys)
        self._partition_by = list(partition_by)
        self._order = [*partition_by, *sort_by]

    @classmethod
    def open(cls, out: Output, name: str) -> "StreamTable":
        """Open an existing stream table with the keys recorded in its metadata."""
        return cls(out, name, out.table(name).get().notes["keys"])

    def exists(self) -> bool:
        """Return whether any batch has been written."""
        return self._table.count() > 0

    def read(self, only: Keyed | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to those that match the keys in `only`."""
        version = self._table.get()
        rows = self._table.read(version.number)
        if only is not None:
            rows = join_lookups(rows, only, how="left_semi")
        return (self._newest(rows) if len(version.parts) > 1 else rows).drop(
            _BATCH_ID_KEY
        )

    def reader(self, schema: str | StructType) -> Callable[[], DataFrame]:
        """Return a function that reads the columns in `schema`. Its result is empty until the first batch is written."""
        empty_df = create_local_dataframe(self._table.spark, [], schema)
        return lambda: (
            self.read().select(*empty_df.columns) if self.exists() else empty_df
        )

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch's rows idempotently, skipping a batch that was already committed before a restart."""
        last_batch_id = self._table.latest_notes().get(_BATCH_ID_KEY, -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{self._table.path} is ahead of the stream's checkpoint; use a new output folder"
            )
        if batch_id == last_batch_id:
            # Spark commits a batch's state only if all its rows are consumed.
            rows.write.format("noop").mode("append").save()
            return
        n_parts_to_compact = _count_parts_to_compact(self._table.count() + 1)
        rows_with_batch_id = rows.withColumn(
            _BATCH_ID_KEY, lit(batch_id).cast("bigint")
        )
        metadata = {
            _BATCH_ID_KEY: batch_id,
            "keys": self._keys,
            "partition_by": self._partition_by,
        }
        self._table.append(
            self._in_order(rows_with_batch_id),
            n_parts_to_compact,
            self._condensed,
            **metadata,
        )

    def plus(self, increments: DataFrame) -> DataFrame:
        """Return running totals for each key in `increments` by adding the stored values of the same columns."""
        if not self.exists():
            return increments
        increments = stage(increments)
        stored_rows = self.read(only=Keyed(increments.select(*self._keys), *self._keys))
        sums = (
            F.sum(name).alias(name) for name in increments.drop(*self._keys).columns
        )
        return (
            increments.unionByName(stored_rows.select(*increments.columns))
            .groupBy(*self._keys)
            .agg(*sums)
        )

    def _in_order(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(*self._order) if self._order else rows

    def _condensed(self, rows: DataFrame) -> DataFrame:
        return self._in_order(self._newest(rows))

    def _newest(self, rows: DataFrame) -> DataFrame:
        if not self._keys:
            return rows
        recency_rank = row_number().over(
            Window.partitionBy(*self._keys).orderBy(desc(_BATCH_ID_KEY))
        )
        return rows.withColumn("_age", recency_rank).where("_age = 1").drop("_age")
