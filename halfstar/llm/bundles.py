"""Multi-round all-to-all shuffle of messages from n tasks to n tasks, using far fewer than n * n rows.

Each task packs its messages into a bounded number of rows, called bundles. If there are more recipients than that,
each bundle covers a range of recipients. Each later round groups several senders' bundles for the same range and
repacks them into narrower ranges, until every bundle has a single recipient.
"""

from dataclasses import dataclass
from itertools import count, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.llm.arrays import is_run_start

BUNDLE_SCHEMA = pa.schema({"address": pa.int32(), "bundle": pa.binary()})

_GROUPS_PER_PARTITION = 2


def _serialize_messages(messages: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, messages.schema) as writer:
        writer.write_batch(messages)
    return sink.getvalue().to_pybytes()


def deserialize_bundles(bundles: pa.Table) -> pa.Table:
    """Deserialize one or more bundles into a single table of messages."""
    readers = (pa.ipc.open_stream(bundle.as_buffer()) for bundle in bundles["bundle"])
    return pa.Table.from_batches(reader.read_next_batch() for reader in readers)


@dataclass(frozen=True)
class ShuffleRoute:
    """Routes messages by the task ids in the `sender` and `recipient` columns. Ids range from 0 to about `n_tasks`.

    Each task emits at most roughly `fan_out` bundles.
    """

    sender: str
    recipient: str
    n_tasks: int
    fan_out: int

    @property
    def widths(self) -> list[int]:
        """The number of recipients per bundle in each shuffle round."""
        n_shuffles = next(n for n in count(1) if self.fan_out**n >= self.n_tasks)
        return [
            ceil(self.n_tasks ** (1 / n_shuffles)) ** n_remaining
            for n_remaining in reversed(range(n_shuffles))
        ]

    def _bundled(self, messages: pa.Table, width: int) -> pa.Table:
        recipients = messages[self.recipient].to_numpy()
        senders = messages[self.sender].to_numpy()
        # Salt the address by sender to spread the forwarding load across the recipients in a range.
        addresses = recipients - recipients % width + senders % width
        sort_order = np.argsort(addresses, kind="stable")
        bundle_starts = np.flatnonzero(is_run_start(addresses[sort_order]))
        (sorted_messages,) = messages.take(sort_order).combine_chunks().to_batches()
        bundles = [
            _serialize_messages(sorted_messages[start:end])
            for start, end in pairwise([*bundle_starts, len(sort_order)])
        ]
        return pa.table(
            [addresses[sort_order[bundle_starts]], bundles], schema=BUNDLE_SCHEMA
        )

    def send(self, messages: pa.Table) -> pa.Table:
        """Pack one sender's messages into a table with `BUNDLE_SCHEMA` for the first shuffle round."""
        return self._bundled(messages, self.widths[0])

    def _narrowed(self, bundles: DataFrame, width: int) -> DataFrame:
        grouped = self.grouped(bundles, "address")
        return grouped.applyInArrow(
            lambda group: self._bundled(deserialize_bundles(group), width),
            from_arrow_schema(BUNDLE_SCHEMA),
        )

    def forward(self, bundles: DataFrame) -> DataFrame:
        """Shuffle and repack bundles until each `address` is a single recipient. A no-op when there are few recipients."""
        for width in self.widths[1:]:
            bundles = self._narrowed(bundles, width)
        return bundles

    def grouped(self, df: DataFrame, task_id_col: str) -> GroupedData:
        """Group rows by task id, assigning groups to partitions round-robin, a few per partition."""
        n_cores = min(self.n_tasks, df.sparkSession.sparkContext.defaultParallelism)
        return df.repartitionById(
            max(n_cores, self.n_tasks // _GROUPS_PER_PARTITION), task_id_col
        ).groupBy(task_id_col)
