"""Compute global prefix sums without sorting the whole DataFrame in a single partition."""

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, spark_partition_id
from pyspark.sql.types import LongType, StructField, StructType

from halfstar.llm.arrays import as_numpy, lengths_to_offsets
from halfstar.session import create_local_dataframe
from halfstar.sources.scratch import stage


def with_prefix_sum(
    df: DataFrame, value_col: str, *order_by: Column | str
) -> DataFrame:
    """Add `sum_before`, the sum of a non-null bigint column over all preceding rows.

    Rows are range-partitioned, then sorted and summed within each partition. Only partition totals are collected.
    Ties are broken by input partition ID, so even exact duplicates do not all land in one partition.
    """

    def sum_within_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            sums = running_total + lengths_to_offsets(as_numpy(batch[value_col]))
            running_total = sums[-1]
            yield batch.append_column("sum_before", pa.array(sums[:-1]))

    with_partition_id = df.withColumn("_range", spark_partition_id())
    sorted_df = with_partition_id.repartitionByRange(
        *order_by, "_range"
    ).sortWithinPartitions(*order_by)
    with_range_id = sorted_df.withColumn("_range", spark_partition_id())
    schema = StructType([*with_range_id.schema, StructField("sum_before", LongType())])
    local_sums = stage(with_range_id.mapInArrow(sum_within_partition, schema))

    partition_totals = dict(
        sorted(local_sums.groupBy("_range").sum(value_col).collect())
    )
    partition_offsets = zip(
        partition_totals, accumulate(partition_totals.values(), initial=0), strict=False
    )
    offsets_df = create_local_dataframe(
        df.sparkSession, partition_offsets, "_range int, _earlier bigint"
    )
    sum_before = (col("_earlier") + col("sum_before")).alias("sum_before")
    return local_sums.join(broadcast(offsets_df), "_range").select(
        *df.columns, sum_before
    )
