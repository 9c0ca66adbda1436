"""Distribute the pairwise comparisons within a large group across tasks.

A group is hashed into buckets, and a tile pairs a bucket with another bucket or with itself. A group's core rows
need not be compared with each other, so they get separate buckets that are paired only with the outer (non-core) ones.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    when,
    xxhash64,
)

from halfstar.llm.arrays import is_run_start
from halfstar.session import get_shuffle_partitions


def assign_tiles(
    df: DataFrame,
    group_col: str,
    n_outer: Column,
    n_core: Column,
    *columns: Column | str
) -> DataFrame:
    """Replicate each row to its tiles, partitioned by `tile` and sorted within partitions by `tile` and `side`.

    Returns `tile`, `side`, `text_key` and the given columns. Input rows must have an `in_core` flag, and their
    group has `n_outer` outer buckets and `n_core` core buckets. In a single-bucket tile all rows have side 0.
    Otherwise one bucket has side -1 and the other has side 1.
    """
    in_core = col("in_core")
    key_hash = xxhash64("text_key")
    other_bucket = col("other")
    bucket = when(in_core, n_outer + pmod(key_hash, n_core)).otherwise(
        pmod(key_hash, n_outer)
    )
    n_partner_buckets = when(in_core, n_outer).otherwise(n_outer + n_core)
    tile = xxhash64(
        group_col, least(bucket, other_bucket), greatest(bucket, other_bucket)
    ).alias("tile")
    return (
        df.where(n_outer > 0)
        .withColumn("other", explode(sequence(lit(0), n_partner_buckets - 1)))
        .select(
            tile,
            signum(bucket - other_bucket).cast("int").alias("side"),
            "text_key",
            *columns
        )
        .repartition(get_shuffle_partitions(df.sparkSession), "tile")
        .sortWithinPartitions("tile", "side")
    )


def partner_ranges(
    groups: np.ndarray, sides: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and count of the later entries to compare with each entry.

    Entries must be sorted by group and side.
    """
    groups = np.cumsum(is_run_start(groups))
    group_side_keys = 3 * groups + sides
    starts = np.where(
        sides == 0,
        np.arange(len(sides)) + 1,
        np.searchsorted(group_side_keys, group_side_keys, side="right"),
    )
    return starts, np.searchsorted(groups, groups, side="right") - starts
