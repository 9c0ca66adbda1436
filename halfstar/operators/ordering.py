"""Exact ranks and quantiles without a single-partition sort."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import accumulate
from math import ceil, floor

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from halfstar.session import create_local_dataframe
from halfstar.sources.scratch import stage

_MAX_BUCKETS_PER_PASS = 2**17
_MAX_BUCKETS_PER_RANGE = 2**12
# Once the candidates shrink below this fraction, they are staged and later passes read the staged copy.
_STAGING_THRESHOLD = 1 / 8
# monotonically_increasing_id() stores the row number in this many low bits and the partition id above them.
_ROW_BITS = 33


@dataclass(frozen=True)
class RankedValue:
    """A value, the number of rows below it, and the number of rows at or below it."""

    value: float
    below: int
    through: int


@dataclass
class RankSelection:
    """A group's row count and its values at the requested 1-based ranks."""

    n_rows: int = 0
    at: dict[int, RankedValue] = field(default_factory=dict)

    def quantile(self, p: Fraction) -> float:
        """Interpolate between the values at `quantile_ranks(n_rows, [p])`."""
        position = 1 + (self.n_rows - 1) * p
        lower = self.at[floor(position)].value
        upper = self.at[ceil(position)].value
        return lower + float(position % 1) * (upper - lower)


def quantile_ranks(n_rows: int, probabilities: Iterable[Fraction]) -> list[int]:
    """Return the floor and ceiling of position 1 + (n - 1) * p for each probability p."""
    return [
        round_fn(1 + (n_rows - 1) * p)
        for p in probabilities
        for round_fn in (floor, ceil)
    ]


@dataclass
class _CandidateRange:
    """A range of a group's values that is known to contain some of the requested ranks."""

    group: int
    low: float
    high: float
    below: int
    n_rows: int
    ranks: list[int]


def _assign_bucket(
    value: Column, low: Column | float, high: Column | float, buckets: int
) -> Column:
    """Assign values to equal-width buckets, with underflow and overflow buckets for out-of-range values."""
    return F.floor(
        least(
            greatest((value - low) / (high - low) * buckets, lit(-1.0)),
            lit(float(buckets)),
        )
    )


def _collect_histograms(
    df: DataFrame, group_column: str, bucket: Column
) -> Iterable[tuple[int, pd.DataFrame]]:
    bucket_stats = df.groupBy(group_column, bucket.alias("bucket")).agg(
        count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    return (
        bucket_stats.drop("bucket")
        .toArrow()
        .to_pandas()
        .sort_values("low")
        .groupby(group_column)
    )


def _narrow_ranges(
    group: int, n_below: int, ranks: Sequence[int], buckets: pd.DataFrame
) -> list[_CandidateRange]:
    """Return a candidate range for each histogram bucket that contains a requested rank."""
    counts, low, high = (buckets[name].to_numpy() for name in ("n", "low", "high"))
    cumulative_counts = n_below + np.cumsum(counts)
    ranges: dict[int, _CandidateRange] = {}
    for rank, i in zip(ranks, np.searchsorted(cumulative_counts, ranks), strict=True):
        candidate = _CandidateRange(
            group,
            low[i].item(),
            high[i].item(),
            int(cumulative_counts[i] - counts[i]),
            int(counts[i]),
            [],
        )
        ranges.setdefault(i, candidate).ranks.append(rank)
    return list(ranges.values())


def _resolve_ranges(
    ranges: Sequence[_CandidateRange], selections: dict[int, RankSelection]
) -> list[_CandidateRange]:
    """Record single-value ranges in `selections` and return the unresolved ranges."""
    for candidate in ranges:
        if candidate.low == candidate.high:
            ranked_value = RankedValue(
                candidate.low, candidate.below, candidate.below + candidate.n_rows
            )
            selections[candidate.group].at.update(
                dict.fromkeys(candidate.ranks, ranked_value)
            )
    return [candidate for candidate in ranges if candidate.low != candidate.high]


def select_ranks_by(
    df: DataFrame,
    group: Column,
    value: Column,
    get_ranks: Callable[[int], Iterable[int]],
    bounds: tuple[float, float],
    buckets: int = 1024,
) -> dict[int, RankSelection]:
    """Find the exact values at the requested ranks in each of a small number of integer-keyed groups.

    `get_ranks` maps a group's row count to the requested ranks. Each pass counts rows per bucket and
    keeps only the buckets that contain a requested rank, until each holds a single value. Only the
    histograms are shuffled and collected, and their size is bounded. `bounds` is the initial search
    range: a good estimate saves passes, and a bad one does not affect the result.
    """
    spark = df.sparkSession
    low, high = map(float, bounds)
    candidates = df.select(group.cast("int").alias("group"), value.alias("value"))
    candidates = candidates.withColumn(
        "coarse", _assign_bucket(col("value"), low, high, buckets)
    )
    value_type = candidates.schema["value"].dataType.simpleString()

    selections: dict[int, RankSelection] = {}
    ranges: list[_CandidateRange] = []
    for key, histogram in _collect_histograms(candidates, "group", col("coarse")):
        selection = selections[int(key)] = RankSelection(int(histogram["n"].sum()))
        ranges += _narrow_ranges(
            int(key), 0, sorted(set(get_ranks(selection.n_rows))), histogram
        )

    n_candidates = sum(selection.n_rows for selection in selections.values())
    while unresolved := _resolve_ranges(ranges, selections):
        buckets_per_range = min(
            _MAX_BUCKETS_PER_RANGE, max(2, _MAX_BUCKETS_PER_PASS // len(unresolved))
        )
        ranges_df = create_local_dataframe(
            spark,
            [
                (i, r.group, r.low, r.high, r.n_rows <= buckets_per_range)
                for i, r in enumerate(unresolved)
            ],
            f"span int, group int, first {value_type}, last {value_type}, is_small boolean",
        ).withColumn("coarse", _assign_bucket(col("first"), low, high, buckets))
        in_range_df = candidates.join(broadcast(ranges_df), ["group", "coarse"]).where(
            "value BETWEEN first AND last"
        )
        range_sizes = [r.n_rows for r in unresolved]
        if (
            max(range_sizes) > buckets_per_range
            and sum(range_sizes) < _STAGING_THRESHOLD * n_candidates
        ):
            in_range_df = stage(in_range_df.hint("rebalance"))
            n_candidates = sum(range_sizes)
            candidates = in_range_df.select(*candidates.columns)
        # In a small range, each distinct value gets its own bucket, so this pass resolves the range.
        bucket = when(col("is_small"), col("value")).otherwise(
            _assign_bucket(col("value"), col("first"), col("last"), buckets_per_range)
        )
        ranges = []
        for i, histogram in _collect_histograms(in_range_df, "span", bucket):
            ranges += _narrow_ranges(
                unresolved[i].group, unresolved[i].below, unresolved[i].ranks, histogram
            )
    return selections


def select_ranks(
    df: DataFrame,
    value: Column,
    get_ranks: Callable[[int], Iterable[int]],
    bounds: tuple[float, float],
    buckets: int = 1024,
) -> RankSelection:
    """Run `select_ranks_by` with all rows in a single group."""
    return select_ranks_by(df, lit(0), value, get_ranks, bounds, buckets).get(
        0, RankSelection()
    )


def exact_quantiles(
    df: DataFrame,
    value: Column,
    probabilities: Sequence[Fraction],
    bounds: tuple[float, float],
) -> tuple[int, list[float]]:
    """Return the row count and the linearly interpolated quantiles (an empty list if `df` is empty)."""
    selection = select_ranks(
        df,
        value,
        lambda n: quantile_ranks(n, probabilities),
        bounds,
        buckets=256 * len(probabilities),
    )
    return selection.n_rows, [
        selection.quantile(p) for p in probabilities if selection.n_rows
    ]


def with_global_rank(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a 1-based global row number as the bigint column `place`. `order_by` must be a total order.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the sizes of
    the preceding partitions. Only the partition sizes are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = stage(sorted_df.withColumn("_id", monotonically_increasing_id()))
    numbered = numbered.withColumn("_range", shiftright("_id", _ROW_BITS))
    partition_sizes = dict(sorted(numbered.groupBy("_range").count().collect()))
    start_ranks = zip(
        partition_sizes, accumulate(partition_sizes.values(), initial=1), strict=False
    )
    offsets = create_local_dataframe(
        df.sparkSession, start_ranks, "_range bigint, _start bigint"
    )
    rank = col("_start") + col("_id") % 2**_ROW_BITS
    return numbered.join(broadcast(offsets), "_range").select(
        rank.alias("place"), *df.columns
    )


def take_top_k(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Fetch the first `k` rows in a total order, with a 1-based rank as `place`. Each task emits at most `k` rows."""
    top_rows = enumerate(df.orderBy(*order_by).limit(k).collect(), start=1)
    schema = StructType([StructField("place", IntegerType()), *df.schema])
    return create_local_dataframe(
        df.sparkSession, [(rank, *row) for rank, row in top_rows], schema
    )
