"""Seeded, exact-size sampling without replacement.

A sample is a random set of ranks in an ordering that depends only on row content. It is therefore
independent of partitioning, and duplicate rows are sampled individually, whereas taking the
smallest hashes would select either all duplicates of a row or none.
"""

import random
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    shiftrightunsigned,
    xxhash64,
)

from halfstar.operators.ordering import select_ranks
from halfstar.session import create_local_dataframe
from halfstar.settings import RATING_SCALE, SAMPLE_SIZE, SEED

_BUCKETS_PER_RANK = 32


def _make_rank_sampler(size: int, seed: int) -> Callable[[int], list[int]]:
    if size < 1:
        raise ValueError(f"size must be positive, got {size}")
    return lambda n_rows: random.Random(seed).sample(
        range(1, n_rows + 1), min(size, n_rows)
    )


def sample_rows(df: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    """Sample exactly `size` rows, or return all rows if there are fewer."""
    row_hash = shiftrightunsigned(xxhash64(*df.columns), 1)
    selection = select_ranks(
        df,
        row_hash,
        _make_rank_sampler(size, seed),
        (0, 2**63),
        size * _BUCKETS_PER_RANK,
    )
    offsets_by_hash: dict[float, list[int]] = {}
    for rank, ranked_value in selection.at.items():
        offsets_by_hash.setdefault(ranked_value.value, []).append(
            rank - ranked_value.below
        )
    sampled_hashes = create_local_dataframe(
        df.sparkSession,
        offsets_by_hash.items(),
        "_ticket bigint, _offsets array<bigint>",
    )

    matched = df.withColumn("_ticket", row_hash).join(
        broadcast(sampled_hashes), "_ticket"
    )
    distinct_rows = matched.groupBy(*matched.columns).agg(count("*").alias("_copies"))
    # Different rows can have the same hash, so break ties by column values.
    cumulative_count = F.sum("_copies").over(
        Window.partitionBy("_ticket").orderBy(*df.columns)
    )
    return (
        distinct_rows.withColumn("_through", cumulative_count)
        .withColumn("_offset", explode("_offsets"))
        .where("_offset > _through - _copies AND _offset <= _through")
        .select(*df.columns)
    )


def sample_rating_values(
    ratings: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED
) -> list[float]:
    """Return the ratings of `size` random valid rows in ascending order. Ranking by rating needs only one scan."""
    rank_sampler = _make_rank_sampler(size, seed)
    selection = select_ranks(
        ratings, col("rating"), rank_sampler, RATING_SCALE, size * _BUCKETS_PER_RANK
    )
    return sorted(ranked_value.value for ranked_value in selection.at.values())
