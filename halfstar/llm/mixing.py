"""Mix sources to target weights by systematic sampling.

Each document in a source is assigned a consecutive interval whose length is its expected number of
copies, and all intervals are shifted by one random offset. A document is emitted once for each integer
in its interval, so its copy count is its expectation rounded down or up. Because documents are sorted
by size, the sampled word count of a source differs from its target by less than its longest document.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    md5,
    pmod,
    regexp_count,
    sequence,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from halfstar.llm.corpus import WORD_PATTERN, packed, sanitized_text
from halfstar.llm.prefix_sums import with_prefix_sum
from halfstar.operators.joins import Keyed, join_lookups
from halfstar.operators.ordering import with_global_rank
from halfstar.sources.scratch import stage

# Expected copies are summed in fixed point (multiples of 1 / WEIGHT_UNITS), so sums do not depend on partitioning.
WEIGHT_UNITS = 2**24

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The `None` key matches documents with a null source."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("weights cannot be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(float(default))))

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    if not weights or min(weights) < 0:
        raise ValueError("give at least one weight, and no negative one")

    def add_weights(sources: DataFrame) -> DataFrame:
        index = ((col("place") - 1) % len(weights)).cast("int")
        ranked = with_global_rank(sources, asc_nulls_last("source"))
        return ranked.withColumn(
            "weight", get(lit([float(weight) for weight in weights]), index)
        ).drop("place")

    return add_weights


@dataclass(frozen=True)
class MixResult:
    """The result of mixing the rows of `corpus`.

    `sources` has `source`, `source_size`, `weight` and `target`. `draws` has one row per input row:
    `doc_id`, `row_key`, its `size` in words, its source's `source_size` and `target`, and `copies`.
    """

    corpus: DataFrame
    sources: DataFrame
    draws: DataFrame

    def documents(self) -> DataFrame:
        """Return each input row, unchanged, once per sampled copy. This is the only step that shuffles text."""
        unique_rows = packed(self.corpus, _row_key()).dropDuplicates(["row_key"])
        sampled = self.draws.where(col("copies") > 0).select("row_key", "copies")
        joined = join_lookups(sampled, Keyed.large(unique_rows, "row_key"), how="inner")
        return joined.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _row_key() -> Column:
    """Return a 128-bit hash of the whole row. Rows with the same hash are interchangeable duplicates."""
    return unhex(md5(to_json(struct("*")))).alias("row_key")


def _source_key() -> Column:
    """Return a non-null join key derived from `source`."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "source_key"
    )


def _allocate_budget(
    sources: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess from capped sources until none exceeds its cap."""
    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_repeats)
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight > cap
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(size),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * words_per_weight, cap))
        words_per_weight = max(
            words_per_weight,
            (budget * total_words - (capped_words or 0)) / uncapped_weight,
        )
        prev_n_capped = n_capped


def mix_sources(
    documents: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> MixResult:
    """Sample `budget` times the corpus word count, allocated across `source` values by weight.

    Each source is capped at `max_repeats` times its own word count. Null is treated as a separate source.
    A null or empty text has size 0 and is sampled like any other, but a source with no words at all is
    excluded. Duplicate rows are sampled separately, and a seeded hash breaks ties between rows of equal
    size. The sample depends on `seed` and the rows, not on their order or partitioning. Documents are
    never split, however long, and empty input produces an empty result.
    """
    if budget < 0 or max_repeats < 0:
        raise ValueError("budget and max_repeats cannot be negative")
    size = (
        regexp_count(sanitized_text(), lit(WORD_PATTERN)).cast("bigint").alias("size")
    )
    doc_sizes = stage(
        documents.select(
            "doc_id", _row_key(), col("source").cast("string"), _source_key(), size
        )
    )

    source_sizes = stage(
        doc_sizes.groupBy("source", "source_key").agg(
            F.sum("size").alias("source_size")
        )
    )
    sources = _allocate_budget(stage(weighting(source_sizes)), budget, max_repeats)
    expected = zeroifnull(
        F.round(try_divide("target", "source_size") * WEIGHT_UNITS)
    ).cast("bigint")
    rates = sources.select(
        "source_key", "source_size", "target", expected.alias("expected")
    )

    with_rates = join_lookups(doc_sizes.drop("source"), Keyed(rates, "source_key"))
    intervals = with_prefix_sum(
        with_rates, "expected", "source_key", "size", xxhash64(lit(seed), "row_key")
    )
    offset = pmod(xxhash64(lit(seed), "source_key"), lit(WEIGHT_UNITS))
    shifts = stage(
        intervals.groupBy("source_key").agg(
            (offset - F.min("sum_before")).alias("shift")
        )
    )
    fractional_start = (col("sum_before") + col("shift")) % WEIGHT_UNITS
    copies = (
        floor((fractional_start + col("expected")) / WEIGHT_UNITS)
        .cast("int")
        .alias("copies")
    )
    with_shifts = join_lookups(intervals, Keyed(shifts, "source_key"))
    draws = with_shifts.select(
        "doc_id", "row_key", "size", "source_size", "target", copies
    )
    return MixResult(documents, sources.drop("source_key"), draws)
