"""Reproducible stratified holdout splits of valid ratings.

Ratings are stratified into bands by quartile. Within a band, rows are ordered by the MD5 of
`seed:user_id:item_id:ts:floor(2 * rating)` and then by rating, and the first ceil(share * n) are
sampled. Any engine with MD5 can reproduce the sample, regardless of row order and partitioning.

Bands are never actually sorted. The leading digits of the digest serve as a numeric sort key,
histograms locate the cutoff key, and sampling becomes a plain filter. Large tables store only
truncated sort keys, and the few rows tied at the cutoff are ordered by their full digests.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    concat_ws,
    conv,
    floor,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    posexplode,
    substring,
    when,
    xxhash64,
)

from halfstar.functions.ratings import USER_ITEM_KEY, RATING_COLUMNS
from halfstar.operators.joins import Keyed, Salting, join_lookups, sharing_hot_keys
from halfstar.operators.ordering import (
    RankedValue,
    exact_quantiles,
    select_ranks,
    select_ranks_by,
)
from halfstar.session import run_concurrently
from halfstar.settings import RATING_SCALE, TEST_HOLDOUT, VALIDATION_HOLDOUT, Draw
from halfstar.sources.scratch import stage, stage_compact

# Thirteen hex digits are 52 bits, which a double can represent exactly.
_TICKET_DIGITS = 13
_TICKETS = 16**_TICKET_DIGITS
# A truncated sort key is rounded down to its first three hex digits, so it takes 12 bits on disk.
_SHORT_TICKET_STEP = _TICKETS // 16**3
# Sort keys are uniform, so the cutoff search starts within _LIKELY_ERROR / sqrt(n) of the sampling fraction.
_LIKELY_ERROR = 5
_LIKELY_BUCKETS = 2**15
_SMALL_INPUT_ROWS_PER_CORE = 250_000


@dataclass(frozen=True)
class Bands:
    """Rating strata for a table of `n_rows` ratings."""

    cuts: tuple[float, ...]
    n_rows: int

    @classmethod
    def of(cls, ratings: DataFrame) -> "Bands":
        """Build bands from the distinct quartiles strictly between the minimum and maximum rating."""
        probabilities = [Fraction(quartile, 4) for quartile in range(5)]
        n_rows, edges = exact_quantiles(
            ratings, col("rating"), probabilities, RATING_SCALE
        )
        return cls(tuple(sorted(set(edges))[1:-1]), n_rows)

    def choose(self, expr_for_band: Callable[[int], Column]) -> Column:
        """Build a CASE expression that evaluates `expr_for_band` for each row's band. Upper bounds are inclusive."""
        case_expr = expr_for_band(len(self.cuts))
        for band, upper_bound in reversed(list(enumerate(self.cuts))):
            case_expr = when(
                col("rating") <= upper_bound, expr_for_band(band)
            ).otherwise(case_expr)
        return case_expr

    def band(self) -> Column:
        """Return each row's zero-based band index."""
        return self.choose(lit)


def _digest_part(seed: int, index: int) -> Column:
    """Return the chunk of hex digits at `index` in a row's MD5 digest, as a bigint."""
    digest = md5(
        concat_ws(":", lit(seed), "user_id", "item_id", "ts", floor(2 * col("rating")))
    )
    return conv(
        substring(digest, 1 + index * _TICKET_DIGITS, _TICKET_DIGITS), 16, 10
    ).cast("bigint")


def _sort_key_column(seed: int) -> str:
    return f"_ticket_{seed}"


def _issue_tickets(ratings: DataFrame, n_rows: int, draws: Sequence[Draw]) -> DataFrame:
    """Stage the rows with one sort key per seed and a row id that distinguishes exact duplicates."""
    cores = ratings.sparkSession.sparkContext.defaultParallelism
    sort_keys = {
        _sort_key_column(draw.seed): _digest_part(draw.seed, 0) for draw in draws
    }
    if n_rows < cores * _SMALL_INPUT_ROWS_PER_CORE:
        # Hashing is the expensive step, and a small input has too few partitions to parallelize it.
        # Partitioning by user lets later aggregations combine rows map-side before the shuffle.
        salting = Salting.of(ratings, ["user_id"])
        ratings = salting.repartition(ratings, cores).drop(salting.column)
    else:
        sort_keys = {
            name: sort_key.bitwiseAND(-_SHORT_TICKET_STEP)
            for name, sort_key in sort_keys.items()
        }
    return stage_compact(
        ratings.withColumns({**sort_keys, "_row_id": monotonically_increasing_id()})
    )


def _is_within_rank(
    rows: DataFrame,
    key: Column,
    cutoff: RankedValue,
    rank: int,
    tie_breakers: Sequence[Column],
) -> Column:
    """Return a predicate matching the first `rank` rows, where `cutoff` is the value of `key` at that rank."""
    if cutoff.through == rank:
        return key <= cutoff.value
    tied_df = rows.where(key == cutoff.value)
    n_needed = rank - cutoff.below
    ranges = tied_df.agg(
        *(array(F.min(column), F.max(column)) for column in tie_breakers)
    ).first()
    next_index = next(index for index, (low, high) in enumerate(ranges) if low < high)
    next_key, *remaining_keys = tie_breakers[next_index:]
    next_cutoff = select_ranks(
        tied_df, next_key, lambda _: [n_needed], ranges[next_index]
    ).at[n_needed]
    return when(
        key == cutoff.value,
        _is_within_rank(tied_df, next_key, next_cutoff, n_needed, remaining_keys),
    ).otherwise(key < cutoff.value)


def _is_sampled(ticketed: DataFrame, bands: Bands, draw: Draw) -> Column:
    band, sort_key = bands.band(), col(_sort_key_column(draw.seed))

    def find_cutoffs(
        key: Column, *expected_range: float
    ) -> tuple[dict[int, tuple[int, RankedValue]], list[int]]:
        """Return each band's sample size and cutoff, plus the cutoff keys that unsampled rows also have."""
        selections = select_ranks_by(
            ticketed,
            band,
            key,
            lambda n: [ceil(n * draw.share)],
            expected_range,
            _LIKELY_BUCKETS,
        )
        cutoffs = {
            band_id: entry
            for band_id, selection in selections.items()
            for entry in selection.at.items()
        }
        return cutoffs, [
            cutoff.value
            for sample_size, cutoff in cutoffs.values()
            if cutoff.through != sample_size
        ]

    expected_cutoff = draw.share * _TICKETS
    margin = _LIKELY_ERROR / sqrt(bands.n_rows + 1) * _TICKETS + _SHORT_TICKET_STEP
    cutoffs, tied_keys = find_cutoffs(
        sort_key, expected_cutoff - margin, expected_cutoff + margin
    )
    if truncated_keys := [
        value for value in tied_keys if value % _SHORT_TICKET_STEP == 0
    ]:
        sort_key = when(
            sort_key.isin(truncated_keys), _digest_part(draw.seed, 0)
        ).otherwise(sort_key)
        cutoffs, tied_keys = find_cutoffs(
            sort_key, min(truncated_keys), max(truncated_keys) + _SHORT_TICKET_STEP
        )
    if not tied_keys:
        return sort_key <= bands.choose(
            lambda band_id: lit(cutoffs[band_id][1].value if band_id in cutoffs else -1)
        )
    tie_breakers = (
        _digest_part(draw.seed, 1),
        _digest_part(draw.seed, 2),
        col("rating"),
        col("_row_id"),
    )

    def is_in_band_sample(band_id: int) -> Column:
        if band_id not in cutoffs:
            return lit(False)
        sample_size, cutoff = cutoffs[band_id]
        return _is_within_rank(
            ticketed.where(band == band_id), sort_key, cutoff, sample_size, tie_breakers
        )

    return bands.choose(is_in_band_sample)


def flag_holdouts(ratings: DataFrame, **draws: Draw) -> DataFrame:
    """Add `band` and, for each named holdout, a boolean column that flags its sampled rows."""
    bands = Bands.of(ratings)
    ticketed = _issue_tickets(ratings, bands.n_rows, list(draws.values()))
    flags = run_concurrently(
        ratings.sparkSession,
        *(partial(_is_sampled, ticketed, bands, spec) for spec in draws.values()),
    )
    flag_columns = [flag.alias(name) for name, flag in zip(draws, flags, strict=True)]
    return ticketed.select(*ratings.columns, bands.band().alias("band"), *flag_columns)


def flag_approximate_holdout(
    ratings: DataFrame, draw: Draw = VALIDATION_HOLDOUT
) -> DataFrame:
    """Add `band` and `is_holdout`, a seeded hash-based Bernoulli sample of distinct rows. Nothing is staged."""
    hash_bucket = pmod(
        xxhash64(lit(draw.seed), *RATING_COLUMNS), lit(draw.share.denominator)
    )
    return ratings.withColumns(
        {
            "band": Bands.of(ratings).band(),
            "is_holdout": hash_bucket < draw.share.numerator,
        }
    )


@dataclass(frozen=True)
class Holdout:
    """The three subsets produced by a holdout split.

    `undrawn` holds the unsampled rows, and `known` the sampled rows whose user and item both appear
    in `undrawn`. `cold` holds the remaining cold-start rows, which a model fitted on `undrawn` cannot score.
    """

    undrawn: DataFrame
    known: DataFrame
    cold: DataFrame

    def select(self, columns: Sequence[str]) -> "Holdout":
        """Project each subset to the given columns."""
        return Holdout(
            *(df.select(*columns) for df in (self.undrawn, self.known, self.cold))
        )

    def training(self) -> DataFrame:
        """Return the union of the unsampled and cold-start rows."""
        return self.undrawn.unionByName(self.cold)


def _build_holdout(ticketed: DataFrame, bands: Bands, draw: Draw) -> Holdout:
    is_sampled = _is_sampled(ticketed, bands, draw)
    exploded_ids = ticketed.select(
        posexplode(array(*USER_ITEM_KEY)).alias("key", "id"),
        is_sampled.alias("is_drawn"),
    )
    cold_ids = stage(
        exploded_ids.groupBy("key", "id")
        .agg(bool_and("is_drawn").alias("is_cold"))
        .where("is_cold")
    )
    n_cold = cold_ids.count()

    def build_cold_id_lookup(key: str) -> Keyed:
        ids = (
            cold_ids.where(col("key") == USER_ITEM_KEY.index(key))
            .drop("key")
            .toDF(key, f"_cold_{key}")
        )
        return Keyed.numeric(ids, key, max_rows=n_cold)

    flagged_df = join_lookups(
        ticketed.where(is_sampled), *map(build_cold_id_lookup, USER_ITEM_KEY)
    )
    is_cold = coalesce(*(f"_cold_{key}" for key in USER_ITEM_KEY), lit(False))
    sampled_df = stage_compact(
        flagged_df.select(*ticketed.columns, is_cold.alias("_cold"))
    )
    return Holdout(
        ticketed.where(~is_sampled),
        sampled_df.where("NOT _cold"),
        sampled_df.where("_cold"),
    ).select(ticketed.columns)


def split_holdout(ratings: DataFrame, draw: Draw) -> Holdout:
    """Sample one holdout and separate its scorable rows from its cold-start rows."""
    bands = Bands.of(ratings)
    with sharing_hot_keys(ratings):
        return _build_holdout(
            _issue_tickets(ratings, bands.n_rows, [draw]), bands, draw
        ).select(ratings.columns)


@dataclass(frozen=True)
class Datasets:
    """The study's data splits. `dev` is everything but `validation`: the union of `train`, `test` and `dropped`."""

    dev: DataFrame
    validation: DataFrame
    train: DataFrame
    test: DataFrame
    dropped: DataFrame


def split_datasets(
    ratings: DataFrame,
    validation_spec: Draw = VALIDATION_HOLDOUT,
    test_spec: Draw = TEST_HOLDOUT,
) -> Datasets:
    """Sample the validation set, then re-stratify the remaining rows and sample the test set.

    Cold-start rows from the validation sample go back to `dev`; those from the test sample are dropped.
    """
    bands = Bands.of(ratings)
    with sharing_hot_keys(ratings):
        validation_split = _build_holdout(
            _issue_tickets(ratings, bands.n_rows, [validation_spec, test_spec]),
            bands,
            validation_spec,
        )
        dev = validation_split.training()
        test_split = _build_holdout(dev, Bands.of(dev), test_spec).select(
            ratings.columns
        )
    validation_split = validation_split.select(ratings.columns)
    return Datasets(
        validation_split.training(),
        validation_split.known,
        test_split.undrawn,
        test_split.known,
        test_split.cold,
    )
