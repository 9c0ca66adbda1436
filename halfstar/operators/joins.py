"""Skew-resistant joins for tables in which a single key holds a large fraction of the rows.

The numbers of users and items are unbounded, so neither table is assumed to be small. `join_lookups`
broadcasts a table only after checking its size. Above the threshold it uses a shuffle join and salts
the hot keys that would otherwise overload one task. If key popularity is known, the most popular
keys are still broadcast and only the long-tail rows are shuffled.
"""

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from functools import cached_property
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    md5,
    octet_length,
    struct,
    to_json,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from halfstar.functions.ratings import USER_ITEM_KEY
from halfstar.session import create_local_dataframe, get_shuffle_partitions
from halfstar.sources.scratch import stage

BROADCAST_BYTES_SETTING = "spark.halfstar.broadcastBytes"
HOT_KEY_ROWS_SETTING = "spark.halfstar.hotKeyRows"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
DEFAULT_HOT_KEY_ROWS = 50_000

_FIELD_BYTES = 8
_SAMPLED_ROWS_OF_HOT_KEY = 50
# Salt buckets (lanes) are hashed to tasks, so several small ones per task balance better than one large one.
_LANES_PER_TASK = 4
# A heavy key has this many times the rows of a hot key and would take up much of a task by itself.
_HEAVY_OVER_HOT = 10
_ROWS_PER_TASK = 1_000_000
_SUMS_PER_TASK = 48_000_000
_HASHED_BYTES_PER_TASK = 32 * 2**20
# Popular rows get only a fraction of the broadcast threshold because their keys are also broadcast separately.
_POPULAR_SHARE = 1 / 4
_LEVELS_PER_DOUBLING = 8


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes, or a negative value if the session disables broadcasts."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def estimate_table_bytes(n_rows: int, n_columns: int) -> int:
    """Estimate the in-memory size of a table with `n_columns` numeric values per row."""
    return n_rows * (n_columns + 1) * _FIELD_BYTES


def measure_bytes(df: DataFrame) -> int:
    """Measure the in-memory size of a table with a flat schema. Compression makes file sizes a poor proxy."""
    if any(
        isinstance(field.dataType, ArrayType | MapType | StructType)
        for field in df.schema
    ):
        raise TypeError("give max_bytes for a table with nested columns")
    text_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    n_rows, *text_bytes = df.agg(
        count("*"), *(F.sum(octet_length(name)) for name in text_columns)
    ).first()
    return estimate_table_bytes(n_rows, len(df.columns)) + sum(
        size or 0 for size in text_bytes
    )


class Keyed:
    """A lookup table with at most one row per value of `keys`.

    `max_bytes` is a known upper bound on its size. If omitted, the table is scanned once to measure it.
    `n_matches` estimates how many rows will be joined to it, and the `popularity` column holds that count
    per key. Both affect only the join strategy for a table above the broadcast threshold. Its popular rows
    may use `popular_share` of that threshold, which can be raised if the keys are a small part of each row.
    """

    def __init__(
        self,
        df: DataFrame,
        *keys: str,
        max_bytes: int | None = None,
        n_matches: int | None = None,
        popularity: str | None = None,
        popular_share: float = _POPULAR_SHARE,
    ) -> None:
        self.frame = df
        self.keys = list(keys)
        self.n_matches = n_matches
        self._max_bytes = max_bytes
        self._popularity = popularity
        self._popular_share = popular_share

    @classmethod
    def numeric(
        cls,
        df: DataFrame,
        *keys: str,
        max_rows: int,
        n_matches: int | None = None,
        popularity: str | None = None,
    ) -> "Keyed":
        """Wrap an all-numeric table that is known to have at most `max_rows` rows."""
        max_bytes = estimate_table_bytes(max_rows, len(df.columns))
        return cls(
            df, *keys, max_bytes=max_bytes, n_matches=n_matches, popularity=popularity
        )

    @classmethod
    def large(cls, df: DataFrame, *keys: str) -> "Keyed":
        """Wrap a table that is assumed to be large, so it is never measured or broadcast."""
        return cls(df, *keys, max_bytes=sys.maxsize)

    @cached_property
    def n_bytes(self) -> int:
        """Upper bound on the table's in-memory size."""
        return measure_bytes(self.frame) if self._max_bytes is None else self._max_bytes

    @cached_property
    def fits_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        threshold = get_broadcast_threshold(self.frame.sparkSession)
        return threshold >= 0 and self.n_bytes <= threshold

    @cached_property
    def head_and_tail(self) -> "tuple[DataFrame | None, Keyed]":
        """The most popular rows that fit the broadcast budget (or None), and the remaining rows."""
        budget_bytes = self._popular_share * get_broadcast_threshold(
            self.frame.sparkSession
        )
        if self._popularity is None or budget_bytes <= 0:
            return None, self
        level = floor(_LEVELS_PER_DOUBLING * log2(greatest(self._popularity, lit(1))))
        text_columns = (
            field.name
            for field in self.frame.schema
            if isinstance(field.dataType, StringType | BinaryType)
        )
        text_bytes = sum(
            (zeroifnull(octet_length(name)) for name in text_columns), lit(0)
        )
        agg_exprs = count("*"), F.sum(text_bytes), zeroifnull(F.sum(self._popularity))
        levels = sorted(
            self.frame.groupBy(level)
            .agg(*agg_exprs)
            .toDF("level", "n", "text", "matches")
            .collect()
        )[::-1]
        row_bytes = (self.n_bytes - sum(row.text for row in levels)) / max(
            1, sum(row.n for row in levels)
        )
        n_head_levels = sum(
            size <= budget_bytes
            for size in accumulate(row.n * row_bytes + row.text for row in levels)
        )
        if not n_head_levels:
            return None, self
        is_popular = level >= levels[n_head_levels - 1].level
        n_tail_matches = sum(row.matches for row in levels[n_head_levels:])
        tail = Keyed(
            self.frame.where(~is_popular),
            *self.keys,
            max_bytes=self.n_bytes,
            n_matches=n_tail_matches,
        )
        return self.frame.where(is_popular), tail


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(rows: DataFrame, key: str) -> dict[int, int]:
    """Return the estimated row count of each key that has too many rows for a single task.

    Sampling affects only where a key's rows are processed, never whether they are processed.
    """
    heavy_threshold = _HEAVY_OVER_HOT * _get_hot_key_threshold(rows.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_OF_HOT_KEY / heavy_threshold)
    counts = rows.select(key).dropna().sample(fraction, seed=0).groupBy(key).count()
    return {
        value: ceil(n / fraction)
        for value, n in counts.where(
            col("count") > fraction * heavy_threshold
        ).collect()
    }


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot keys of `rows`, including null, with the number of salt buckets for each.

    Sampling and the limit affect only which task a row goes to, never whether it is joined.
    The limit is twice the partition count, so any key beyond it holds at most half an average partition.
    """
    spark = rows.sparkSession
    n_partitions = get_shuffle_partitions(spark)
    hot_threshold = _get_hot_key_threshold(spark)
    fraction = min(1.0, _SAMPLED_ROWS_OF_HOT_KEY / hot_threshold)
    n_tasks = least(
        F.ceil(col("count") / (fraction * hot_threshold)), lit(n_partitions)
    ).cast("int")
    hot_keys_df = (
        rows.select(*(col(key).alias(f"_hot_{key}") for key in keys))
        .sample(fraction, seed=0)
        .groupBy(*(f"_hot_{key}" for key in keys))
        .count()
        .where(n_tasks > 1)
        .withColumn("_lanes", n_tasks * _LANES_PER_TASK)
        .orderBy(desc("count"))
        .limit(2 * n_partitions)
        .drop("count")
    )
    hot_keys = hot_keys_df.collect()
    return (
        create_local_dataframe(spark, hot_keys, hot_keys_df.schema)
        if hot_keys
        else None
    )


@dataclass
class _LazyHotKeys:
    """A table's hot keys, computed on first use and cached."""

    rows: DataFrame
    found: dict[tuple[str, ...], DataFrame | None] = field(default_factory=dict)

    def of(self, keys: tuple[str, ...]) -> DataFrame | None:
        if keys not in self.found:
            self.found[keys] = _find_hot_keys(self.rows, keys)
        return self.found[keys]


_shared_hot_keys: ContextVar[_LazyHotKeys | None] = ContextVar(
    "shared hot keys", default=None
)


@contextmanager
def sharing_hot_keys(whole: DataFrame) -> Iterator[None]:
    """Detect the hot keys of `whole` once and reuse them in a block that joins only subsets of it.

    When nested, the outer context takes precedence because it already covers a larger table.
    """
    token = _shared_hot_keys.set(_shared_hot_keys.get() or _LazyHotKeys(whole))
    try:
        yield
    finally:
        _shared_hot_keys.reset(token)


@dataclass(frozen=True)
class Salting:
    """Salts the hot keys on one side of a join and replicates the other side for each salt value."""

    keys: Sequence[str]
    hot: DataFrame | None
    column: str

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], salt_column: str = "_lane"
    ) -> "Salting":
        """Build a salting strategy for the hot keys of `rows`."""
        hot_keys = _shared_hot_keys.get()
        if hot_keys is None or not set(keys) <= set(hot_keys.rows.columns):
            hot_keys = _LazyHotKeys(rows)
        return cls(keys, hot_keys.of(tuple(keys)), salt_column)

    @property
    def columns(self) -> list[str]:
        """The salt columns to join on in addition to the keys."""
        return [] if self.hot is None else [self.column]

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The salt is a hash of the row's ids and its input partition. Unlike a hash of the row alone,
        this also spreads exact duplicates, and unlike a random salt, it is deterministic across
        task retries.
        """
        hash_inputs = ", ".join(
            [
                "spark_partition_id()",
                *(column for column in USER_ITEM_KEY if column in rows.columns),
            ]
        )
        return self._with_lane(rows, f"pmod(hash({hash_inputs}), coalesce(_lanes, 1))")

    def repartition(self, rows: DataFrame, n_partitions: int) -> DataFrame:
        """Salt the rows with `scatter`, then repartition by key and salt."""
        return self.scatter(rows).repartition(n_partitions, *self.keys, *self.columns)

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        return self._with_lane(rows, "explode(sequence(0, coalesce(_lanes, 1) - 1))")

    def _with_lane(self, rows: DataFrame, salt_expr: str) -> DataFrame:
        if self.hot is None:
            return rows
        join_condition = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in self.keys]
        joined = rows.join(broadcast(self.hot), join_condition, "left")
        return joined.select(*rows.columns, expr(salt_expr).alias(self.column))


def _shuffle_hash_join(
    rows: DataFrame, lookup: Keyed, salting: Salting, how: str
) -> DataFrame:
    join_keys = [*lookup.keys, *salting.columns]
    left = salting.scatter(rows)
    right = salting.replicate(lookup.frame)
    # Without a hint, Spark might still broadcast the lookup table based on its compressed size.
    if lookup.n_matches is None:
        return left.join(right.hint("merge"), join_keys, how).drop(salting.column)
    # A shuffle hash join avoids sorting. Scale the partition count with the data to keep task size bounded.
    n_partitions = ceil(
        max(lookup.n_matches / _ROWS_PER_TASK, lookup.n_bytes / _HASHED_BYTES_PER_TASK)
    )
    if n_partitions > get_shuffle_partitions(rows.sparkSession):
        left = left.repartition(n_partitions, *join_keys)
        right = right.repartition(n_partitions, *join_keys)
    return left.join(right.hint("shuffle_hash"), join_keys, how).drop(salting.column)


def _filter_by_keys(
    rows: DataFrame, head: DataFrame, keys: list[str], how: str
) -> DataFrame:
    return rows.join(broadcast(head.select(*keys)), keys, how)


def _join_large_table(
    rows: DataFrame, lookup: Keyed, salting: Salting, how: str
) -> DataFrame:
    head, tail = lookup.head_and_tail
    if head is None:
        return _shuffle_hash_join(rows, lookup, salting, how)
    tail_joined = _shuffle_hash_join(
        _filter_by_keys(rows, head, lookup.keys, "left_anti"), tail, salting, how
    )
    if how == "left_anti":
        return tail_joined
    return rows.join(
        broadcast(head), lookup.keys, "inner" if how == "left" else how
    ).unionByName(tail_joined)


def join_lookups(rows: DataFrame, *lookups: Keyed, how: str = "left") -> DataFrame:
    """Join `rows` to lookup tables with unique keys. `how` is left, inner, left_semi or left_anti."""
    joined = rows
    for lookup in lookups:
        if lookup.fits_broadcast:
            joined = joined.join(broadcast(lookup.frame), lookup.keys, how)
        else:
            joined = _join_large_table(
                joined, lookup, Salting.of(rows, lookup.keys), how
            )
    input_columns = rows.columns
    return joined.select(
        *input_columns,
        *(column for column in joined.columns if column not in input_columns),
    )


def estimate_num_tasks(spark: SparkSession, n_rows: int, sums_per_row: int = 1) -> int:
    """Estimate the task count needed to use all cores and bound each task's aggregation state."""
    min_tasks = ceil(n_rows * max(1 / _ROWS_PER_TASK, sums_per_row / _SUMS_PER_TASK))
    return max(spark.sparkContext.defaultParallelism, min_tasks)


@dataclass(frozen=True)
class KeyGroup:
    """Either the regular or the heavy keys of a table, for per-key aggregates much wider than the input rows.

    Rows with regular keys are repartitioned by key while still narrow, so later aggregations and joins on
    that key need no shuffle. Rows with one of the few heavy keys are aggregated map-side instead.
    """

    key: str
    has_key: Column
    partitions: int | None

    @classmethod
    def all_of(cls, rows: DataFrame, key: str, n_partitions: int) -> "list[KeyGroup]":
        """Return disjoint groups that together cover every key. Keys must not be null."""
        heavy_keys = find_hot_keys(rows, key)
        if not heavy_keys:
            return [cls(key, lit(True), n_partitions)]
        return [
            cls(key, ~col(key).isin(*heavy_keys), n_partitions),
            cls(key, col(key).isin(*heavy_keys), None),
        ]

    @property
    def is_gathered(self) -> bool:
        """Whether all rows of a key are co-located in one partition."""
        return self.partitions is not None

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self.partitions, self.key) if self.is_gathered else rows

    def rows_of(
        self, rows: DataFrame, lookup: Keyed | None = None, **projections: Column
    ) -> DataFrame:
        """Return the group's rows, left-joined to `lookup` if given. Broadcast joins run after the shuffle.

        Rows joined before the shuffle carry the lookup columns through it. `projections` can replace those
        columns with narrower expressions of the same name.
        """
        group_rows = rows.where(self.has_key)
        return (
            self._arranged(group_rows)
            if lookup is None
            else _join_trimmed_lookup(group_rows, lookup, self._arranged, projections)
        )

    def join(
        self,
        rows: DataFrame,
        aggregates: DataFrame,
        on: str | Column,
        how: str = "inner",
    ) -> DataFrame:
        """Join two DataFrames derived from `rows_of`, where `aggregates` has only a few rows per key."""
        return rows.join(
            aggregates.hint("shuffle_hash" if self.is_gathered else "broadcast"),
            on,
            how,
        )


def _join_trimmed_lookup(
    rows: DataFrame,
    lookup: Keyed,
    shuffle: Callable[[DataFrame], DataFrame],
    projections: Mapping[str, Column],
) -> DataFrame:
    if lookup.fits_broadcast:
        return join_lookups(shuffle(rows), lookup)
    head, tail = lookup.head_and_tail
    if head is None:
        return shuffle(join_lookups(rows, lookup).withColumns(projections))
    tail_joined = _shuffle_hash_join(
        _filter_by_keys(rows, head, lookup.keys, "left_anti"),
        tail,
        Salting.of(rows, lookup.keys),
        "left",
    )
    head_rows = _filter_by_keys(rows, head, lookup.keys, "left_semi")
    shuffled = shuffle(
        tail_joined.withColumns(projections).unionByName(
            head_rows, allowMissingColumns=True
        )
    )
    head_aliases = {
        name: f"_popular_{name}" for name in head.columns if name not in lookup.keys
    }
    joined = shuffled.join(
        broadcast(head.withColumnsRenamed(head_aliases)), lookup.keys, "left"
    )
    return joined.withColumns(
        {name: coalesce(name, alias) for name, alias in head_aliases.items()}
    ).drop(*head_aliases.values())


def anti_join_by_key(incoming: DataFrame, existing: DataFrame, *keys: str) -> DataFrame:
    """Return incoming rows whose keys are not in `existing`. For a small batch, `existing` is scanned, not shuffled."""
    incoming_keys = Keyed(incoming.select(*keys).distinct(), *keys)
    matched_keys = stage(
        join_lookups(existing.select(*keys), incoming_keys, how="left_semi").distinct()
    )
    return join_lookups(incoming, Keyed(matched_keys, *keys), how="left_anti")


def anti_join_by_row(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Like `anti_join_by_key`, but compare entire rows using null-safe equality."""
    digest = md5(to_json(struct(*existing.columns))).alias("_digest")
    return anti_join_by_key(
        incoming.select(*existing.columns, digest), existing.select(digest), "_digest"
    ).drop("_digest")


def skew_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join two DataFrames, salting keys that are hot on either or both sides."""
    left_salting = Salting.of(left, keys, "_left_lane")
    right_salting = Salting.of(right, keys, "_right_lane")
    return (
        right_salting.replicate(left_salting.scatter(left))
        .join(
            left_salting.replicate(right_salting.scatter(right)),
            [*keys, *left_salting.columns, *right_salting.columns],
        )
        .drop(left_salting.column, right_salting.column)
    )
