"""Compute exact counts of all frequent phrases in a corpus using a partitioned suffix tree.

The tree is partitioned vertically, as in ERA (Mansour, Allam, Skiadopoulos and Kalnis, VLDB 2011). A prefix
with more suffixes than the per-task budget is extended by one word, with one scan per length, until all
prefixes fit. They are then bin-packed into groups. Each group receives its suffixes, truncated to the maximum
phrase length, builds their subtrees, and counts each phrase by summing the leaves below it. The extended
prefixes form a trunk shared by all groups, so their counts are aggregated across groups.

Words are shuffled as text. Their hashes are used only to partition suffixes and to prune words that are
definitely infrequent, so a hash collision can never change a count.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    desc,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
)
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.llm.arrays import rebatch_by_text_size
from halfstar.llm.corpus import select_text_batches
from halfstar.llm.word_suffixes import Pieces, Suffixes
from halfstar.sources.scratch import stage

UNKNOWN_LANGUAGE = "und"

_BRANCH_SCHEMA = pa.schema(
    {"key": pa.int64(), "lang": pa.string(), "count": pa.int64()}
)
_SLICE_BYTES = 4 * 2**20
_FILTER_BITS_PER_WORD = 32
# These two limit the data collected and sent to tasks: 16 MB for the filter, and 16 MB per prefix length.
_MAX_FILTER_BITS = 2**27
_MAX_LISTED_PREFIXES = 2**20
# Prefixes below this fraction of the budget need no explicit assignment and are hash-partitioned by key.
_LIGHT_PREFIX_FRACTION = 1 / 16


@dataclass(frozen=True)
class PhraseSettings:
    """Settings for counting phrases of up to `max_words` words that occur at least `min_count` times.

    Each group is planned to receive at most `suffix_budget` suffixes, and uses about 200 bytes per suffix.
    """

    max_words: int = 5
    min_count: int = 100
    suffix_budget: int = 1_000_000

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.min_count < 1 or self.suffix_budget < 1:
            raise ValueError(
                "need max_words >= 2, min_count >= 1 and suffix_budget >= 1"
            )


@dataclass(frozen=True)
class _WordFilter:
    """A single-hash Bloom filter of frequent word keys. False positives only cause rare words to be counted too."""

    cells: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame) -> "_WordFilter":
        n_cells = min(
            1 + keys.count() * _FILTER_BITS_PER_WORD // 64, _MAX_FILTER_BITS // 64
        )
        cell_index = pmod(shiftright("key", 6), n_cells)
        bit_mask = expr("shiftleft(1L, int(key & 63))")
        nonzero_cells = (
            keys.groupBy(cell_index.alias("cell"))
            .agg(bit_or(bit_mask).alias("bits"))
            .toArrow()
        )
        cells = np.zeros(n_cells, np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return cls(cells)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        return (self.cells[(keys >> 6) % len(self.cells)] >> (keys & 63) & 1).astype(
            bool
        )


@dataclass(frozen=True)
class PrefixPartitioning:
    """Maps each prefix, identified by its key, to the group that builds its subtree.

    Prefixes in `trunk` have up to `trunk_depth` words and are too frequent for a single group. Prefixes in
    `packed` are assigned to the corresponding entry of `groups`. All others are light prefixes, which are
    hash-partitioned across the groups in `[n_packed, n_groups)`.
    """

    trunk: pd.Index
    trunk_depth: int
    packed: pd.Index
    groups: np.ndarray
    n_packed: int
    n_groups: int

    def groups_of(self, suffixes: Suffixes, salt: int) -> np.ndarray:
        """Return each suffix's group. Suffixes ending in the trunk can go to any group, so are salted to avoid skew."""
        keys, *longer_keys = suffixes.prefix_keys(self.trunk_depth + 1)
        trunk_idx = np.arange(len(keys))
        for level in range(self.trunk_depth):
            trunk_idx = trunk_idx[self.trunk.get_indexer(keys[trunk_idx]) >= 0]
            if level < len(longer_keys):
                keys[trunk_idx] = longer_keys[level][trunk_idx]
        packed_idx = self.packed.get_indexer(keys)
        keys[trunk_idx[suffixes.n_words()[trunk_idx] <= self.trunk_depth]] += salt
        group_ids = self.n_packed + keys % (self.n_groups - self.n_packed)
        group_ids[packed_idx >= 0] = self.groups[packed_idx[packed_idx >= 0]]
        return group_ids.astype(np.int32)

    def is_shared(self, nodes: Suffixes) -> np.ndarray | bool:
        """Return whether each node is in the trunk. All nodes must have the same depth."""
        return (
            nodes.depth <= self.trunk_depth
            and self.trunk.get_indexer(nodes.prefix_keys(nodes.depth)[-1]) >= 0
        )


@dataclass(frozen=True)
class PhraseCounts:
    """Frequent `words` and `phrases` (`lang`, `phrase`, `count`), and per-language `totals` (`lang`, `n_words`)."""

    words: DataFrame
    phrases: DataFrame
    totals: DataFrame
    partitioning: PrefixPartitioning


def _count_branches(
    texts: DataFrame, prefix_length: int = 1, trunk: pd.Index | None = None
) -> DataFrame:
    """Return the suffix `count` by `key` for each prefix of `prefix_length` words that branches off the trunk.

    Rows with a null key hold the total word count for a `lang`.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in map(Pieces.of, rebatch_by_text_size(batches, _SLICE_BYTES)):
            keys, counts = np.unique(
                pieces.branch_keys(prefix_length, trunk), return_counts=True
            )
            yield pa.record_batch(
                [keys, pa.nulls(len(keys)), counts], schema=_BRANCH_SCHEMA
            )
            totals = pieces.words_per_lang()
            yield pa.record_batch(
                [pa.nulls(len(totals)), pieces.langs, totals], schema=_BRANCH_SCHEMA
            )

    partial_counts = texts.mapInArrow(count_batches, from_arrow_schema(_BRANCH_SCHEMA))
    return stage(
        partial_counts.groupBy("key", "lang").agg(F.sum("count").alias("count"))
    )


def bin_pack(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item a group. Each group starts with the largest remaining item and fills up with the smallest."""
    order = np.argsort(sizes, kind="stable")
    groups = np.zeros(len(sizes), np.int64)
    smallest, largest, group = 0, len(sizes) - 1, 0
    while smallest <= largest:
        groups[order[largest]], remaining = group, capacity - sizes[order[largest]]
        while smallest < largest and sizes[order[smallest]] <= remaining:
            groups[order[smallest]], remaining = (
                group,
                remaining - sizes[order[smallest]],
            )
            smallest += 1
        largest, group = largest - 1, group + 1
    return groups


def _plan_partitions(
    texts: DataFrame, word_keys: DataFrame, settings: PhraseSettings
) -> PrefixPartitioning:
    """Extend prefixes until none exceeds the suffix budget, then assign the resulting prefixes to groups."""
    budget = settings.suffix_budget
    trunk = pd.Index([], np.int64)
    trunk_depth = 0
    within_budget = []
    n_light = 0
    prefixes = word_keys
    for length in range(1, settings.max_words + 1):
        if length > 1:
            prefixes = _count_branches(texts, length, trunk).dropna(subset="key")
        heavy_prefixes = prefixes.where(
            col("count") > budget * _LIGHT_PREFIX_FRACTION
        ).orderBy(desc("count"), "key")
        heavy_counts = (
            heavy_prefixes.limit(_MAX_LISTED_PREFIXES)
            .toArrow()
            .to_pandas()
            .groupby("key")["count"]
            .sum()
        )
        n_light += (prefixes.agg(F.sum("count")).first()[0] or 0) - heavy_counts.sum()
        within_budget.append(heavy_counts[heavy_counts <= budget])
        if (heavy_counts <= budget).all():
            break
        trunk = trunk.union(heavy_counts.index[heavy_counts > budget])
        trunk_depth = length
    sizes = pd.concat(within_budget).groupby(level=0).sum()
    groups = bin_pack(sizes.to_numpy(), budget)
    n_packed = int(groups.max(initial=-1)) + 1
    return PrefixPartitioning(
        trunk,
        trunk_depth,
        sizes.index,
        groups,
        n_packed,
        n_packed + max(1, ceil(n_light / budget)),
    )


def _partition_suffixes(
    batches: Iterator[pa.RecordBatch],
    partitioning: PrefixPartitioning,
    depth: int,
    words: _WordFilter,
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
        leaves = Suffixes.of_texts(batch, depth, words).leaves()
        yield leaves.as_parcels(
            partitioning.groups_of(leaves, salt=TaskContext.get().partitionId())
        )


def _count_subtree_phrases(
    batches: Iterator[pa.RecordBatch],
    partitioning: PrefixPartitioning,
    settings: PhraseSettings,
) -> Iterator[pa.RecordBatch]:
    """Build one group's subtrees and yield its frequent phrases, plus partial counts for phrases in the trunk."""
    if suffixes := Suffixes.of_parcels(batches, settings.max_words):
        for nodes in suffixes.leaves().nodes():
            should_emit = (nodes.counts >= settings.min_count) | partitioning.is_shared(
                nodes
            )
            yield nodes.take(np.flatnonzero(should_emit)).as_rows()
    pa.default_memory_pool().release_unused()


def count_phrases(
    documents: DataFrame, settings: PhraseSettings = PhraseSettings()
) -> PhraseCounts:
    """Count the frequent words and phrases for each `lang`, including overlapping occurrences.

    ASCII letters are lowercased, words are split on spaces and tabs, and phrases never span a line break or
    any of `.,;:!?`. A null `lang` becomes `und`, null text is treated as empty, and duplicate rows all count.
    Each text is held in memory in full and processed in linear time.
    """
    lang = coalesce(
        make_valid_utf8(col("lang").cast("string")), lit(UNKNOWN_LANGUAGE)
    ).alias("lang")
    texts = select_text_batches(documents, lang).drop("doc_id")
    word_counts = _count_branches(texts)
    is_frequent = col("count") >= settings.min_count
    totals = stage(
        word_counts.dropna(subset="lang").select("lang", col("count").alias("n_words"))
    )
    word_keys = stage(word_counts.dropna(subset="key").where(is_frequent))
    partitioning = _plan_partitions(texts, word_keys, settings)

    partition_fn = partial(
        _partition_suffixes,
        partitioning=partitioning,
        depth=settings.max_words,
        words=_WordFilter.of(word_keys),
    )
    count_fn = partial(
        _count_subtree_phrases, partitioning=partitioning, settings=settings
    )
    counts = stage(
        texts.mapInArrow(
            partition_fn, "group int, lang string, lines binary, counts array<bigint>"
        )
        .repartitionById(partitioning.n_groups, "group")
        .mapInArrow(count_fn, "lang string, phrase string, count bigint")
        .groupBy("lang", "phrase")
        .agg(F.sum("count").alias("count"))
        .where(is_frequent)
    )
    is_phrase = col("phrase").contains(" ")
    return PhraseCounts(
        counts.where(~is_phrase), counts.where(is_phrase), totals, partitioning
    )
