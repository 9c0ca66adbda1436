"""Detect periodic runs (consecutive repeats of a word sequence) and collapse each to a single period.

Every word in a run occurs in it at least `min_repeats` times. A word that occurs less often in a
segment cannot be part of a run, so the segment is split at that word. More words become rare in the
shorter segments, so splitting repeats until convergence. This prunes ordinary prose.

The remaining segments are scanned at each lag. A run always covers a full block of a grid whose block
width grows with the lag, so a segment of n words takes O(n log n) block comparisons. Hashes are only a
prefilter: words are always compared before a run is reported. No shuffle is required.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.llm.arrays import (
    Words,
    build_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    is_run_start,
    build_string_array,
    rebatch_by_text_size,
    utf8_bytes,
)
from halfstar.llm.corpus import select_text_batches

_RUN = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
_RESULT = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "runs": pa.list_(_RUN),
        "collapsed": pa.string(),
    }
)

# Maximum number of vectorized splitting rounds. A text such as "1 2 3 2 3 4 3 4 5" loses only
# a few words per round, so segments that have not converged by then are split individually.
_SHARED_ROUNDS = 24
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_IS_WORD_BYTE = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)])


@dataclass(frozen=True)
class PeriodicRunRule:
    """Thresholds for a run: at least `min_words` words and at least `min_repeats` full periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_words < 1 or self.min_repeats < 3:
            raise ValueError("need min_words >= 1 and min_repeats >= 3")

    def shortest(self, periods: np.ndarray) -> np.ndarray:
        """Return the minimum run length for each period."""
        return np.maximum(self.min_words, self.min_repeats * periods)


def _split_segment(ids: list[int], rule: PeriodicRunRule) -> Iterator[tuple[int, int]]:
    """Split one segment at rare words until convergence, yielding the start and length of each subsegment.

    Searching from both ends and recounting only the shorter side keeps this O(n log n) at any recursion depth.
    """
    stack = [(0, len(ids))]
    while stack:
        start, end = stack.pop()
        counts, n_checked = Counter(ids[start:end]), 0
        while n_checked < end - start:
            from_end, distance = n_checked % 2, n_checked // 2
            pos = end - 1 - distance if from_end else start + distance
            n_checked = n_checked + 1
            if counts[ids[pos]] < rule.min_repeats:
                counts.subtract(ids[pos:end] if from_end else ids[start : pos + 1])
                sides = [(start, pos), (pos + 1, end)]
                shorter_side, (start, end), n_checked = (
                    sides[from_end],
                    sides[not from_end],
                    0,
                )
                if distance >= rule.min_words:
                    stack.append(shorter_side)
        if end - start >= rule.min_words:
            yield start, end - start


def split_at_rare_words(
    words: Words, rule: PeriodicRunRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of segments that may contain a run, indexed into the flattened word array."""
    starts = words.offsets[:-1]
    lengths = words.counts
    converged = []
    for _ in range(_SHARED_ROUNDS):
        positions = concat_ranges(starts, lengths)
        segment_ids = lengths_to_segment_ids(lengths)
        segment_word_keys = segment_ids * len(words.vocabulary) + words.ids[positions]
        _, inverse, counts = np.unique(
            segment_word_keys, return_inverse=True, return_counts=True
        )
        is_frequent = counts[inverse] >= rule.min_repeats
        positions = positions[is_frequent]
        segment_ids = segment_ids[is_frequent]

        start_idx = np.flatnonzero(
            is_run_start(segment_ids, positions - np.arange(len(positions)))
        )
        subsegments = np.stack(
            [positions[start_idx], np.diff(start_idx, append=len(positions))]
        )
        is_long = subsegments[1] >= rule.min_words
        is_unchanged = subsegments[1] == lengths[segment_ids[start_idx]]
        converged.append(subsegments[:, is_long & is_unchanged])
        starts, lengths = subsegments[:, is_long & ~is_unchanged]
        if not len(starts):
            break
    for start, length in zip(starts, lengths, strict=True):
        subsegments = _split_segment(words.ids[start : start + length].tolist(), rule)
        converged += ([[start + offset], [n_words]] for offset, n_words in subsegments)
    return tuple(np.concatenate(converged, axis=1))


class _LagScanner:
    """Scans concatenated segments and tracks the runs found so far. Lag bands must be scanned in ascending order."""

    def __init__(
        self, ids: np.ndarray, lengths: np.ndarray, rule: PeriodicRunRule
    ) -> None:
        self.ids = ids
        self.lengths = lengths
        self.bounds = lengths_to_offsets(lengths)
        self.rule = rule
        self.powers = np.cumulative_prod(
            np.full(len(ids), _HASH_BASE), include_initial=True
        )
        self.sums = np.cumulative_sum(
            ids.astype(np.uint64) * self.powers[:-1], include_initial=True
        )
        # For each word, the maximum end position of any known run that starts at or before it.
        self.reach = np.zeros(len(ids), np.int64)

    def _agreement(
        self, starts: np.ndarray, lags: np.ndarray, limits: np.ndarray, step: int
    ) -> np.ndarray:
        """Count the consecutive words from each start, up to its limit, that match the word one lag ahead."""
        n_matched = np.zeros(len(starts), np.int64)
        active = np.flatnonzero(limits > 0)
        stride = 8
        while len(active):
            window_ends = np.minimum(limits[active], n_matched[active] + stride)
            sizes = window_ends - n_matched[active]
            distances = concat_ranges(n_matched[active], sizes)
            positions = np.repeat(starts[active], sizes) + step * distances
            is_match = (
                self.ids[positions]
                == self.ids[positions + np.repeat(lags[active], sizes)]
            )
            stops = np.where(is_match, np.repeat(window_ends, sizes), distances)
            n_matched[active] = np.minimum.reduceat(
                stops, lengths_to_offsets(sizes)[:-1]
            )
            active = active[
                (n_matched[active] == window_ends) & (window_ends < limits[active])
            ]
            stride *= 2
        return n_matched

    def _repeated_blocks(self, min_lag: int) -> np.ndarray:
        """Return the segment, lag, start and width of each block outside known runs that repeats one lag later."""
        n_lags = np.clip(
            self.lengths // self.rule.min_repeats - min_lag + 1, 0, min_lag
        )
        segment, lag = lengths_to_segment_ids(n_lags), concat_ranges(min_lag, n_lags)
        width = (self.rule.shortest(lag) - lag + 1) // 2
        n_blocks = (self.lengths[segment] - lag) // width
        segment, lag, width = (
            np.repeat(values, n_blocks) for values in (segment, lag, width)
        )
        block_start = self.bounds[segment] + concat_ranges(0, n_blocks) * width

        # By the Fine-Wilf theorem, two periods inside a run with a shorter period would only rediscover that run.
        is_new = self.reach[block_start] < block_start + lag + width
        block_hash, lagged_hash = (
            self.sums[start + width] - self.sums[start]
            for start in (block_start, block_start + lag)
        )
        is_candidate = is_new & (block_hash * self.powers[lag] == lagged_hash)
        _, lag, block_start, width = blocks = np.stack(
            [values[is_candidate] for values in (segment, lag, block_start, width)]
        )
        return blocks[:, self._agreement(block_start, lag, width, 1) == width]

    def band(self, min_lag: int) -> np.ndarray:
        """Return the start, length and period of each run with `min_lag <= period < 2 * min_lag`."""
        segment, lag, block_start, width = blocks = self._repeated_blocks(min_lag)
        segment, lag, block_start, _ = blocks[
            :,
            is_run_start(
                segment, lag, block_start - width * np.arange(len(block_start))
            ),
        ]
        start = block_start - self._agreement(
            block_start - 1, lag, block_start - self.bounds[segment], -1
        )
        end = (
            block_start
            + lag
            + self._agreement(
                block_start, lag, self.bounds[segment + 1] - lag - block_start, 1
            )
        )
        is_run = end - start >= self.rule.shortest(lag)
        np.maximum.at(self.reach, start[is_run], end[is_run])
        np.maximum.accumulate(self.reach, out=self.reach)
        return np.stack([start, end - start, lag])[:, is_run]


def _find_runs(words: Words, rule: PeriodicRunRule) -> np.ndarray:
    """Return each run's start in the flattened word array, length and period, sorted by start and period."""
    starts, lengths = split_at_rare_words(words, rule)
    positions = concat_ranges(starts, lengths)
    scanner = _LagScanner(words.ids[positions], lengths, rule)
    n_bands = max(1, int(lengths.max(initial=0) // rule.min_repeats).bit_length())
    runs = np.concatenate([scanner.band(2**band) for band in range(n_bands)], axis=1)
    runs[0] = positions[runs[0]]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _remove_word_ranges(
    texts: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove possibly overlapping word ranges from the texts, along with the whitespace before each removed word."""
    if not len(starts):
        return texts
    data, offsets = utf8_bytes(texts)
    in_word = _IS_WORD_BYTE[data]
    continues_word = np.append(in_word, False)
    continues_word[offsets] = False
    word_ends = 1 + np.flatnonzero(in_word & ~continues_word[1:])
    coverage_deltas = np.zeros(len(data) + 1, np.int32)
    np.add.at(coverage_deltas, word_ends[starts - 1], 1)
    np.add.at(coverage_deltas, word_ends[ends - 1], -1)
    is_dropped = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0
    return build_string_array(
        data[~is_dropped],
        offsets - np.searchsorted(np.flatnonzero(is_dropped), offsets),
    )


def _collapse_runs(
    batches: Iterator[pa.RecordBatch], rule: PeriodicRunRule
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        words = Words.of(batch["text"])
        start, length, period = _find_runs(words, rule)
        run_offsets = np.searchsorted(start, words.offsets)
        local_start = start - np.repeat(words.offsets[:-1], np.diff(run_offsets))
        runs = build_list_array(
            pa.StructArray.from_arrays(
                [local_start, length, period], fields=list(_RUN)
            ),
            run_offsets,
        )
        collapsed = _remove_word_ranges(batch["text"], start + period, start + length)
        yield pa.record_batch(
            [batch["doc_id"], words.counts, runs, collapsed], schema=_RESULT
        )


def collapse_periodic_runs(
    documents: DataFrame, rule: PeriodicRunRule = PeriodicRunRule()
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `runs`, and the text with each run `collapsed` to its first period.

    A run is a maximal span of repeating words that satisfies `rule`. It is described by its `start` word
    index, its `length` and its smallest `period`. Runs may overlap or nest, and are sorted by start and
    then period. Any word that falls after the first period of a run is removed along with the whitespace
    before it. The rest of the text is unchanged.

    Null text is treated as empty and has no runs. IDs may be null, duplicate rows produce duplicate results, and
    empty input produces no rows. Each text is held in memory at about 200 bytes per word and takes O(n log n) time.
    """
    return select_text_batches(documents).mapInArrow(
        partial(_collapse_runs, rule=rule), from_arrow_schema(_RESULT)
    )
