"""A character n-gram language model over the letters within words."""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2, when

from halfstar.llm.arrays import (
    Words,
    as_numpy,
    lengths_to_offsets,
    rebatch_by_text_size,
)
from halfstar.llm.corpus import select_text_batches
from halfstar.sources.scratch import scratch_scope, stage

NGRAM_ORDER = 4
# Symbol for any non-letter. It resets the model's context.
BOUNDARY = 0
N_CODE_POINTS = sys.maxunicode + 1
MAX_NGRAMS = 500_000

# An n-gram's symbols must fit in one 64-bit integer. Rarer letters beyond this limit map to the unknown symbol.
_MAX_LETTERS = 55_000
_CHAR_BITS = 21
_UNKNOWN_LOG_PROBABILITY = -3.0
# Sentinel that replaces the context of a pruned n-gram. No letter has this code point.
_PRUNED_CONTEXT = sys.maxunicode


def words_to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the words, each word newline-terminated, and the word offsets."""
    joined = "\n".join([*as_numpy(words), ""])
    return np.frombuffer(joined.encode("utf-32-le"), "<i4"), lengths_to_offsets(
        as_numpy(pc.utf8_length(words)) + 1
    )


def build_letter_mask() -> np.ndarray:
    """Return a boolean mask, indexed by code point, that is true for letters."""
    return np.char.isalpha(np.arange(N_CODE_POINTS, dtype="<u4").view("<U1"))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count within-word character 4-grams per batch, packing two characters each into `head` and `tail`."""
    is_letter = build_letter_mask()
    for batch in rebatch_by_text_size(batches):
        words = Words.of(pc.utf8_lower(batch["text"]))
        chars, offsets = words_to_code_points(words.vocabulary)
        letters = (chars * is_letter[chars]).astype(np.int64)
        tails = np.roll(letters, 1) << _CHAR_BITS | letters
        heads = np.roll(tails, 2) * (
            (np.roll(letters, 1) != BOUNDARY) & (np.roll(letters, 2) != BOUNDARY)
        )
        counts = np.repeat(
            np.bincount(words.ids, minlength=len(words.vocabulary)), np.diff(offsets)
        )
        occurrences = pa.table({"head": heads, "tail": tails, "n": counts}).filter(
            tails != BOUNDARY
        )
        totals = occurrences.group_by(["head", "tail"], use_threads=False).aggregate(
            [("n", "sum")]
        )
        yield from totals.rename_columns({"n_sum": "n"}).to_batches()


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram counts. Symbols are ordered as `BOUNDARY`, the `alphabet`, then the unknown symbol."""

    alphabet: np.ndarray
    grams: np.ndarray
    counts: np.ndarray

    @property
    def n_symbols(self) -> int:
        """The alphabet size plus the boundary and unknown symbols."""
        return len(self.alphabet) + 2

    def symbol_table(self) -> np.ndarray:
        """Return a lookup table from code point to symbol."""
        symbols = np.where(build_letter_mask(), self.n_symbols - 1, BOUNDARY).astype(
            np.int32
        )
        symbols[self.alphabet] = 1 + np.arange(len(self.alphabet))
        return symbols

    def expecting(self, prefixes: Sequence[str], weight: float) -> "CharacterModel":
        """Return the model with uniform pseudo-counts for word prefixes, totalling about `weight` times its counts.

        A prefix that ends in a non-letter is a complete word.
        """
        if not prefixes:
            return self
        symbols = self.symbol_table()
        padded = (
            [*[BOUNDARY] * (NGRAM_ORDER - 1), *symbols[[*map(ord, prefix)]]]
            for prefix in prefixes
        )
        ngrams = np.vstack(
            [sliding_window_view(word, NGRAM_ORDER) for word in padded]
        ).astype(self.grams.dtype)
        pseudo_counts = np.full(
            len(ngrams), max(1, round(weight * self.counts.sum() / len(ngrams)))
        )
        return CharacterModel(
            self.alphabet,
            np.hstack([self.grams, ngrams.T]),
            np.append(self.counts, pseudo_counts),
        )

    def log_probabilities(self) -> "LogProbabilities":
        """Return log probabilities indexed by context and next symbol."""
        return LogProbabilities(self)


class _SparseTable:
    """A lookup table over sorted keys that returns a default for missing keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float) -> None:
        self._keys = np.append(keys, np.iinfo(np.int64).max)
        self._values = np.append(values, default).astype(np.float32)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._keys, keys)
        return self._values[np.where(self._keys[indices] == keys, indices, -1)]


class LogProbabilities:
    """Log probabilities indexed by `[context, symbol]`, with interpolated Witten-Bell smoothing.

    A context is encoded as an integer whose digits are its symbols. A boundary after a boundary has log
    probability 0. Only observed n-grams are stored, along with the backoff weight of each context.
    """

    def __init__(self, model: CharacterModel) -> None:
        n = model.n_symbols
        self.shape = (n ** (NGRAM_ORDER - 1), n)
        self._orders = []
        lower_ngrams = np.zeros(1, np.int64)
        probabilities = np.array([1 / n])
        for order in range(1, NGRAM_ORDER + 1):
            ngrams, inverse = np.unique(
                np.ravel_multi_index(model.grams[-order:], (n,) * order),
                return_inverse=True,
            )
            counts = np.bincount(inverse, model.counts)
            contexts, context_idx, n_successors = np.unique(
                ngrams // n, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_idx, counts) + n_successors
            lower_probs = probabilities[
                np.searchsorted(lower_ngrams, ngrams % n ** (order - 1))
            ]
            lower_ngrams = ngrams
            probabilities = (counts + n_successors[context_idx] * lower_probs) / totals[
                context_idx
            ]
            observed = _SparseTable(ngrams, np.log(probabilities), np.nan)
            self._orders.append(
                (
                    n**order,
                    observed,
                    _SparseTable(contexts, np.log(n_successors / totals), 0),
                )
            )

    def __getitem__(self, index: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        (contexts, symbols), n = index, self.shape[1]
        ngrams, inverse = np.unique(
            np.asarray(contexts, np.int64) * n + symbols, return_inverse=True
        )
        log_probs = np.zeros(len(ngrams), np.float32)
        unresolved = np.arange(len(ngrams))
        for modulus, observed, backoff_weights in reversed(self._orders):
            suffixes = ngrams[unresolved] % modulus
            log_terms = observed[suffixes]
            is_missing = np.isnan(log_terms)
            log_terms[is_missing] = backoff_weights[suffixes[is_missing] // n]
            log_probs[unresolved] += log_terms
            unresolved = unresolved[is_missing]
        log_probs[unresolved] -= np.log(n)
        log_probs[ngrams % n == n - 1] = _UNKNOWN_LOG_PROBABILITY
        log_probs[ngrams == BOUNDARY] = 0
        return log_probs[inverse]


def _prune_ngrams(ngram_counts: DataFrame, max_grams: int) -> DataFrame:
    """Keep at most `max_grams` of the most frequent n-grams, and reduce the rest to their last character."""
    count_bin = floor(4 * log2("n"))
    running_total, min_kept_bin = 0, sys.maxsize
    for bin_id, bin_size in sorted(
        ngram_counts.groupBy(count_bin).count().collect(), reverse=True
    ):
        if (running_total := running_total + bin_size) <= max_grams:
            min_kept_bin = bin_id
    is_kept = count_bin >= min_kept_bin
    pruned_high_bits = _PRUNED_CONTEXT << _CHAR_BITS
    head = when(is_kept, col("head")).otherwise(pruned_high_bits + _PRUNED_CONTEXT)
    tail = when(is_kept, col("tail")).otherwise(
        pruned_high_bits + col("tail") % 2**_CHAR_BITS
    )
    return ngram_counts.groupBy(head, tail).sum("n")


def fit_character_model(
    documents: DataFrame, max_grams: int = MAX_NGRAMS
) -> CharacterModel:
    """Fit the model by counting the character n-grams of the lowercased texts.

    Regardless of corpus size, the model has at most `max_grams` entries plus one per letter, at 16 bytes each.
    Rarer n-grams are pruned and handled by backoff, but still contribute to the unigram counts.
    """
    batch_counts = select_text_batches(documents).mapInArrow(
        _count_ngrams, "head bigint, tail bigint, n bigint"
    )
    with scratch_scope(documents.sparkSession):
        totals = stage(batch_counts.groupBy("head", "tail").agg(F.sum("n").alias("n")))
        heads, tails, counts = (
            column.to_numpy()
            for column in _prune_ngrams(totals, max_grams).toArrow().columns
        )
    chars = np.array(
        [*np.divmod(heads, 2**_CHAR_BITS), *np.divmod(tails, 2**_CHAR_BITS)]
    )
    letters = np.setdiff1d(chars[-1], [BOUNDARY])
    frequency_order = np.argsort(
        -np.bincount(chars[-1], counts)[letters], kind="stable"
    )
    alphabet = np.sort(letters[frequency_order[:_MAX_LETTERS]]).astype(np.int32)
    symbols = np.full(N_CODE_POINTS, len(alphabet) + 1, np.uint16)
    symbols[[BOUNDARY, *alphabet]] = np.arange(len(alphabet) + 1)
    return CharacterModel(alphabet, symbols[chars], counts)
