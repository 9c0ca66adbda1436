"""Executor-side helpers for processing batches of texts as flat NumPy arrays."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 * 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start .. start + length - 1`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. The first row is always marked."""
    mask = np.ones(len(columns[0]), dtype=bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and each input key's index into them. Keys must be non-negative 64-bit integers."""
    index_bits = len(keys).bit_length()
    if keys.max(initial=0) >> 63 - index_bits:
        return np.unique(keys, return_inverse=True)
    # Packing each index into its key's spare bits and sorting is several times faster than argsort.
    packed = keys << index_bits
    packed |= np.arange(len(keys), dtype=np.int32)
    packed.sort()
    sorted_keys = packed >> index_bits
    inverse = np.empty(len(keys), np.int32)
    is_first = is_run_start(sorted_keys)
    packed &= 2**index_bits - 1
    inverse[packed] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_keys.compress(is_first), inverse


def find_indices(value_set: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is not found."""
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()


def as_numpy(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array without nulls to a NumPy array, which may be read-only."""
    return values.to_numpy(zero_copy_only=False)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_string_array(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.large_string()
) -> pa.Array:
    """Build a large string or large binary array from bytes and offsets. The inverse of `utf8_bytes`."""
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = as_numpy(strings.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def slice_bounds(
    texts: pa.Array, n_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return the (start, end) row bounds of balanced slices with about `n_bytes` of text each. Texts are never split."""
    offsets = lengths_to_offsets(as_numpy(pc.binary_length(texts)))
    n_slices = max(1, round(offsets[-1] / n_bytes))
    slice_starts = np.flatnonzero(
        is_run_start(offsets[:-1] // (offsets[-1] // n_slices + 1))
    )
    return pairwise([*slice_starts.tolist(), len(texts)])


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `n_bytes` of `text` each, to bound a task's memory usage."""
    for batch in batches:
        for start, end in slice_bounds(batch["text"], n_bytes):
            yield batch[start:end]
        # Python workers are reused across tasks, and NumPy cannot reuse memory retained by Arrow's allocator.
        pa.default_memory_pool().release_unused()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key_col: str, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `key_col` without splitting groups. A batch exceeds `max_rows` by at most one group."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        group_starts = np.flatnonzero(is_run_start(as_numpy(batch[key_col])))
        batch_starts = group_starts[is_run_start(group_starts // max_rows)].tolist()
        yield from (batch[start:end] for start, end in pairwise(batch_starts))
        pending = [batch[start:] for start in batch_starts[-1:]]
    yield from pending


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts: text `i` is `vocabulary[ids[offsets[i] : offsets[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = pc.dictionary_encode(tokens.flatten())
        ids = as_numpy(encoded.indices)
        # Leading or trailing whitespace produces an empty token.
        is_word = as_numpy(pc.binary_length(encoded.dictionary)).astype(bool)[ids]
        offsets = lengths_to_offsets(is_word)[
            lengths_to_offsets(as_numpy(tokens.value_lengths()))
        ]
        return cls(encoded.dictionary, ids[is_word], offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum `vocab_values`, which holds one value per vocabulary entry, over the words of each text."""
        return segment_sums(as_numpy(vocab_values)[self.ids], self.offsets)
