"""Executor-side structures for phrase counting: depth-limited word suffixes and the trie built from them."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from zstandard import ZstdCompressor, ZstdDecompressor

from halfstar.llm.arrays import (
    Words,
    as_numpy,
    hash_strings,
    build_list_array,
    lengths_to_offsets,
    is_run_start,
    build_string_array,
    rebatch_by_text_size,
    utf8_bytes,
)

END = -1

# These characters end a segment. Phrases never span segments.
_SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
_IS_SEGMENT_DELIMITER = np.array([byte in _SEGMENT_DELIMITERS for byte in range(256)])
_NORMALIZATION_TABLE = bytes.maketrans(
    ascii_uppercase.encode() + b"\t" + _SEGMENT_DELIMITERS,
    ascii_lowercase.encode() + b" " * (1 + len(_SEGMENT_DELIMITERS)),
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _extend_keys(keys: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend each prefix's hash key by one word. The key of the empty prefix is the hash of its language."""
    mixed = (keys + word_hashes) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> 32)


@dataclass(frozen=True)
class Pieces:
    """Texts split into segments, each with its ASCII-lowercased `words` and a `lang` index into `langs`."""

    langs: pa.Array
    lang: np.ndarray
    words: Words

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Pieces":
        """Split a batch with `lang` and `text` columns into segments and words."""
        data, offsets = utf8_bytes(
            pc.binary_join_element_wise(batch["text"].cast(pa.string()), "", "\n")
        )
        normalized = np.frombuffer(
            data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
        )
        space_offsets = np.flatnonzero(normalized == ord(" "))
        # Dictionary-encode words with their trailing space to avoid copying them.
        bounds = np.append(0, space_offsets + 1)
        encoded = pc.dictionary_encode(build_string_array(normalized, bounds))
        is_word = np.diff(bounds) > 1
        segment_ends = np.flatnonzero(_IS_SEGMENT_DELIMITER[data[space_offsets]])
        segment_offsets = np.append(0, np.cumsum(is_word, dtype=np.int32)[segment_ends])
        words = Words(
            pc.ascii_rtrim(encoded.dictionary, " "),
            as_numpy(encoded.indices)[is_word],
            segment_offsets,
        )

        langs = pc.dictionary_encode(batch["lang"])
        n_segments = np.diff(np.searchsorted(space_offsets[segment_ends], offsets))
        return cls(
            langs.dictionary, np.repeat(as_numpy(langs.indices), n_segments), words
        )

    def words_per_lang(self) -> np.ndarray:
        """Return the word count for each language in `langs`."""
        return np.bincount(self.lang, self.words.counts).astype(np.int64)

    def branch_keys(
        self, length: int = 1, ancestor_keys: pd.Index | None = None
    ) -> np.ndarray:
        """Return the hash key of each n-gram of `length` words whose proper prefixes are all in `ancestor_keys`."""
        hashes = hash_strings(self.words.vocabulary)[self.words.ids]
        keys = _extend_keys(
            np.repeat(hash_strings(self.langs)[self.lang], self.words.counts), hashes
        )
        ends = np.arange(1, len(keys) + 1)
        is_segment_end = np.zeros(len(keys) + 1, dtype=bool)
        is_segment_end[self.words.offsets] = True
        for _ in range(length - 1):
            extendable = np.flatnonzero(
                (ancestor_keys.get_indexer(keys.view(np.int64)) >= 0)
                & ~is_segment_end[ends]
            )
            keys = _extend_keys(keys[extendable], hashes[ends[extendable]])
            ends = ends[extendable] + 1
        return keys.view(np.int64)

    def paths(
        self, lang_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, depth: int
    ) -> np.ndarray:
        """Build the `Suffixes.paths` matrix for the given word ranges."""
        levels = (
            np.where(
                starts + i < ends, self.words.ids.take(starts + i, mode="clip"), END
            )
            for i in range(depth)
        )
        return np.stack([lang_ids, *levels])


def _merge_vocabularies(names: list[pa.Array]) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the union of several vocabularies and, for each, an old-to-new id mapping with `END` appended."""
    encoded = pc.dictionary_encode(pa.concat_arrays(names))
    id_maps = np.split(
        as_numpy(encoded.indices), lengths_to_offsets([*map(len, names)])[1:-1]
    )
    return encoded.dictionary, [np.append(id_map, np.int32(END)) for id_map in id_maps]


def _lexicographic_order(paths: np.ndarray) -> np.ndarray:
    """Return the indices that sort the columns of `paths` lexicographically."""
    keys = np.zeros(paths.shape[1], np.int64)
    n_keys = 1
    for level in paths:
        n_values = int(level.max(initial=0)) - END + 1
        if n_keys * n_values >= 2**63:
            distinct, keys = np.unique(keys, return_inverse=True)
            n_keys = len(distinct)
        keys = keys * n_values + (level - END)
        n_keys = n_keys * n_values
    return np.argsort(keys)


@dataclass(frozen=True)
class Suffixes:
    """Word sequences with their occurrence counts.

    Each column of `paths` holds one sequence: its language id, then its word ids, padded with `END`.
    """

    langs: pa.Array
    vocabulary: pa.Array
    paths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_texts(
        cls,
        batch: pa.RecordBatch,
        depth: int,
        may_be_frequent: Callable[[np.ndarray], np.ndarray],
    ) -> "Suffixes":
        """Extract the suffixes of each segment, truncated to `depth` words.

        A suffix also stops before the first word whose key fails `may_be_frequent`.
        """
        segments = Pieces.of(batch)
        words = segments.words
        is_candidate = may_be_frequent(segments.branch_keys())
        stops = np.where(
            is_candidate,
            np.repeat(words.offsets[1:], words.counts),
            np.arange(len(is_candidate)),
        )
        starts = np.flatnonzero(is_candidate)
        ends = np.minimum.accumulate(stops[::-1])[::-1]
        paths = segments.paths(
            np.repeat(segments.lang, words.counts)[starts], starts, ends[starts], depth
        )
        return cls(
            segments.langs, words.vocabulary, paths, np.ones(len(starts), np.int64)
        )

    @classmethod
    def _of_lines(cls, batch: pa.RecordBatch, depth: int) -> "Suffixes":
        lines = Pieces.of(batch)
        paths = lines.paths(
            lines.lang, lines.words.offsets[:-1], lines.words.offsets[1:], depth
        )
        return cls(
            lines.langs,
            lines.words.vocabulary,
            paths,
            as_numpy(batch["counts"].flatten()),
        )

    @classmethod
    def of_parcels(
        cls, batches: Iterable[pa.RecordBatch], depth: int
    ) -> "Suffixes | None":
        """Deserialize and concatenate rows produced by `as_parcels`, or return None if there are no rows."""
        decompress = ZstdDecompressor().decompress
        decompressed = (
            batch.append_column(
                "text", pa.array(map(decompress, as_numpy(batch["lines"])), pa.string())
            )
            for batch in batches
        )
        parts = [
            cls._of_lines(batch, depth) for batch in rebatch_by_text_size(decompressed)
        ]
        if not parts:
            return None
        langs, lang_id_maps = _merge_vocabularies([part.langs for part in parts])
        vocabulary, word_id_maps = _merge_vocabularies(
            [part.vocabulary for part in parts]
        )
        for part, lang_id_map, word_id_map in zip(
            parts, lang_id_maps, word_id_maps, strict=True
        ):
            part.paths[0], part.paths[1:] = (
                lang_id_map[part.paths[0]],
                word_id_map[part.paths[1:]],
            )
        paths = np.hstack([part.paths for part in parts])
        counts = np.hstack([part.counts for part in parts])
        return cls(langs, vocabulary, paths, counts)

    @property
    def depth(self) -> int:
        """The maximum number of words in a sequence."""
        return len(self.paths) - 1

    def n_words(self) -> np.ndarray:
        """Return the number of words in each sequence."""
        return (self.paths[1:] != END).sum(axis=0)

    def take(self, indices: np.ndarray) -> "Suffixes":
        """Return the sequences at the given indices."""
        return replace(
            self, paths=self.paths.take(indices, axis=1), counts=self.counts[indices]
        )

    def prefix_keys(self, max_words: int) -> np.ndarray:
        """Return the 64-bit key of each prefix of up to `max_words` words. Shorter sequences repeat their last key."""
        word_hashes = hash_strings(self.vocabulary)
        keys = [hash_strings(self.langs)[self.paths[0]]]
        for level in self.paths[1 : max_words + 1]:
            keys.append(
                np.where(
                    level == END, keys[-1], _extend_keys(keys[-1], word_hashes[level])
                )
            )
        return np.stack(keys[1:]).view(np.int64)

    def leaves(self) -> "Suffixes":
        """Return the trie's leaves: the distinct sequences, sorted by their ids, with counts summed."""
        return self.take(_lexicographic_order(self.paths))._totals(self.depth)

    def _totals(self, depth: int) -> "Suffixes":
        paths = self.paths[: depth + 1]
        run_starts = np.flatnonzero(is_run_start(*paths))
        return replace(
            self,
            paths=paths.take(run_starts, axis=1),
            counts=np.add.reduceat(self.counts, run_starts),
        )

    def nodes(self) -> Iterator["Suffixes"]:
        """Yield the trie's nodes bottom-up by level, summing leaf counts. Call this on the result of `leaves`."""
        level = self
        for depth in range(self.depth, 0, -1):
            level = level._totals(depth)
            yield level.take(np.flatnonzero(level.paths[depth] != END))

    def phrases(self) -> pa.Array:
        """Return each sequence as a space-separated string."""
        word_ids = self.paths[1:].T
        word_lists = build_list_array(
            self.vocabulary.take(word_ids[word_ids != END]),
            lengths_to_offsets(self.n_words()),
        )
        return pc.binary_join(word_lists, pa.scalar(" ", self.vocabulary.type)).cast(
            pa.string()
        )

    def as_rows(self) -> pa.RecordBatch:
        """Return a batch with the `lang`, `phrase` and `count` of each sequence."""
        return pa.record_batch(
            {
                "lang": self.langs.take(self.paths[0]),
                "phrase": self.phrases(),
                "count": self.counts,
            }
        )

    def as_parcels(self, groups: np.ndarray) -> pa.RecordBatch:
        """Serialize to one row per `group` and `lang`, with the sequences as compressed `lines` and their `counts`."""
        order = np.argsort(groups, kind="stable")
        groups = groups[order]
        sequences = self.take(order)
        run_starts = np.flatnonzero(is_run_start(groups, sequences.paths[0]))
        bounds = np.append(run_starts, len(groups))
        texts = pc.binary_join(
            build_list_array(sequences.phrases(), bounds), "\n"
        ).cast(pa.binary())
        return pa.record_batch(
            {
                "group": groups[run_starts],
                "lang": self.langs.take(sequences.paths[0, run_starts]),
                "lines": pa.array(
                    map(ZstdCompressor(level=1).compress, as_numpy(texts)), pa.binary()
                ),
                "counts": build_list_array(sequences.counts, bounds),
            }
        )
