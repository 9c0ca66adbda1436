"""Executor-side code for the similarity join: build and compare shingle sets and their MinHash sketches."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.arrays import (
    Words,
    as_numpy,
    rebatch_by_group,
    hash_strings,
    build_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    is_run_start,
    rebatch_by_text_size,
    utf8_bytes,
)
from halfstar.llm.tiles import partner_ranges

SKETCH_TOKENS = 64
TOKEN_BYTES = 4

LINK_RESULT_SCHEMA = pa.schema(
    {
        "text_key": pa.int64(),
        "neighbour": pa.int64(),
        "n_linked": pa.int64(),
        "partners": pa.list_(pa.int64()),
        "similarities": pa.list_(pa.float64()),
    }
)

_PAIRS_PER_BATCH = 2**14
_ROWS_PER_BATCH = 1000


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each shingle of `width` lowercase words, and the offsets of each text's hashes.

    A text with at least one but fewer than `width` words produces a single shingle.
    """
    words = Words.of(pc.utf8_lower(texts))
    word_hashes = hash_strings(words.vocabulary)[words.ids]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = np.repeat(words.offsets[1:], counts)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes += word_hashes.take(starts + offset, mode="clip") * (
            starts + offset < ends
        )
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 32
    return hashes, lengths_to_offsets(counts)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, deduplicated `shingle_hashes` of each text."""
    hashes, offsets = shingle_hashes(texts, width)
    sorted_hashes = (np.sort(hashes[start:end]) for start, end in pairwise(offsets))
    return [shingles[is_run_start(shingles)] for shingles in sorted_hashes]


def sketch_texts(
    batches: Iterator[pa.RecordBatch], width: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with `sketch`, a MinHash signature of `SKETCH_TOKENS` values, or null if it has no words."""
    masks, multipliers = np.random.default_rng(seed).integers(
        2**32, size=(2, SKETCH_TOKENS), dtype=np.uint32
    )
    for batch in rebatch_by_text_size(batches, 2**20):
        hashes, offsets = shingle_hashes(batch["text"], width)
        hashes = hashes.astype(np.uint32)
        has_words = np.diff(offsets) > 0
        starts = offsets[:-1][has_words]
        min_hashes = np.zeros((len(batch), SKETCH_TOKENS), "<u4")
        for i, (mask, multiplier) in enumerate(
            zip(masks, multipliers | 1, strict=True)
        ):
            min_hashes[has_words, i] = np.minimum.reduceat(
                (hashes ^ mask) * multiplier, starts
            )
        sketches = pa.array(
            [row.tobytes() for row in min_hashes], pa.binary(), mask=~has_words
        )
        yield batch.drop_columns("text").append_column("sketch", sketches)


def truncate_sketch_tokens(sketches: pa.Array) -> np.ndarray:
    """Truncate each sketch token to one byte for comparison. Collisions only add a few extra candidate pairs."""
    return utf8_bytes(sketches)[0][::TOKEN_BYTES].reshape(-1, SKETCH_TOKENS).copy()


def build_link_results(
    keys: np.ndarray, groups: np.ndarray, n_linked: np.ndarray
) -> pa.RecordBatch:
    """Build `LINK_RESULT_SCHEMA` rows, with null list columns, for the texts that have links.

    `groups` identifies each text's group by the index of a representative member.
    """
    linked = np.flatnonzero(n_linked)
    null_lists = (
        pa.nulls(len(linked), LINK_RESULT_SCHEMA.field(name).type)
        for name in ("partners", "similarities")
    )
    return pa.record_batch(
        [keys[linked], keys[groups[linked]], n_linked[linked], *null_lists],
        schema=LINK_RESULT_SCHEMA,
    )


def _build_adjacency_lists(
    keys: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Convert row index pairs to a list of larger neighbours per key. Keys with only smaller ones get an empty list."""
    keys, key_indices = np.unique(keys, return_inverse=True)
    adjacency = np.zeros((len(keys), len(keys)), dtype=bool)
    adjacency[key_indices[left], key_indices[right]] = adjacency[
        key_indices[right], key_indices[left]
    ] = True
    has_edges = adjacency.any(axis=1)
    upper = np.triu(adjacency, 1)[has_edges]
    partners = build_list_array(
        keys[np.nonzero(upper)[1]], lengths_to_offsets(upper.sum(axis=1))
    )
    return pa.record_batch({"text_key": keys[has_edges], "partners": partners})


def compare_sketches(
    batches: Iterator[pa.RecordBatch], min_agreement: int
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's pairs whose sketches match on at least `min_agreement` tokens, as `text_key` and `partners`.

    Input must be sorted by `tile` and `side`. Rows on side 0 are compared with each other, and rows on
    side -1 with rows on side 1. Pairs within the same `family` are skipped.
    """
    for batch in rebatch_by_group(batches, "tile", _ROWS_PER_BATCH):
        sketches = truncate_sketch_tokens(batch["sketch"])
        families = as_numpy(batch["family"])
        partner_starts, n_partners = partner_ranges(
            as_numpy(batch["tile"]), as_numpy(batch["side"])
        )
        left = lengths_to_segment_ids(n_partners)
        right = concat_ranges(partner_starts, n_partners)
        is_cross_family = families[left] != families[right]
        left = left[is_cross_family]
        right = right[is_cross_family]
        is_candidate = np.zeros(len(left), dtype=bool)
        for start in range(0, len(left), _PAIRS_PER_BATCH):
            chunk = slice(start, start + _PAIRS_PER_BATCH)
            token_matches = sketches.take(left[chunk], axis=0) == sketches.take(
                right[chunk], axis=0
            )
            is_candidate[chunk] = (
                token_matches.sum(axis=1, dtype=np.uint8) >= min_agreement
            )
        yield _build_adjacency_lists(
            as_numpy(batch["text_key"]), left[is_candidate], right[is_candidate]
        )


def split_by_block(
    batches: Iterator[pa.RecordBatch], n_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Merge the partner lists of nearby rows with the same `text_key`, and split them by partner `block`."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            chunk = batch.slice(start, _ROWS_PER_BATCH)
            partners = as_numpy(chunk["partners"].flatten())
            keys = np.repeat(
                as_numpy(chunk["text_key"]), as_numpy(chunk["partners"].value_lengths())
            )
            pairs = pa.table(
                {"text_key": keys, "block": partners % n_blocks, "partner": partners}
            )
            grouped = pairs.group_by(
                ["text_key", "block"], use_threads=False
            ).aggregate([("partner", "distinct")])
            yield from grouped.rename_columns(
                {"partner_distinct": "partners"}
            ).to_batches()


class _BlockIndex:
    """An in-memory index of one block's shingle sets (the build side), probed one text at a time.

    Links are counted, and indexed texts that match the same probe text are merged into a group
    immediately. The graph passed to connected components therefore has one edge per text and block
    rather than one per link.
    """

    def __init__(self, batches: Iterable[pa.RecordBatch], width: int) -> None:
        keys, n_copies, sets = [], [], []
        for batch in rebatch_by_text_size(batches):
            keys += batch["text_key"].to_pylist()
            n_copies += batch["n_copies"].to_pylist()
            sets += shingle_sets(batch["text"], width)
        self.keys = np.array(keys)
        self.n_copies = np.array(n_copies)
        self.sizes = np.array([*map(len, sets)])
        self.starts = lengths_to_offsets(self.sizes)
        self.shingles, self.members = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        self.is_marked = np.zeros(len(self.shingles), dtype=bool)
        self.n_linked = np.zeros(len(keys), np.int64)
        self.groups = np.arange(len(keys))

    def _similarities(self, shingles: np.ndarray, partners: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.shingles, shingles)
        indices = indices[self.shingles.take(indices, mode="clip") == shingles]
        sizes = self.sizes[partners]
        self.is_marked[indices] = True
        is_shared = self.is_marked[
            self.members[concat_ranges(self.starts[partners], sizes)]
        ]
        self.is_marked[indices] = False
        n_shared = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return n_shared / (len(shingles) + sizes - n_shared)

    def receive(
        self, probe_batch: pa.RecordBatch, width: int, threshold: float
    ) -> pa.RecordBatch:
        """Probe the index and return `LINK_RESULT_SCHEMA` rows for texts similar to any of their `partners`."""
        columns = (
            as_numpy(probe_batch[name]) for name in ("text_key", "n_copies", "partners")
        )
        results = []
        for key, n_copies, partners, shingles in zip(
            *columns, shingle_sets(probe_batch["text"], width), strict=True
        ):
            partners = np.searchsorted(self.keys, partners)
            similarities = self._similarities(shingles, partners)
            linked = partners[similarities >= threshold]
            similarities = similarities[similarities >= threshold]
            if not len(linked):
                continue
            self.n_linked[linked] += n_copies
            groups = self.groups[linked]
            if groups.min() < groups.max():
                self.groups[np.isin(self.groups, groups)] = groups.min()
            row = (
                key,
                self.keys[groups.min()],
                self.n_copies[linked].sum(),
                self.keys[linked],
                similarities,
            )
            results.append(dict(zip(LINK_RESULT_SCHEMA.names, row, strict=True)))
        return pa.RecordBatch.from_pylist(results, LINK_RESULT_SCHEMA)

    def verdicts(self) -> pa.RecordBatch:
        """Return `LINK_RESULT_SCHEMA` rows for indexed texts with links. Only probe rows list the individual links."""
        return build_link_results(self.keys, self.groups, self.n_linked)


def _split_by_block_and_role(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.flatnonzero(
            is_run_start(as_numpy(batch["block"]), as_numpy(batch["is_visitor"]))
        )
        yield from (
            batch[start:end] for start, end in pairwise([*starts.tolist(), len(batch)])
        )


def compare_sets(
    batches: Iterator[pa.RecordBatch], width: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs by exact Jaccard similarity and yield `LINK_RESULT_SCHEMA` rows.

    Input must be sorted by `block`, `is_visitor` and `text_key`. `is_visitor` marks the probe side;
    only the build side is held in memory.
    """
    for _, block in groupby(
        _split_by_block_and_role(batches), lambda batch: batch["block"][0]
    ):
        roles = groupby(block, lambda batch: batch["is_visitor"][0])
        index = _BlockIndex(next(roles)[1], width)
        for _, probe_batches in roles:
            yield from (
                index.receive(batch, width, threshold)
                for batch in rebatch_by_text_size(probe_batches)
            )
        yield index.verdicts()
