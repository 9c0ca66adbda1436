"""Update token counts incrementally after edits, without re-encoding whole documents.

Each document has a segment tree. Its leaves are short runs of pre-tokens (pieces), and every node stores the
character and token counts of its subtree, so the root holds the totals. The leaves affected by an edit are
located by character offset. The edit's range is widened by one character on each side, since it may merge or
split adjacent pre-tokens. Only those leaves are re-encoded, and their ancestors' sums are updated.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, collect_list, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.llm.arrays import (
    as_numpy,
    build_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    segment_sums,
    rebatch_by_text_size,
)
from halfstar.llm.corpus import select_text_batches
from halfstar.llm.tokenizing import PieceEncoder, Pieces, Vocabulary
from halfstar.operators.joins import Keyed, join_lookups, measure_bytes

PIECES_PER_LEAF = 8
# A leaf is split when edits would grow it beyond this many pieces.
MAX_PIECES_PER_LEAF = 4 * PIECES_PER_LEAF

EDITS_TYPE = "array<struct<start: bigint, end: bigint, replacement: string>>"

_TREE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_tokens": pa.int64(),
        "char_tree": pa.list_(pa.int32()),
        "token_tree": pa.list_(pa.int32()),
    }
)
_EDIT_COUNT_COLUMNS = ("n_applied", "n_refused", "n_reencoded_chars")
_EDITED_SCHEMA = pa.schema(
    [
        *_TREE_SCHEMA,
        *((name, pa.int64()) for name in ("n_tokens_before", *_EDIT_COUNT_COLUMNS)),
    ]
)


class Edit(NamedTuple):
    """Replace the zero-based code point range [`start`, `end`) with `replacement`."""

    start: int
    end: int
    replacement: str


@dataclass
class SegmentTree:
    """Array-backed sum trees of character and token counts. Node 1 is the root; node n has children 2n and 2n + 1."""

    chars: list[int]
    tokens: list[int]

    @property
    def n_leaves(self) -> int:
        """The number of leaves, always a power of two. Leaves may be empty."""
        return len(self.chars) // 2

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the index, start offset and end offset of the leaf containing the character at `position`."""
        node, start, n_leaves = 1, 0, self.n_leaves
        while node < n_leaves:
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - n_leaves, start, start + self.chars[node]

    def replace(
        self,
        first_leaf: int,
        last_leaf: int,
        chars: Sequence[int],
        tokens: Sequence[int],
    ) -> None:
        """Replace an inclusive range of leaves with pieces of the given lengths. Earlier leaves keep their indices."""
        n_old = last_leaf - first_leaf + 1
        n_pieces = len(chars)
        n_new = (
            n_old
            if n_pieces <= n_old * MAX_PIECES_PER_LEAF
            else -(-n_pieces // PIECES_PER_LEAF)
        )
        bounds = list(pairwise(n_pieces * leaf // n_new for leaf in range(n_new + 1)))
        chars, tokens = (
            [sum(values[low:high]) for low, high in bounds]
            for values in (chars, tokens)
        )
        if n_new == n_old:
            self._update(self.chars, first_leaf, chars)
            self._update(self.tokens, first_leaf, tokens)
            return
        leaves = list(
            zip(self.chars[self.n_leaves :], self.tokens[self.n_leaves :], strict=True)
        )
        leaves[first_leaf:] = [
            *zip(chars, tokens, strict=True),
            *(leaf for leaf in leaves[last_leaf + 1 :] if leaf[0]),
        ]
        size = 2 << (len(leaves) - 1).bit_length()
        self.chars, self.tokens = [0] * size, [0] * size
        for tree, values in zip(
            (self.chars, self.tokens), zip(*leaves, strict=True), strict=True
        ):
            self._update(tree, 0, values)

    @staticmethod
    def _update(tree: list[int], first_leaf: int, values: Sequence[int]) -> None:
        low = len(tree) // 2 + first_leaf
        high = low + len(values) - 1
        tree[low : high + 1] = values
        while low > 1:
            low, high = low // 2, high // 2
            for node in range(low, high + 1):
                tree[node] = tree[2 * node] + tree[2 * node + 1]


@dataclass
class _DirtyRegion:
    """A run of consecutive leaves to re-encode, with its character range and the edits it contains."""

    first_leaf: int
    start: int
    last_leaf: int = 0
    end: int = 0
    edits: list[Edit] = field(default_factory=list)


def _splice_edits(text: str, start: int, end: int, edits: Iterable[Edit]) -> str:
    parts = []
    for edit in edits:
        parts += [text[start : edit.start], edit.replacement]
        start = edit.end
    return "".join([*parts, text[start:end]])


def _filter_valid_edits(edits: Iterable[dict | None], text_length: int) -> list[Edit]:
    """Return the sorted, distinct edits that are in bounds and do not overlap an earlier accepted edit."""
    non_null_edits = (
        edit
        for edit in edits
        if edit and edit["start"] is not None and edit["end"] is not None
    )
    valid_edits, previous_end = [], 0
    for edit in sorted(
        {
            Edit(edit["start"], edit["end"], edit["replacement"] or "")
            for edit in non_null_edits
        }
    ):
        if previous_end <= edit.start <= edit.end <= text_length:
            valid_edits.append(edit)
            previous_end = edit.end
    return valid_edits


def _find_dirty_regions(
    tree: SegmentTree, text_length: int, edits: Iterable[Edit]
) -> list[_DirtyRegion]:
    regions: list[_DirtyRegion] = []
    for edit in edits:
        first_leaf, start, _ = tree.leaf_at(max(edit.start - 1, 0))
        if not regions or first_leaf > regions[-1].last_leaf:
            regions.append(_DirtyRegion(first_leaf, start))
        regions[-1].last_leaf, _, regions[-1].end = tree.leaf_at(
            max(min(edit.end, text_length - 1), 0)
        )
        regions[-1].edits.append(edit)
    return regions


def _edit_documents(batch: pa.RecordBatch, encoder: PieceEncoder) -> pa.RecordBatch:
    """Apply each document's edits, re-encode all dirty regions in one batch, and update the segment trees."""
    rows = batch.drop_columns(["char_tree", "token_tree"]).to_pylist()
    tree_arrays = zip(
        as_numpy(batch["char_tree"]), as_numpy(batch["token_tree"]), strict=True
    )
    trees = [
        SegmentTree(chars.tolist(), tokens.tolist()) for chars, tokens in tree_arrays
    ]
    regions_by_doc, dirty_texts = [], []
    for row, tree in zip(rows, trees, strict=True):
        text = row["text"]
        edits = _filter_valid_edits(row["edits"], len(text))
        regions_by_doc.append(_find_dirty_regions(tree, len(text), edits))
        region_texts = [
            _splice_edits(text, region.start, region.end, region.edits)
            for region in regions_by_doc[-1]
        ]
        dirty_texts += region_texts
        row["text"] = _splice_edits(text, 0, len(text), edits)
        row.update(
            n_applied=len(edits),
            n_refused=len(row["edits"]) - len(edits),
            n_reencoded_chars=sum(map(len, region_texts)),
        )

    pieces = encoder.encode(pa.array(dirty_texts, pa.string()))
    chars = pieces.n_chars().tolist()
    tokens = pieces.n_tokens.tolist()
    bounds = pairwise(pieces.offsets.tolist())
    for row, tree, regions in zip(rows, trees, regions_by_doc, strict=True):
        for region, (low, high) in reversed(
            list(zip(regions, islice(bounds, len(regions)), strict=True))
        ):
            tree.replace(
                region.first_leaf, region.last_leaf, chars[low:high], tokens[low:high]
            )
        row.update(
            n_tokens=tree.tokens[1], char_tree=tree.chars, token_tree=tree.tokens
        )
    return pa.RecordBatch.from_pylist(rows, _EDITED_SCHEMA)


def _edit_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    encoder = vocabulary.encoder()
    for batch in rebatch_by_text_size(batches):
        has_edits = pc.greater(batch["edits"].value_lengths().fill_null(0), 0)
        yield batch.filter(pc.invert(has_edits)).select(_EDITED_SCHEMA.names).cast(
            _EDITED_SCHEMA
        )
        yield _edit_documents(batch.filter(has_edits), encoder)


def _build_segment_trees(pieces: Pieces) -> list[pa.ListArray]:
    """Build the character and token trees for all texts at once, computing each node as a difference of prefix sums."""
    n_pieces = np.diff(pieces.offsets)
    n_leaves = 1 << np.frexp(np.maximum(n_pieces - 1, 0) // PIECES_PER_LEAF)[1].astype(
        np.int64
    )
    text_ids = lengths_to_segment_ids(2 * n_leaves)
    node_ids = np.maximum(concat_ranges(np.zeros_like(n_leaves), 2 * n_leaves), 1)
    depth = np.frexp(node_ids)[1].astype(np.int64) - 1
    width = (n_leaves[text_ids] >> depth) * PIECES_PER_LEAF
    first_piece = pieces.offsets[text_ids] + (node_ids - (1 << depth)) * width
    low, high = np.minimum(
        [first_piece, first_piece + width], pieces.offsets[text_ids + 1]
    )
    prefix_sums = lengths_to_offsets(pieces.n_chars()), lengths_to_offsets(
        pieces.n_tokens
    )
    return [
        build_list_array(
            (sums[high] - sums[low]).astype(np.int32), lengths_to_offsets(2 * n_leaves)
        )
        for sums in prefix_sums
    ]


def _count(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    encoder = vocabulary.encoder()
    for batch in rebatch_by_text_size(batches):
        pieces = encoder.encode(batch["text"])
        n_tokens = segment_sums(pieces.n_tokens, pieces.offsets)
        yield pa.record_batch(
            [batch["doc_id"], batch["text"], n_tokens, *_build_segment_trees(pieces)],
            schema=_TREE_SCHEMA,
        )


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count each document's tokens and build the segment trees that `apply_edits` needs.

    Returns `doc_id`, `text`, `n_tokens`, `char_tree` and `token_tree` for each input row. Null text becomes
    an empty string with no tokens. Duplicate rows are preserved, and empty input returns no rows.
    Each text is held in memory in full, and its trees have about one entry per two words. No special tokens
    are added, and no shuffle is needed.
    """
    return select_text_batches(documents).mapInArrow(
        partial(_count, vocabulary=vocabulary), from_arrow_schema(_TREE_SCHEMA)
    )


def apply_edits(
    token_counts: DataFrame, edits: DataFrame | Column, vocabulary: Vocabulary
) -> DataFrame:
    """Apply edits to the output of `count_tokens` or a previous call, updating token counts and segment trees.

    `edits` is a DataFrame with `doc_id`, `start`, `end` and `replacement`, or a column of `EDITS_TYPE`.
    All positions refer to the text before the call. A null replacement deletes the range, and identical edits
    are deduplicated. Edits are applied in (`start`, `end`, `replacement`) order; an edit is rejected if it
    overlaps an earlier one, has a null position or is out of bounds. Edits from a DataFrame apply to every
    row with a matching `doc_id`, and unmatched edits are ignored.

    Adds `n_tokens_before`, `n_applied`, `n_refused` and `n_reencoded_chars`. `n_tokens` exactly matches
    a full re-encoding of the edited text.
    """
    if isinstance(edits, DataFrame):
        edits = edits.select("doc_id", *Edit._fields).where(col("doc_id").isNotNull())
        edits_by_doc = (
            edits.distinct()
            .groupBy("doc_id")
            .agg(collect_list(struct(*Edit._fields)).alias("edits"))
        )
        token_counts = join_lookups(
            token_counts.select(_TREE_SCHEMA.names),
            Keyed(edits_by_doc, "doc_id", max_bytes=2 * measure_bytes(edits)),
        )
        edits = col("edits")
    docs_with_edits = token_counts.select(
        *_TREE_SCHEMA.names,
        col("n_tokens").alias("n_tokens_before"),
        *(lit(0).cast("bigint").alias(name) for name in _EDIT_COUNT_COLUMNS),
        array_distinct(edits.cast(EDITS_TYPE)).alias("edits"),
    )
    return docs_with_edits.mapInArrow(
        partial(_edit_batches, vocabulary=vocabulary), from_arrow_schema(_EDITED_SCHEMA)
    )
