"""Encode documents to token ids with a pretrained byte-level BPE tokenizer, and decode ids back to text.

Output matches the `tokenizers` library with truncation, padding and automatic special tokens disabled.
Each batch is pre-tokenized into words (`pre_tokens.py`), and each distinct word in it is encoded once
(`merges.py`). The lookup tables (a few megabytes) are serialized with the tasks, so no shuffle is needed.
"""

import json
import re
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from halfstar.llm.arrays import (
    as_numpy,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    build_string_array,
    rebatch_by_text_size,
    utf8_bytes,
)
from halfstar.llm.corpus import limit_text_batches, select_text_batches
from halfstar.llm.merges import N_BYTES, Merges
from halfstar.llm.pre_tokens import character_classes, find_word_boundaries
from halfstar.llm.tokenizing import read_tokenizer_definition

_PACKED_ID_DTYPE = np.dtype("<u4")


def byte_alphabet() -> list[str]:
    """Return each byte's character in a tokenizer file: itself if visible, else a code point from U+0100 up."""
    substitutes = map(chr, count(N_BYTES))
    return [
        chr(byte) if chr(byte).isprintable() and byte != ord(" ") else next(substitutes)
        for byte in range(N_BYTES)
    ]


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens") or []
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    requirements = {
        "a plain BPE model": model.get("type") == "BPE"
        and not any(map(model.get, model_options)),
        "no normalizer": not definition.get("normalizer"),
        "the byte-level word splitter": pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True),
        "no space put before a text": not pre_tokenizer.get("add_prefix_space"),
        "added tokens that all match as they are written": len(
            {token["normalized"] for token in added_tokens}
        )
        <= 1
        and not any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        ),
        "a token for every byte": set(byte_alphabet()) <= set(model.get("vocab") or ()),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the tokenizer must have {', '.join(unmet)}")


def _index_merges(
    merges: list[str | list[str]],
) -> tuple[list[str], list[tuple[int, int]]]:
    """Return the tokens in creation order, and each merge as a pair of indices into that list."""
    token_index = {character: byte for byte, character in enumerate(byte_alphabet())}
    pairs = []
    for merge in merges:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if (
            left not in token_index
            or right not in token_index
            or left + right in token_index
        ):
            raise ValueError(
                f"the tokenizer must make each token once, from earlier ones, unlike {left} + {right}"
            )
        pairs.append((token_index[left], token_index[right]))
        token_index[left + right] = len(token_index)
    return list(token_index), pairs


def _flatten_ids(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list or packed binary array into token ids and per-row offsets."""
    if pa.types.is_list(rows.type):
        return as_numpy(rows.flatten().fill_null(-1)), lengths_to_offsets(
            as_numpy(rows.value_lengths().fill_null(0))
        )
    data, offsets = utf8_bytes(rows.fill_null(b""))
    if (offsets % _PACKED_ID_DTYPE.itemsize).any():
        raise ValueError(f"packed ids take {_PACKED_ID_DTYPE.itemsize} bytes each")
    return (
        data.view(_PACKED_ID_DTYPE).astype(np.int64),
        offsets // _PACKED_ID_DTYPE.itemsize,
    )


class ByteBpe:
    """A byte-level BPE tokenizer built from a JSON definition in the `tokenizers` library's format."""

    def __init__(self, definition: str) -> None:
        parsed = json.loads(definition)
        _check_supported(parsed)
        vocabulary = parsed["model"]["vocab"]
        added_vocab = {
            token["content"]: token["id"] for token in parsed.get("added_tokens") or []
        }
        tokens, pairs = _index_merges(parsed["model"]["merges"])
        self.merges = Merges(pairs)
        self._classes = character_classes()
        self._ids = np.array([vocabulary[token] for token in tokens], np.int32)
        self._added_ids = {
            content.encode(): added_vocab[content]
            for content in sorted(added_vocab, key=len, reverse=True)
        }

        char_to_byte = {
            character: byte for byte, character in enumerate(byte_alphabet())
        }
        # Reserve an empty sentinel entry at the end for unknown ids.
        token_bytes = [b""] * (max([*vocabulary.values(), *added_vocab.values()]) + 2)
        for token, token_id in (vocabulary | added_vocab).items():
            token_bytes[token_id] = (
                bytes(map(char_to_byte.get, token))
                if set(token) <= char_to_byte.keys()
                else token.encode()
            )
        self._spellings = pa.array(token_bytes, pa.large_binary())

    @classmethod
    def load(cls, file_name: str, folder: str | None = None) -> "ByteBpe":
        """Load a tokenizer file, by default from `TOKENIZER_DIR`. Unsupported tokenizer types are rejected."""
        return cls(read_tokenizer_definition(file_name, folder))

    def _added_tokens_in(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start, end and id of each literal occurrence of an added token in the texts."""
        pattern = re.compile(b"|".join(map(re.escape, self._added_ids)))
        content = data.tobytes()
        text_spans = (
            pairwise(offsets.tolist())
            if self._added_ids and pattern.search(content)
            else []
        )
        matches = [
            match
            for start, end in text_spans
            for match in pattern.finditer(content, start, end)
        ]
        return (
            np.array(
                [(*match.span(), self._added_ids[match[0]]) for match in matches],
                np.int64,
            )
            .reshape(-1, 3)
            .T
        )

    def encode_texts(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token ids, the per-text offsets and the per-text counts of merged words."""
        data, offsets = utf8_bytes(texts)
        added_starts, added_ends, added_ids = self._added_tokens_in(data, offsets)
        boundaries = find_word_boundaries(
            data, np.concatenate([offsets, added_starts, added_ends]), self._classes
        )
        first_interior = np.searchsorted(boundaries, added_starts) + 1
        boundaries = np.delete(
            boundaries,
            concat_ranges(
                first_interior, np.searchsorted(boundaries, added_ends) - first_interior
            ),
        )

        words = pc.dictionary_encode(build_string_array(data, boundaries))
        encoded = self.merges.encode(*utf8_bytes(words.dictionary))
        word_ids = as_numpy(words.indices)
        starts = encoded.offsets[word_ids]
        lengths = np.diff(encoded.offsets)[word_ids]
        was_merged = encoded.was_merged[word_ids]
        added_idx = np.searchsorted(boundaries, added_starts)
        starts[added_idx], lengths[added_idx], was_merged[added_idx] = (
            len(encoded.tokens) + np.arange(len(added_idx)),
            1,
            False,
        )
        token_ids = np.append(self._ids[encoded.tokens], added_ids).astype(np.int32)
        text_offsets = np.searchsorted(boundaries, offsets)
        return (
            token_ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[text_offsets],
            segment_sums(was_merged, text_offsets),
        )

    def decode_ids(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each sequence of ids delimited by `offsets` to a string."""
        unknown_id = len(self._spellings) - 1
        data, starts = utf8_bytes(
            self._spellings.take(
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            )
        )
        return [
            data[start:end].tobytes().decode(errors="replace")
            for start, end in pairwise(starts[offsets])
        ]

    def encode(self, documents: DataFrame, packed: bool = False) -> DataFrame:
        """Tokenize each document, returning `doc_id`, `ids`, `n_tokens` and `n_merged` per input row.

        `n_merged` counts the words for which speculative encoding failed. `ids` is an array or, if `packed`,
        a binary of little-endian uint32 values. An added token that appears literally in a text gets its own
        id. Null text is treated as empty and yields no tokens, and invalid UTF-8 is first replaced by U+FFFD.
        `doc_id` may be null, duplicate rows give duplicate results, and empty input gives no rows. Each text
        is held in memory in full, and encoding a word of n bytes takes O(n log n) time.
        """

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches):
                ids, offsets, n_merged = self.encode_texts(batch["text"])
                if packed:
                    byte_offsets = offsets * _PACKED_ID_DTYPE.itemsize
                    rows = build_string_array(
                        ids.astype(_PACKED_ID_DTYPE), byte_offsets, pa.large_binary()
                    ).cast(pa.binary())
                else:
                    rows = build_list_array(ids, offsets)
                counts = {"n_tokens": np.diff(offsets), "n_merged": n_merged}
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "ids": rows, **counts}
                )

        schema = f"doc_id bigint, ids {'binary' if packed else 'array<int>'}, n_tokens bigint, n_merged bigint"
        return select_text_batches(documents).mapInArrow(encode_batches, schema)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode `ids`, packed or not, into a `text` column, replacing any existing column of that name.

        Added tokens are included in the text. Null and unknown ids are skipped, and invalid UTF-8 bytes are
        replaced by U+FFFD.
        """

        @arrow_udf("string")
        def decode_udf(ids: pa.Array) -> pa.Array:
            return pa.array(self.decode_ids(*_flatten_ids(ids)), pa.string())

        limit_text_batches(encoded.sparkSession)
        return encoded.withColumn("text", decode_udf("ids"))
