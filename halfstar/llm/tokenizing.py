"""Encode texts with a pretrained tokenizer, caching the token ids of each distinct piece of text.

A tokenizer splits text into pre-tokens and encodes each independently. Texts are therefore split at
guaranteed pre-token boundaries, and the resulting pieces, mostly single words, are looked up in a cache.
The ids are identical to those from encoding the whole text. On a cache miss, a plain word is passed directly
to the tokenizer's model, since normalization and pre-tokenization would take three times as long as encoding.
"""

import hashlib
import os
from array import array
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from pathlib import Path
from unicodedata import category, normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from halfstar.llm.arrays import (
    as_numpy,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    build_string_array,
    utf8_bytes,
)
from halfstar.llm.pre_tokens import (
    DIGIT,
    LETTER,
    WHITE_SPACE,
    character_classes,
    decode_utf8,
)

FOLDER_VARIABLE = "TOKENIZER_DIR"
MAX_CACHED_PIECES = 1_000_000
MAX_CACHED_BYTES = 48 * 2**20
CACHE_SLOTS = 2**22

# The Latin and Cyrillic letters allowed in plain words.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x180), *range(0x400, 0x460)])))
# Bit flags for the roles a character can have at a piece boundary.
_VISIBLE, _ENDS_WORD, _FOLLOWS_WORD = 1, 2, 4
_LAST_PUNCTUATION = 0x1FFFF
_PROBE = "It's 1,234.50  km:\tnot   far!\n\n Ça\u00a0 va?\u2003 Σ ΟΔΟΣ. é, e\u0301 \u0301x a#b, 'll we'll 語 語。 \r\n end "


def _build_boundary_roles(tokenizer: Tokenizer) -> bytes:
    """Build a lookup table of boundary role flags for every Unicode code point.

    A letter or digit can end a word if it is still alphanumeric after normalization. Whitespace and
    punctuation can follow a word, unless they occur within an added token, which must not be split.
    """
    classes = character_classes()
    roles = np.where(classes == WHITE_SPACE, _FOLLOWS_WORD, _VISIBLE).astype(np.uint8)
    alphanumeric = np.flatnonzero((classes == LETTER) | (classes == DIGIT)).tolist()
    roles[
        [
            code
            for code in alphanumeric
            if normalize("NFKC", chr(code)).lower().isalnum()
        ]
    ] |= _ENDS_WORD
    roles[
        [
            ord("$"),
            *(
                code
                for code in range(_LAST_PUNCTUATION)
                if category(chr(code))[0] == "P"
            ),
        ]
    ] |= _FOLLOWS_WORD
    for token in tokenizer.get_added_tokens_decoder().values():
        roles[[*map(ord, token.content[1:])]] &= _VISIBLE | _ENDS_WORD
    return roles.tobytes()


def find_piece_boundaries(
    data: np.ndarray, offsets: np.ndarray, roles: bytes
) -> np.ndarray:
    """Return the start offset of each piece in the texts' UTF-8 bytes, followed by the final end offset.

    A boundary depends only on the two adjacent characters. It falls before a space that is not
    preceded by whitespace, and between the end of a word and whitespace or punctuation.
    """
    code_points, byte_offsets = decode_utf8(data)
    char_roles = np.frombuffer(roles, np.uint8).take(code_points)
    is_boundary = np.zeros(len(byte_offsets), dtype=bool)
    is_boundary[1:-1] = (char_roles[:-1] & _VISIBLE > 0) & (code_points[1:] == ord(" "))
    is_boundary[1:-1] |= (char_roles[:-1] & _ENDS_WORD > 0) & (
        char_roles[1:] & _FOLLOWS_WORD > 0
    )
    is_boundary[np.searchsorted(byte_offsets, offsets)] = True
    return byte_offsets[is_boundary]


@dataclass(frozen=True)
class Pieces:
    """The encoded pieces of a batch of texts. Text `i` spans pieces `offsets[i]` to `offsets[i + 1]`."""

    strings: pa.Array
    offsets: np.ndarray
    n_tokens: np.ndarray
    first_token: np.ndarray
    token_pool: np.ndarray

    def n_chars(self) -> np.ndarray:
        """Return the length of each piece in code points."""
        return as_numpy(pc.utf8_length(self.strings))

    def token_ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        ids = self.token_pool[concat_ranges(self.first_token, self.n_tokens)]
        return ids, lengths_to_offsets(segment_sums(self.n_tokens, self.offsets))


def read_tokenizer_definition(file_name: str, folder: str | None = None) -> str:
    """Read a `tokenizers` JSON file from `folder`, which defaults to `TOKENIZER_DIR`."""
    if folder is None and FOLDER_VARIABLE not in os.environ:
        raise ValueError(f"give the folder of {file_name}, or set {FOLDER_VARIABLE}")
    return Path(folder or os.environ[FOLDER_VARIABLE], file_name).read_text(
        encoding="utf-8"
    )


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _build_char_mapping(tokenizer: Tokenizer) -> dict[str, str]:
    """Map each letter, and a leading space, to its normalized and pre-tokenized form.

    The mapping is empty unless a word always becomes a single pre-token, translated character by character.
    """

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not tokenizer.pre_tokenizer or any(
        set(token.content) <= {" ", *_LETTERS} for token in added_tokens
    ):
        return {}
    char_mapping = {
        letter: parts[0]
        for letter in _LETTERS
        if len(parts := pre_tokenize(letter)) == 1
    }
    word = "".join(char_mapping)
    mapped_word = "".join(char_mapping.values())
    mapped_space = "".join(pre_tokenize(f" {word}")).removesuffix(mapped_word)
    is_consistent = pre_tokenize(word) == [mapped_word] and pre_tokenize(
        f" {word}"
    ) == [mapped_space + mapped_word]
    return char_mapping | {" ": mapped_space} if is_consistent else {}


class PieceEncoder:
    """A tokenizer with a bounded cache of encoded pieces, for use by one task at a time.

    The cache is direct-mapped: a piece's hash selects a slot, which points to the last piece stored
    there. Lookups compare the strings, so a hash collision only causes the piece to be re-encoded.
    """

    def __init__(
        self, tokenizer: Tokenizer, char_mapping: Mapping[str, str], roles: bytes
    ) -> None:
        self.tokenizer = tokenizer
        self._roles = roles
        self._spelling = str.maketrans(char_mapping)
        self._plain_word = (
            f"^ ?[{''.join(filter(str.isalpha, char_mapping))}]+$"
            if char_mapping
            else "^$"
        )
        self._forget()

    def _forget(self) -> None:
        # Unused slots point to the empty string, a sentinel that never matches a piece.
        self._slots = np.zeros(CACHE_SLOTS, np.int32)
        self._known = pa.array([""], pa.large_string())
        self._bounds = np.zeros(2, np.int64)
        self._pool = np.zeros(0, np.int32)

    def _learn(self, pieces: pa.Array) -> None:
        lengths = array("i")
        new_ids = array("i")
        model = self.tokenizer.model
        plain_mask = pc.match_substring_regex(pieces, self._plain_word)
        for piece, is_plain in zip(as_numpy(pieces), as_numpy(plain_mask), strict=True):
            if is_plain:
                ids = [
                    token.id
                    for token in model.tokenize(piece.translate(self._spelling))
                ]
            else:
                ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
            lengths.append(len(ids))
            new_ids.fromlist(ids)
        self._known = pa.concat_arrays([self._known, pieces])
        self._bounds = np.append(self._bounds, len(self._pool) + np.cumsum(lengths))
        self._pool = np.append(self._pool, new_ids)

    def encode(self, texts: pa.Array) -> Pieces:
        """Split texts into pieces and encode them without adding special tokens. Texts must not be null."""
        data, offsets = utf8_bytes(texts)
        boundaries = find_piece_boundaries(data, offsets, self._roles)
        strings = build_string_array(data, boundaries)
        distinct = pc.dictionary_encode(strings)

        if (
            len(self._known) > MAX_CACHED_PIECES
            or self._known.nbytes + self._pool.nbytes > MAX_CACHED_BYTES
        ):
            self._forget()
        slots = hash_strings(distinct.dictionary) % len(self._slots)
        entries = self._slots[slots]
        misses = np.flatnonzero(
            as_numpy(pc.not_equal(self._known.take(entries), distinct.dictionary))
        )
        entries[misses] = self._slots[slots[misses]] = len(self._known) + np.arange(
            len(misses)
        )
        self._learn(distinct.dictionary.take(misses))

        starts = self._bounds[entries]
        ends = self._bounds[entries + 1]
        indices = as_numpy(distinct.indices)
        return Pieces(
            strings,
            np.searchsorted(boundaries, offsets),
            (ends - starts)[indices],
            starts[indices],
            self._pool,
        )


@dataclass(frozen=True)
class Vocabulary:
    """A pretrained tokenizer's definition, shipped with the tasks so that executors do not need the file."""

    definition: str
    n_ids: int
    spelling: Mapping[str, str]
    roles: bytes

    @classmethod
    def load(cls, file_name: str, folder: str | None = None) -> "Vocabulary":
        """Load a `tokenizers` JSON file from `folder`, which defaults to `TOKENIZER_DIR`.

        Raises `ValueError` if the tokenizer's tokens can span piece boundaries.
        """
        definition = read_tokenizer_definition(file_name, folder)
        tokenizer = _load_tokenizer(definition)
        char_mapping = _build_char_mapping(tokenizer)
        roles = _build_boundary_roles(tokenizer)
        probe = " ".join(
            [
                _PROBE,
                *(
                    token.content
                    for token in tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        piecewise_ids, _ = (
            PieceEncoder(tokenizer, char_mapping, roles)
            .encode(pa.array([probe]))
            .token_ids()
        )
        if (
            piecewise_ids.tolist()
            != tokenizer.encode(probe, add_special_tokens=False).ids
        ):
            raise ValueError(
                f"{file_name} does not encode words independently of their neighbours"
            )
        return cls(
            definition, max(tokenizer.get_vocab().values()) + 1, char_mapping, roles
        )

    @property
    def sha256(self) -> str:
        """The SHA-256 hash of the definition, which identifies the tokenizer."""
        return hashlib.sha256(self.definition.encode()).hexdigest()

    def encoder(self) -> PieceEncoder:
        """Create an encoder with an empty cache."""
        return PieceEncoder(_load_tokenizer(self.definition), self.spelling, self.roles)


class WorkerEncoder:
    """An encoder built once per Python worker, so that its cache is reused across tasks."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary) -> None:
        # Workers cache broadcast values across tasks. Broadcast plain data, since they may not have this package.
        self.state = spark.sparkContext.broadcast(asdict(vocabulary))

    def encode(self, texts: pa.Array) -> Pieces:
        """Encode texts with this worker's encoder. See `PieceEncoder.encode`."""
        state = self.state.value
        if "encoder" not in state:
            state["encoder"] = Vocabulary(**state).encoder()
        return state["encoder"].encode(texts)
