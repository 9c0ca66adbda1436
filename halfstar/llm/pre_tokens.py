"""Pre-tokenize texts into the words that a byte-level tokenizer encodes independently.

A word is an English contraction suffix, a run of letters, digits or other symbols with at most one
leading space, or a run of whitespace. Word boundaries depend only on the surrounding characters, so
an entire batch can be split at once.
"""

import sys

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

OTHER, LETTER, DIGIT, WHITE_SPACE = range(4)

# Suffixes that can follow the apostrophe in a contraction.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SURROGATES = range(0xD800, 0xE000)
_CHARS_PER_BATCH = 2**16


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def decode_utf8(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode UTF-8 bytes into code points and their byte offsets, including the final end offset."""
    return _to_code_points(data.tobytes().decode()), np.flatnonzero(
        np.append(data & 0xC0 != 0x80, True)
    )


def character_classes() -> np.ndarray:
    """Return the class of every code point according to `tokenizers`, whose Unicode tables differ from Python's."""
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, negated_pattern in {
        LETTER: r"\P{L}+",
        DIGIT: r"\P{N}+",
        WHITE_SPACE: r"\S+",
    }.items():
        class_filter = Replace(Regex(negated_pattern), "")
        for start in range(0, len(code_points), _CHARS_PER_BATCH):
            characters = (
                code_points[start : start + _CHARS_PER_BATCH]
                .tobytes()
                .decode("utf-32-le")
            )
            classes[_to_code_points(class_filter.normalize_str(characters))] = (
                char_class
            )
    return classes


def find_word_boundaries(
    data: np.ndarray, segment_offsets: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return the byte offset of each word in UTF-8 data, followed by the end offset of the last word.

    `segment_offsets` must include both ends of the data, and delimits segments that are split independently.
    """
    code_points, byte_offsets = decode_utf8(data)
    char_classes = classes[code_points]
    is_segment_boundary = np.zeros(len(byte_offsets), dtype=bool)
    is_segment_boundary[np.searchsorted(byte_offsets, segment_offsets)] = True

    # Split off the last whitespace character before a word. If it is a space, it becomes part of that word.
    precedes_word = (
        (char_classes[:-1] == WHITE_SPACE)
        & (char_classes[1:] != WHITE_SPACE)
        & ~is_segment_boundary[1:-1]
    )
    is_boundary = is_segment_boundary.copy()
    is_boundary[1:-1] |= (char_classes[1:] != char_classes[:-1]) & ~(
        precedes_word & (code_points[:-1] == ord(" "))
    )
    is_boundary[:-2] |= precedes_word

    apostrophes = np.flatnonzero(is_boundary[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_segment_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True
    return byte_offsets[is_boundary]
