"""Normalize leetspeak, letter spacing and repeated characters with a noisy channel model.

Each input character can be kept, replaced by a letter that it resembles, or dropped. These candidates
form a lattice, and the Viterbi algorithm finds the path with the highest sum of channel and
language-model log probabilities. Decoding is vectorized over all distinct words in a batch.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from halfstar.llm.arrays import (
    Words,
    as_numpy,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    slice_bounds,
    is_run_start,
)
from halfstar.llm.character_model import (
    BOUNDARY,
    N_CODE_POINTS,
    NGRAM_ORDER,
    CharacterModel,
    words_to_code_points,
)
from halfstar.llm.corpus import sanitized_text

# Maps each digit or symbol to the letters it can represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}
# Characters inserted between letters to obfuscate a word.
SEPARATORS = " .-_*~/·\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"
# Characters that normally appear next to words in unobfuscated text.
PUNCTUATION = "\n.,;:!?()[]'\"“”‘’«»"

_DROP = -1
_MIN_SPACED_LETTERS = 3
_SINGLE_CHARACTER_PATTERN = r"^[(\"']?[^|][.,;:!?)\"']*$"


@dataclass(frozen=True)
class ChannelModel:
    """Log probabilities for each way to decode an input character. Keeping a letter as is has no penalty."""

    as_letter: float = -2.0
    literal_inside_word: float = -7.0
    literal_beside_word: float = -5.0
    literal_separator: float = -2.0
    drop_doubled_letter: float = -6.0
    drop_stretched_letter: float = -0.5
    drop_lone_separator: float = -6.0
    drop_regular_separator: float = -0.5
    leetspeak: Mapping[str, str] = field(default_factory=LEETSPEAK.copy)


@dataclass(frozen=True)
class Lattice:
    """Decoding candidates for all positions. Those for position `i` are at `offsets[i]:offsets[i + 1]`."""

    offsets: np.ndarray
    chars: np.ndarray
    costs: np.ndarray


def _build_char_mask(chars: str) -> np.ndarray:
    mask = np.zeros(N_CODE_POINTS, dtype=bool)
    mask[[ord(char) for char in chars]] = True
    return mask


def _join_spaced_letters(words: Words) -> Words:
    """Merge each run of at least `_MIN_SPACED_LETTERS` single-character words into one word, keeping the spaces."""
    is_single_char = as_numpy(
        pc.match_substring_regex(words.vocabulary, _SINGLE_CHARACTER_PATTERN)
    )[words.ids]
    continues_run = np.zeros(len(is_single_char) + 1, dtype=bool)
    continues_run[1:-1] = is_single_char[1:] & is_single_char[:-1]
    continues_run[words.offsets] = False
    run_bounds = np.flatnonzero(~continues_run)
    spaced_runs = np.flatnonzero(np.diff(run_bounds) >= _MIN_SPACED_LETTERS)
    starts = run_bounds[spaced_runs]
    lengths = np.diff(run_bounds)[spaced_runs]
    letters = build_list_array(
        words.vocabulary.take(words.ids[concat_ranges(starts, lengths)]),
        lengths_to_offsets(lengths),
    )
    joined = pc.binary_join(letters, pa.scalar(" ", words.vocabulary.type))

    ids = words.ids.copy()
    keep_mask = np.ones(len(words.ids), dtype=bool)
    ids[starts] = len(words.vocabulary) + np.arange(len(starts))
    keep_mask[concat_ranges(starts + 1, lengths - 1)] = False
    return Words(
        pa.concat_arrays([words.vocabulary, joined]),
        ids[keep_mask],
        lengths_to_offsets(keep_mask)[words.offsets],
    )


def _is_spelled_out(
    is_letter: np.ndarray, in_word: np.ndarray, is_gap: np.ndarray
) -> np.ndarray:
    """Flag characters in sequences like `a.b.c`: single characters, one separator apart, including at least one letter."""
    is_connector = is_gap & ~np.roll(in_word, 2) & ~np.roll(in_word, -2)
    in_sequence = np.roll(is_connector, 1) | np.roll(is_connector, -1)
    positions = np.flatnonzero(in_sequence)
    sequence_ids = np.cumsum(~is_connector[positions - 1])
    in_sequence[positions] = (
        np.bincount(sequence_ids, is_letter[positions])[sequence_ids] > 0
    )
    return in_sequence


class Decoder:
    """Deobfuscates words using a character language model. Intended for use within a single task."""

    def __init__(
        self, model: CharacterModel, channel: ChannelModel = ChannelModel()
    ) -> None:
        self.channel = channel
        self.symbols = model.symbol_table()
        self.log_probabilities = model.log_probabilities()
        self._is_leet = _build_char_mask("".join(channel.leetspeak))
        self._is_separator = _build_char_mask(SEPARATORS)
        self._is_punctuation = _build_char_mask(PUNCTUATION)

    def lattice(self, chars: np.ndarray) -> Lattice:
        """Build the candidate lattice for newline-terminated words. A deletion is encoded as `_DROP` (-1)."""
        channel = self.channel
        is_repeat = chars == np.roll(chars, 1)
        ends_triple = is_repeat & np.roll(is_repeat, 1)
        is_stretched = ends_triple | np.roll(ends_triple, -1) | np.roll(ends_triple, -2)
        is_letter = self.symbols[chars] != BOUNDARY
        is_separator = self._is_separator[chars]
        is_digit = (chars >= ord("0")) & (chars <= ord("9"))
        # Treat a run of three or more identical non-digit symbols as formatting rather than leetspeak.
        is_leet = self._is_leet[chars] & (is_digit | ~is_stretched)
        in_word = is_letter | is_leet
        after_word = np.roll(in_word, 1)
        before_word = np.roll(in_word, -1)
        is_interior = after_word & before_word & ~np.roll(is_repeat, -1)
        is_spelled_out = _is_spelled_out(is_letter, in_word, is_separator & is_interior)
        in_number = np.roll(is_digit & ~is_spelled_out, 1) & np.roll(
            is_digit & ~is_spelled_out, -1
        )
        is_regularly_spaced = (
            ~np.roll(is_letter, 2) & ~np.roll(is_letter, -2) & ~in_number
        )
        beside_word = after_word | before_word | is_spelled_out
        # A word boundary rarely falls between two identical digits.
        is_embedded = is_interior | (is_digit & is_repeat)

        literal_costs = np.select(
            [
                is_letter,
                is_interior & is_separator,
                is_embedded,
                self._is_punctuation[chars],
                beside_word,
            ],
            [
                0,
                channel.literal_separator,
                channel.literal_inside_word,
                0,
                channel.literal_beside_word,
            ],
        )
        candidates = [(np.arange(len(chars)), chars, literal_costs)]
        for is_droppable, cost in (
            (in_word & is_repeat & is_stretched, channel.drop_stretched_letter),
            (is_letter & is_repeat & ~is_stretched, channel.drop_doubled_letter),
            (
                is_leet & is_repeat & ~is_stretched,
                channel.as_letter + channel.drop_doubled_letter,
            ),
            (
                is_separator & is_interior & is_regularly_spaced,
                channel.drop_regular_separator,
            ),
            (
                is_separator & is_interior & ~is_regularly_spaced,
                channel.drop_lone_separator,
            ),
        ):
            candidates.append(
                np.broadcast_arrays(np.flatnonzero(is_droppable), _DROP, cost)
            )
        leet_positions = np.flatnonzero(is_leet)
        for leet_char, letters in channel.leetspeak.items():
            positions = leet_positions[chars[leet_positions] == ord(leet_char)]
            candidates += [
                np.broadcast_arrays(positions, ord(letter), channel.as_letter)
                for letter in letters
            ]

        positions, candidate_chars, costs = map(
            np.concatenate, zip(*candidates, strict=True)
        )
        order = np.argsort(positions, kind="stable")
        return Lattice(
            lengths_to_offsets(np.bincount(positions)),
            candidate_chars[order],
            costs[order],
        )

    def _extended(self, histories: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        n_histories, n_symbols = self.log_probabilities.shape
        return (histories * n_symbols + symbols) % n_histories * (symbols != BOUNDARY)

    def best_path(self, lattice: Lattice, word_offsets: np.ndarray) -> np.ndarray:
        """Return the most likely character at each position, for words of any length delimited by `word_offsets`.

        A hypothesis is a position and an n-gram history. Each step extends every hypothesis with every
        candidate and keeps the best per position and history, breaking ties toward the more literal one.
        All paths converge where a full history is unambiguous, so the input is split at those points
        and the segments are decoded together.
        """
        symbols = self.symbols.take(lattice.chars, mode="clip")
        n_candidates = np.diff(lattice.offsets)
        is_segment_end = np.logical_and.reduce(
            [np.roll(n_candidates, lag) == 1 for lag in range(NGRAM_ORDER - 1)]
        )
        is_segment_end[word_offsets[1:] - 1] = True

        positions = np.flatnonzero(np.roll(is_segment_end, 1)) - 1
        histories = np.zeros_like(positions)
        for lag in reversed(range(NGRAM_ORDER - 1)):
            histories = self._extended(
                histories,
                symbols[lattice.offsets[:-1].take(positions - lag, mode="wrap")],
            )
        active = np.arange(len(positions))
        scores = np.zeros(len(positions))
        backpointers = []
        while len(active):
            next_positions = positions[active] + 1
            parents = np.repeat(active, n_candidates[next_positions])
            candidates = concat_ranges(
                lattice.offsets[next_positions], n_candidates[next_positions]
            )
            prev_histories = histories[parents]
            symbol = symbols[candidates]
            is_dropped = lattice.chars[candidates] == _DROP
            positions = positions[parents] + 1
            scores = (
                scores[parents]
                + lattice.costs[candidates]
                + self.log_probabilities[prev_histories, symbol] * ~is_dropped
            )
            histories = (
                np.where(
                    is_dropped, prev_histories, self._extended(prev_histories, symbol)
                )
                * ~is_segment_end[positions]
            )

            # Sort on two keys: with a large alphabet, a combined position and history key would overflow 64 bits.
            order = np.lexsort((histories, positions))
            is_group_start = is_run_start(positions[order], histories[order])
            max_scores = np.maximum.reduceat(
                scores[order], np.flatnonzero(is_group_start)
            )
            best = order[scores[order] == max_scores[np.cumsum(is_group_start) - 1]]
            best = best[is_run_start(positions[best], histories[best])]
            positions = positions[best]
            histories = histories[best]
            scores = scores[best]
            backpointers.append(
                np.array([positions, candidates[best], parents[best]], np.int32)
            )
            active = np.flatnonzero(~is_segment_end[positions])

        path = np.empty(len(n_candidates), np.int32)
        path_indices = np.zeros(0, np.int32)
        for positions, candidates, parents in reversed(backpointers):
            path_indices = np.concatenate(
                [path_indices, np.flatnonzero(is_segment_end[positions])]
            )
            path[positions[path_indices]] = lattice.chars[candidates[path_indices]]
            path_indices = parents[path_indices]
        return path

    def restore_words(self, words: pa.Array) -> pa.Array:
        """Return the most likely plain form of each lowercase word. Words with no letters, such as numbers, are unchanged."""
        chars, offsets = words_to_code_points(words)
        is_letter = self.symbols[chars] != BOUNDARY
        is_inner_separator = self._is_separator[chars] & (
            np.roll(chars, -1) != ord("\n")
        )
        is_ambiguous = (
            (chars == np.roll(chars, 1)) | self._is_leet[chars] | is_inner_separator
        )
        needs_decoding = np.logical_or.reduceat(
            is_ambiguous, offsets[:-1]
        ) & np.logical_or.reduceat(is_letter, offsets[:-1])

        lengths = np.diff(offsets)[needs_decoding]
        positions = concat_ranges(offsets[:-1][needs_decoding], lengths)
        restored = chars.copy()
        restored[positions] = self.best_path(
            self.lattice(chars[positions]), lengths_to_offsets(lengths)
        )
        lines = pa.array([restored[restored != _DROP].tobytes().decode("utf-32-le")])
        return pc.split_pattern(lines, "\n").flatten()[:-1]

    def restore(self, texts: pa.Array) -> Words:
        """Lowercase and tokenize the texts, and return their deobfuscated words."""
        words = _join_spaced_letters(Words.of(pc.utf8_lower(texts)))
        return Words(self.restore_words(words.vocabulary), words.ids, words.offsets)


def deobfuscate_text(
    model: CharacterModel, channel: ChannelModel = ChannelModel()
) -> Column:
    """Return the `text` column deobfuscated, lowercased and single-spaced. Nulls become empty strings."""

    @arrow_udf("string")
    def restore(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model, channel)
        for texts in batches:
            chunks = (
                decoder.restore(texts[start:end]) for start, end in slice_bounds(texts)
            )
            joined = [
                pc.binary_join(
                    build_list_array(chunk.vocabulary.take(chunk.ids), chunk.offsets),
                    " ",
                )
                for chunk in chunks
            ]
            yield pa.chunked_array(joined, pa.string()).combine_chunks()

    return restore(sanitized_text())
