"""Suffix automaton construction and greedy cross-parsing of many texts against a reference text."""

from dataclasses import dataclass

import numpy as np

from halfstar.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums

# Texts are split into segments of this many bytes for vectorized parsing. Phrases can span segment boundaries.
SEGMENT_BYTES = 512
# Parses that start at different offsets almost always converge to the same state within this many bytes.
_WARMUP_BYTES = 128
# Pads the last segment of a text. This byte never occurs in UTF-8.
_PADDING = 0xFF


@dataclass(frozen=True)
class Segments:
    """Texts in a transposed layout for vectorized parsing: row `i` of `steps` holds byte `i` of every segment."""

    steps: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> "Segments":
        """Split the UTF-8 texts at the given offsets of `data` into padded, fixed-size segments."""
        lengths = np.diff(offsets)
        segment_offsets = lengths_to_offsets(-(-lengths // SEGMENT_BYTES))
        padded = np.full(segment_offsets[-1] * SEGMENT_BYTES, _PADDING, np.uint8)
        padded[concat_ranges(segment_offsets[:-1] * SEGMENT_BYTES, lengths)] = data
        return cls(
            np.ascontiguousarray(padded.reshape(-1, SEGMENT_BYTES).T), segment_offsets
        )


@dataclass(frozen=True)
class SuffixAutomaton:
    """The minimal automaton whose paths from state 0 match exactly the substrings of a text.

    Each row of `edges` is a transition: (source state, byte, target state).
    """

    n_bytes: int
    n_states: int
    edges: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> "SuffixAutomaton":
        """Build the automaton byte by byte, in linear time (Blumer et al., 1985)."""
        transitions: list[dict[int, int]] = [{}]
        links, max_lengths = [-1], [0]

        def add_state(length: int, suffix_link: int, outgoing: dict[int, int]) -> int:
            max_lengths.append(length)
            links.append(suffix_link)
            transitions.append(outgoing)
            return len(transitions) - 1

        last_state = 0
        for byte in text:
            suffix = last_state
            last_state = add_state(max_lengths[last_state] + 1, 0, {})
            while suffix >= 0 and byte not in transitions[suffix]:
                transitions[suffix][byte] = last_state
                suffix = links[suffix]
            if suffix < 0:
                continue
            next_state = links[last_state] = transitions[suffix][byte]
            if max_lengths[next_state] > max_lengths[suffix] + 1:
                clone = links[next_state] = links[last_state] = add_state(
                    max_lengths[suffix] + 1,
                    links[next_state],
                    dict(transitions[next_state]),
                )
                while suffix >= 0 and transitions[suffix].get(byte) == next_state:
                    transitions[suffix][byte] = clone
                    suffix = links[suffix]
        edges = (
            (state, byte, target)
            for state, outgoing in enumerate(transitions)
            for byte, target in outgoing.items()
        )
        return cls(len(text), len(transitions), np.fromiter(edges, (np.int32, 3)))


class CrossParser:
    """Splits texts into the fewest phrases, each a substring of the reference text or a single unknown byte.

    Greedy longest-match parsing is optimal. The automaton is expanded into a dense transition table in which
    a mismatch leads directly into the next phrase, so each step is one vectorized lookup across all segments.
    An entry stores the next state's row offset shifted left by one bit, with the low bit set if a phrase starts.
    """

    def __init__(self, automaton: SuffixAutomaton) -> None:
        sources, labels, targets = automaton.edges.T
        alphabet = np.unique(labels)
        unknown_column = len(alphabet)
        padding_column = len(alphabet) + 1
        width = len(alphabet) + 2
        self._column = np.full(256, unknown_column, np.int32)
        self._column[alphabet] = np.arange(len(alphabet))
        self._column[_PADDING] = padding_column

        table = np.zeros((automaton.n_states, width), np.uint32)
        table[sources, self._column[labels]] = 2 * width * targets.astype(np.uint32)
        table[0] |= 1
        np.copyto(table, table[0].copy(), where=table == 0)
        table[:, padding_column] = 0
        self._table = table.ravel()

    def _parse_side_by_side(
        self, steps: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Parse all segments from the given start states and return their phrase counts and end states."""
        phrase_counts = np.zeros_like(states)
        for step in steps:
            entries = self._table.take(states + self._column.take(step))
            phrase_counts += entries & 1
            states = entries >> 1
        return phrase_counts, states

    def _parse_alone(self, segment: np.ndarray, state: int) -> tuple[int, int]:
        table, n_phrases = memoryview(self._table), 0
        for column in self._column[segment].tolist():
            state, starts_phrase = divmod(table[state + column], 2)
            n_phrases += starts_phrase
        return n_phrases, state

    def count_phrases(self, segments: Segments) -> np.ndarray:
        """Return the number of phrases in each text.

        Each segment's start state is predicted by a warm-up parse over the tail of the previous segment.
        If that segment actually ends in a different state, the current one is reparsed from the correct state.
        """
        n_segments = segments.steps.shape[1]
        is_continuation = np.ones(n_segments + 1, dtype=bool)
        is_continuation[segments.offsets] = False
        _, warmup_states = self._parse_side_by_side(
            segments.steps[-_WARMUP_BYTES:], np.zeros(n_segments, np.uint32)
        )
        start_states = np.roll(warmup_states, 1) * is_continuation[:-1]
        phrase_counts, end_states = self._parse_side_by_side(
            segments.steps, start_states
        )

        for segment in np.flatnonzero(
            is_continuation[:-1] & (start_states != np.roll(end_states, 1))
        ).tolist():
            while (
                is_continuation[segment]
                and start_states[segment] != end_states[segment - 1]
            ):
                start_states[segment] = end_states[segment - 1]
                phrase_counts[segment], end_states[segment] = self._parse_alone(
                    segments.steps[:, segment], int(start_states[segment])
                )
                segment += 1
        return segment_sums(phrase_counts, segments.offsets)
