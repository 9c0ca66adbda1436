"""Extract candidate secrets from text and compute their numeric features for classification."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, product
from math import log2
from string import hexdigits

import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.arrays import rebatch_by_text_size

# An assigned value cannot be a plain URL, and ends before a URL or the next query string parameter.
_ASSIGNMENT_PATTERN = r"""(?::=|=>|[=:])[ \t]{0,8}["']?"""
_VALUE_CHAR_PATTERN = r"""[^\s"'<>,;]"""
_VALUE_PATTERN = rf"(?![/=]|[A-Za-z+]{{1,32}}://)(?:(?!://){_VALUE_CHAR_PATTERN}){{6}}(?:(?!://|&[\w.-]{{1,32}}=){_VALUE_CHAR_PATTERN})*+"

# One pattern per candidate kind. They are deliberately permissive: the classifier removes false positives.
SECRET_PATTERNS = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*(?P<private_key>[A-Za-z0-9+/=][A-Za-z0-9+/=\s]{15,})",
    r"://[^\s:/@]{1,64}:(?P<url_password>[^\s/@]{4,})@",
    rf"{_ASSIGNMENT_PATTERN}(?P<assigned>{_VALUE_PATTERN})",
    r"(?P<bare>[A-Za-z0-9_+/-]{16,}={0,2})",
)
CONTEXT_CHARS = 48
CONTEXT_WORDS = 3
WORD_LENGTHS = range(3, 13)

CANDIDATE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "path": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "kind": pa.string(),
        "before": pa.string(),
        "value": pa.string(),
        "after": pa.string(),
    }
)

_CANDIDATE_RE = re.compile("|".join(SECRET_PATTERNS), re.ASCII)
# Variant without lookaheads, so Arrow's much faster regex engine can filter out texts with no candidates.
_PREFILTER_PATTERN = _CANDIDATE_RE.pattern.replace(
    _VALUE_PATTERN, f"{_VALUE_CHAR_PATTERN}{{6}}"
)
_PLAIN_WORDS_RE = re.compile(r"/*[A-Z]?[a-z/-]*=*")
_NAME_AND_EQUALS_RE = re.compile(r"[A-Za-z_-]+=")
_WORD_RE = re.compile(r"[A-Z]?[^\W\dA-Z_]+|[A-Z]+(?![a-z])")
_CHAR_CLASSES = "aA0_"


def _find_candidate_spans(text: str) -> Iterator[tuple[str, int, int]]:
    position = 0
    while match := _CANDIDATE_RE.search(text, position):
        kind, position = match.lastgroup, match.end()
        start = match.start(kind)
        value = match[kind].rstrip(".)] \t\r\n")
        if kind == "bare" and _NAME_AND_EQUALS_RE.fullmatch(value):
            position -= 1
        elif value and not (kind == "bare" and _PLAIN_WORDS_RE.fullmatch(value)):
            yield kind, start, start + len(value)


def extract_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract candidate secrets as `CANDIDATE_SCHEMA` rows from batches of `doc_id`, `path` and `text`."""
    for batch in rebatch_by_text_size(batches):
        candidates = [
            {
                "doc_id": row["doc_id"],
                "path": row["path"],
                "start": start,
                "end": end,
                "kind": kind,
                "before": row["text"][max(start - CONTEXT_CHARS, 0) : start],
                "value": row["text"][start:end],
                "after": row["text"][end : end + CONTEXT_CHARS],
            }
            for row in batch.filter(
                pc.match_substring_regex(batch["text"], _PREFILTER_PATTERN)
            ).to_pylist()
            for kind, start, end in _find_candidate_spans(row["text"])
        ]
        yield pa.RecordBatch.from_pylist(candidates, CANDIDATE_SCHEMA)


def _split_words(text: str) -> list[str]:
    """Split text into lowercase words, also splitting snake_case and camelCase identifiers."""
    return [word.lower() for word in _WORD_RE.findall(text)]


def _extract_context_features(
    path: str, before: str, value: str, after: str
) -> set[str]:
    """Return categorical features for the path words, neighbouring words, preceding delimiter and value prefix."""
    words_before = _split_words(before)[-CONTEXT_WORDS:]
    words_after = _split_words(after)[:CONTEXT_WORDS]
    delimiter = before.rstrip(" \t\"'")[-1:]
    return {
        *(f"path:{word}" for word in _split_words(path)),
        *(f"near:{word}" for word in words_before + words_after),
        *(f"name:{word}" for word in words_before[-1:]),
        f"sign:{'' if delimiter.isalnum() else delimiter}",
        f"lead:{value[:4]}",
    }


def _classify_char(char: str) -> str:
    return (
        "a"
        if char.islower()
        else "A" if char.isupper() else "0" if char.isdigit() else "_"
    )


def _most_common(counts: Counter, limit: int) -> list[str]:
    return sorted(
        (entry for entry, n in counts.items() if n > 1),
        key=lambda entry: (-counts[entry], entry),
    )[:limit]


@dataclass(frozen=True)
class Featurizer:
    """Converts a candidate's `path`, `before`, `value` and `after` into a feature vector."""

    dictionary: frozenset[str]
    cues: Sequence[str]

    @classmethod
    def fit(
        cls, findings: Iterable[Sequence], dictionary_size: int, n_cues: int
    ) -> "Featurizer":
        """Learn a dictionary of non-secret words and the most frequent context features (`cues`).

        Each finding is a `(path, before, value, after, is_secret)` tuple.
        """
        word_counts, context_counts = Counter(), Counter()
        for path, before, value, after, is_secret in findings:
            non_secret_words = set(
                _split_words(f"{before} {after} {'' if is_secret else value}")
            )
            word_counts.update(
                word
                for word in non_secret_words
                if len(word) in WORD_LENGTHS and word.strip(hexdigits)
            )
            context_counts.update(_extract_context_features(path, before, value, after))
        return cls(
            frozenset(_most_common(word_counts, dictionary_size)),
            _most_common(context_counts, n_cues),
        )

    def coverage(self, value: str) -> float:
        """Return the fraction of a value's characters that are covered by dictionary words."""
        lower = value.lower()
        n_covered = 0
        covered_end = 0
        for start in range(len(lower)):
            matches = (
                word
                for length in WORD_LENGTHS
                if (word := lower[start : start + length]) in self.dictionary
            )
            covered_end = max(covered_end, start + max(map(len, matches), default=0))
            n_covered += start < covered_end
        return n_covered / max(len(lower), 1)

    def features(self, path: str, before: str, value: str, after: str) -> list[float]:
        """Compute length, entropy, character transition and dictionary coverage features, plus a flag per cue."""
        n_chars = max(len(value), 1)
        n_bigrams = max(len(value) - 1, 1)
        transitions = Counter(pairwise(map(_classify_char, value)))
        code_point_deltas = Counter(
            ord(second) - ord(first) for first, second in pairwise(value)
        )
        context_features = _extract_context_features(path, before, value, after)
        return [
            float(len(value)),
            sum(n / n_chars * log2(n_chars / n) for n in Counter(value).values()),
            sum(char in hexdigits for char in value) / n_chars,
            sum(n for (first, second), n in transitions.items() if first != second)
            / n_bigrams,
            *(
                transitions[pair] / n_bigrams
                for pair in product(_CHAR_CLASSES, repeat=2)
            ),
            code_point_deltas[0] / n_bigrams,
            code_point_deltas[1] / n_bigrams,
            self.coverage(value),
            *(float(cue in context_features) for cue in self.cues),
        ]

    def append_features(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Append a `features` column to each batch of candidates."""
        for batch in batches:
            columns = (
                batch[name].to_pylist() for name in ("path", "before", "value", "after")
            )
            yield batch.append_column(
                "features",
                pa.array(map(self.features, *columns), pa.list_(pa.float64())),
            )
