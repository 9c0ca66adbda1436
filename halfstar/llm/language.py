"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each text is parsed into the longest phrases that occur in a sample of each language. Encoding a phrase's
position in a sample of n bytes takes log2(n) bits, so phrases * log2(n) / length estimates the cross entropy
regardless of sample size. The language with the lowest estimate is predicted.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    greatest,
    length,
    lit,
    pmod,
    sort_array,
    substring,
)

from halfstar.llm.arrays import as_numpy, lengths_to_offsets, slice_bounds, utf8_bytes
from halfstar.llm.corpus import (
    stratified_hash_sample,
    limit_text_batches,
    sanitized_text,
)
from halfstar.llm.suffix_automaton import CrossParser, Segments, SuffixAutomaton
from halfstar.sources.scratch import scratch_scope

_log = logging.getLogger(__name__)

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

_SPACE = ord(" ")
_BYTE_NORMALIZATION_TABLE = np.array(
    [
        byte if byte > 0x7F or chr(byte) in ascii_lowercase else _SPACE
        for byte in range(256)
    ],
    np.uint8,
)
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "bits_per_byte": pa.float64()}
)


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, collapse each run of ASCII non-letters to one space, and return the bytes and offsets."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    data = _BYTE_NORMALIZATION_TABLE[data]
    keep_mask = np.ones(len(data) + 1, dtype=bool)
    keep_mask[1:-1] = (data[1:] != _SPACE) | (data[:-1] != _SPACE)
    keep_mask[offsets] = True
    return data[keep_mask[:-1]], lengths_to_offsets(keep_mask)[offsets]


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one suffix automaton per language sample, ordered by language name."""

    automata: Mapping[str, SuffixAutomaton]

    @classmethod
    def of(cls, samples: Mapping[str, str]) -> "LanguageModel":
        """Build a model from one sample text per language."""
        normalized = {
            lang: _normalize_texts(pa.array([f" {samples[lang]} "]))[0].tobytes()
            for lang in sorted(samples)
        }
        return cls(
            {lang: SuffixAutomaton.of(text) for lang, text in normalized.items()}
        )

    def _classify(
        self, texts: pa.Array, parsers: Sequence[CrossParser]
    ) -> pa.StructArray:
        if not parsers:
            return pa.array(
                [{"lang_pred": UNDETERMINED, "score": 0.0}] * len(texts),
                _PREDICTION_TYPE,
            )
        data, offsets = _normalize_texts(texts)
        segments = Segments.of(data, offsets)
        phrase_bits = np.log2(
            [[max(automaton.n_bytes, 2)] for automaton in self.automata.values()]
        )
        bits = (
            np.array([parser.count_phrases(segments) for parser in parsers])
            * phrase_bits
        )
        min_bits = bits.min(axis=0)
        # Phrase counts vary by roughly their square root, so scale the softmax temperature to match.
        temperature = np.sqrt(np.maximum(min_bits, 1) * phrase_bits.mean()) / 4
        bits_with_baseline = np.vstack([bits, 8 * np.diff(offsets)])
        score = np.exp(
            -np.logaddexp.reduce((min_bits - bits_with_baseline) / temperature)
        )
        has_letter = as_numpy(pc.match_substring_regex(texts, LETTER_PATTERN))
        fields = [
            pa.array([*self.automata, UNDETERMINED]).take(
                np.where(has_letter, bits.argmin(axis=0), len(parsers))
            ),
            pa.array(score * has_letter),
            pa.array(min_bits / np.maximum(np.diff(offsets), 1), mask=~has_letter),
        ]
        return pa.StructArray.from_arrays(fields, fields=list(_PREDICTION_TYPE))

    def predict(self) -> Column:
        """Return a struct of `lang_pred`, `score` and `bits_per_byte` computed from each row's full `text`.

        `score` is near 1 for a confident prediction and 1 / k if k languages tie, with ties broken by
        language name. It is near 0 if the raw bytes are a shorter encoding than any language gives, as with
        an unknown script. Texts that are null or have no letters get `und` with score 0, as do all texts
        if the model has no languages. Each text is parsed whole, in time linear in its length.
        """

        @arrow_udf("lang_pred string, score double, bits_per_byte double")
        def cross_parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            parsers = None
            for texts in batches:
                parsers = parsers or [
                    CrossParser(automaton) for automaton in self.automata.values()
                ]
                chunks = [
                    self._classify(texts[start:end], parsers)
                    for start, end in slice_bounds(texts)
                ]
                yield pa.chunked_array(chunks, _PREDICTION_TYPE).combine_chunks()

        return cross_parse(sanitized_text())

    def keep_identified(
        self, documents: DataFrame, min_score: float = 0.4
    ) -> DataFrame:
        """Return the documents whose language score is at least `min_score`, unchanged.

        A model with no languages cannot score texts, so it logs a warning and keeps every text that contains a letter.
        """
        if min_score <= 0:
            raise ValueError("min_score must be positive")
        if not self.automata:
            _log.warning("no language was learned, so every text with a letter is kept")
            return documents.where(sanitized_text().rlike(LETTER_PATTERN))
        limit_text_batches(documents.sparkSession)
        return documents.where(self.predict()["score"] >= min_score)


def fit_language_model(
    documents: DataFrame,
    passages_per_language: int = 200,
    passage_chars: int = 250,
    max_languages: int = 200,
) -> LanguageModel:
    """Fit a model to the `text` of the documents whose `lang` is not null.

    One passage of `passage_chars` characters is taken from each text, at an offset derived from its hash. Each
    language's sample is the `passages_per_language` distinct passages with the lowest hashes, so duplicate rows
    and ids do not affect the result. An empty or unlabelled table produces a model with no languages. Each task
    needs about 300 bytes of memory per character across all samples.
    """
    limit_text_batches(documents.sparkSession)
    labelled_df = documents.where(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitized_text()
    )
    language_counts = (
        labelled_df.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(language_counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")

    passage_start = (
        pmod(F.hash("text"), greatest(length("text") - passage_chars + 1, lit(1))) + 1
    )
    passages_df = labelled_df.select(
        "lang", substring("text", passage_start, passage_chars).alias("passage")
    )
    with scratch_scope(documents.sparkSession):
        valid_df = passages_df.where(col("passage").rlike(LETTER_PATTERN))
        sampled_df = stratified_hash_sample(
            valid_df, passages_per_language, "lang", dict(language_counts)
        )
        language_samples_df = sampled_df.groupBy("lang").agg(
            array_join(sort_array(collect_list("passage")), " ")
        )
        return LanguageModel.of(dict(language_samples_df.collect()))
