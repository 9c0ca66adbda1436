"""Toxicity scoring that is robust to obfuscation by leetspeak, spacing and repetition.

Texts are first deobfuscated by `halfstar.llm.deobfuscation`. Each distinct word that matches a learned
lexicon then adds its weight to the text's log odds. One unambiguous insult is therefore enough even in a
long text, while a word that also occurs in non-toxic texts needs a second match.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    log1p,
    sort_array,
)

from halfstar.llm.arrays import (
    Words,
    as_numpy,
    build_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    slice_bounds,
    rebatch_by_text_size,
)
from halfstar.llm.character_model import MAX_NGRAMS, CharacterModel, fit_character_model
from halfstar.llm.corpus import hash_sample, text_key, sanitized_text
from halfstar.llm.deobfuscation import Decoder
from halfstar.operators.joins import Keyed, join_lookups
from halfstar.sources.scratch import scratch_scope, stage

# A term is a whole word, or a stem of one of these lengths plus `STEM_MARK`, a wildcard for one or more letters.
STEM_LENGTHS = (4, 5, 6, 7, 8)
STEM_MARK = "*"

_NON_LETTER_PATTERN = r"[^\pL\pM]+"
_EXAMPLE_SLICE_BYTES = 2**20
_WORD_SLICE_BYTES = 2**18
_WEIGHT_TOLERANCE = 1e-3


@dataclass(frozen=True)
class LexiconSettings:
    """Settings for learning the lexicon from at most `max_examples` labelled documents.

    Terms with at least `min_precision` are candidates for a greedy set cover. Each round selects the best
    term and scales the weight of the toxic examples it covers by `covered_weight`, until no term has
    `min_evidence` nats left. Examples covered by the same terms, such as near-duplicates, count as one.
    This excludes words that merely co-occur with insults. Within an example, a stem counts once per matching
    word, up to `max_stem_votes` times. `max_grams` limits the size of the character model; see
    `fit_character_model`. Insults are obfuscated far more often than other words, so the selected terms
    then add `disguised_share` to that model's counts.
    """

    max_examples: int = 20_000
    max_grams: int = MAX_NGRAMS
    min_precision: float = 0.6
    covered_weight: float = 0.8
    min_evidence: float = 6.0
    max_stem_votes: int = 2
    disguised_share: float = 0.03


def _split_into_letter_runs(words: Words) -> Words:
    """Split each word into runs of letters, dropping all other characters."""
    runs = Words.of(
        pc.replace_substring_regex(words.vocabulary, _NON_LETTER_PATTERN, " ")
    )
    counts = runs.counts[words.ids]
    return Words(
        runs.vocabulary,
        runs.ids[concat_ranges(runs.offsets[words.ids], counts)],
        lengths_to_offsets(counts)[words.offsets],
    )


def _expand_with_stems(vocabulary: pa.Array) -> pa.Array:
    """Return the words followed by their stems, grouped by stem length, with null where a word is too short."""
    stems = [
        pc.if_else(
            pc.greater(pc.utf8_length(vocabulary), length),
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(vocabulary, 0, length), STEM_MARK, ""
            ),
            None,
        )
        for length in STEM_LENGTHS
    ]
    return pa.concat_arrays([vocabulary, *stems])


def _distinct_pairs(
    row_ids: np.ndarray, word_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(as_numpy(pc.unique(pa.array(row_ids << 32 | word_ids))))
    return pairs >> 32, pairs & 0xFFFFFFFF


def _find_first_match(vocabulary: pa.Array, terms: Sequence[str]) -> np.ndarray:
    """Return the index of the first matching term for each word, or `len(terms)` if none matches."""
    term_indices = pc.index_in(
        _expand_with_stems(vocabulary), pa.array(terms, pa.string())
    ).fill_null(len(terms))
    return as_numpy(term_indices).reshape(1 + len(STEM_LENGTHS), -1).min(axis=0)


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _extract_terms(
    batches: Iterator[pa.RecordBatch], characters: CharacterModel, max_stem_votes: int
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with the `terms` of its distinct deobfuscated words, each up to `max_stem_votes` times."""
    decoder = None
    for batch in rebatch_by_text_size(batches, _EXAMPLE_SLICE_BYTES):
        decoder = decoder or Decoder(characters)
        words = _split_into_letter_runs(decoder.restore(batch["text"]))
        row_ids, ids = _distinct_pairs(lengths_to_segment_ids(words.counts), words.ids)
        terms = pc.dictionary_encode(_expand_with_stems(words.vocabulary))
        ids = as_numpy(terms.indices.fill_null(-1)).reshape(1 + len(STEM_LENGTHS), -1)[
            :, ids
        ]
        pairs, n_words = np.unique((row_ids << 32 | ids)[ids >= 0], return_counts=True)
        row_ids, ids = np.divmod(
            np.repeat(pairs, np.minimum(n_words, max_stem_votes)), 2**32
        )
        term_lists = build_list_array(
            terms.dictionary.take(ids),
            lengths_to_offsets(np.bincount(row_ids, minlength=len(batch))),
        )
        yield batch.drop_columns("text").append_column("terms", term_lists)


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation, a weighted lexicon, and the base rate for texts with no match.

    Each word takes the weight of the first term in `lexicon` that matches it.
    """

    characters: CharacterModel
    lexicon: Mapping[str, float]
    background: float

    def _score(self, words: Words) -> np.ndarray:
        weights = np.array([*self.lexicon.values(), 0.0])[
            _find_first_match(words.vocabulary, list(self.lexicon))
        ]
        hits = np.flatnonzero(weights[words.ids])
        row_ids, word_ids = _distinct_pairs(
            np.searchsorted(words.offsets, hits, side="right") - 1, words.ids[hits]
        )
        return _sigmoid(
            _logit(self.background)
            + np.bincount(row_ids, weights[word_ids], len(words.counts))
        )

    def score(self) -> Column:
        """Return the probability that each row's full `text` is toxic. Null or empty text scores `background`.

        Runtime is linear in text length, and highest for unbroken runs of obfuscated characters.
        """

        @arrow_udf("double")
        def score_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = None
            for texts in batches:
                decoder = decoder or Decoder(self.characters)
                deobfuscated = (
                    decoder.restore(texts[start:end])
                    for start, end in slice_bounds(texts)
                )
                scores = [
                    self._score(_split_into_letter_runs(words))
                    for words in deobfuscated
                ]
                yield pa.chunked_array(scores, pa.float64()).combine_chunks()

        return score_toxicity(sanitized_text())


def _build_training_examples(
    documents_df: DataFrame,
    labels_df: DataFrame,
    characters: CharacterModel,
    settings: LexiconSettings,
) -> DataFrame:
    """Return `text_key`, `toxic` and `terms` for a bounded sample of labelled documents, deduplicated by text."""
    valid_labels_df = labels_df.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    doc_ids_df = documents_df.select("doc_id").distinct().hint("merge")
    matched_labels_df = stage(
        valid_labels_df.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(doc_ids_df, "doc_id")
    )
    texts_df = documents_df.select("doc_id", "text").join(
        broadcast(hash_sample(matched_labels_df, settings.max_examples)), "doc_id"
    )
    extract_terms = partial(
        _extract_terms, characters=characters, max_stem_votes=settings.max_stem_votes
    )
    return stage(
        texts_df.groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy(sanitized_text())
        .agg(F.max("toxic").alias("toxic"))
        .select(text_key(), "toxic", "text")
        .mapInArrow(
            extract_terms, "text_key bigint, toxic boolean, terms array<string>"
        )
    )


def _find_candidate_terms(
    examples_df: DataFrame, settings: LexiconSettings
) -> pa.Table:
    """Return the candidate terms, each with the keys of the toxic examples that contain it.

    Evidence never increases during selection, so terms below `min_evidence` can be pruned here.
    """
    occurrences_df = examples_df.select(
        "text_key", "toxic", explode("terms").alias("term")
    )
    base_rate = occurrences_df.agg((count_if("toxic") + 1) / (count("*") + 2)).first()[
        0
    ]
    n_toxic = col("n_toxic")
    n_all = col("n_all")
    precision = col("precision")
    candidates_df = (
        occurrences_df.groupBy("term")
        .agg(count_if("toxic").alias("n_toxic"), count("*").alias("n_all"))
        .withColumn("precision", (n_toxic + base_rate) / (n_all + 1))
        .where((precision >= settings.min_precision) & (precision > base_rate))
        .withColumn("support", F.log(precision) - log(base_rate))
        .withColumn(
            "objection", (n_all - n_toxic) * (log(1 - base_rate) - log1p(-precision))
        )
        .where(n_toxic * col("support") - col("objection") >= settings.min_evidence)
    )
    toxic_matches_df = join_lookups(
        occurrences_df.where("toxic"), Keyed(stage(candidates_df), "term"), how="inner"
    )
    return (
        toxic_matches_df.groupBy(*candidates_df.columns)
        .agg(sort_array(collect_list("text_key")).alias("keys"))
        .toArrow()
    )


def _greedy_set_cover(
    candidates: pa.Table, settings: LexiconSettings
) -> dict[str, float]:
    """Select terms by greedy weighted set cover and return their precisions in descending order."""
    # Sort by specificity, so that ties in evidence go to the most specific term.
    rows = candidates.to_pylist()
    rows.sort(
        key=lambda row: (
            row["term"].endswith(STEM_MARK),
            -len(row["term"]),
            row["term"],
        )
    )
    stems = [row["term"].removesuffix(STEM_MARK) for row in rows]
    support, penalty = (
        np.array([row[name] for row in rows]) for name in ("support", "objection")
    )
    term_ids = lengths_to_segment_ids(
        np.array([len(row["keys"]) for row in rows], np.int64)
    )
    keys, example_ids = np.unique(
        [key for row in rows for key in row["keys"]], return_inverse=True
    )
    pairs, pair_counts = np.unique(term_ids << 32 | example_ids, return_counts=True)
    term_ids, example_ids = np.divmod(pairs, 2**32)

    # Examples covered by the same selected terms share a cover group. Group 0 means not yet covered.
    weights = pair_counts.astype(float)
    cover_groups = np.zeros(len(keys), np.int64)
    lexicon = {}
    while len(lexicon) < len(rows):
        dedup_keys = np.where(
            cover_groups[example_ids] > 0,
            len(keys) + cover_groups[example_ids],
            example_ids,
        )
        unique_indices = np.unique(term_ids << 32 | dedup_keys, return_index=True)[1]
        evidence = (
            np.bincount(term_ids[unique_indices], weights[unique_indices]) * support
            - penalty
        )
        best = evidence.argmax()
        if evidence[best] < settings.min_evidence:
            break
        lexicon[rows[best]["term"]], penalty[best] = rows[best]["precision"], np.inf
        covered_ids = example_ids[term_ids == best]
        cover_groups[covered_ids] = (
            cover_groups.max()
            + 1
            + np.unique(cover_groups[covered_ids], return_inverse=True)[1]
        )
        # Other stems of the same word are redundant in the covered examples, so zero their weight there.
        is_related = np.array(
            [
                stem.startswith(stems[best]) or stems[best].startswith(stem)
                for stem in stems
            ]
        )
        is_covered = np.isin(example_ids, covered_ids)
        weights[is_covered] *= (
            settings.covered_weight * ~is_related[term_ids[is_covered]]
        )
    return dict(sorted(lexicon.items(), key=lambda entry: -entry[1]))


def _count_hit_patterns(examples_df: DataFrame, terms: Sequence[str]) -> pa.Table:
    """Group examples by `hits`, the indices of the terms their words match, and count `n_toxic` and `n_all`."""

    @arrow_udf("array<int>")
    def match_terms(words: pa.Array) -> pa.Array:
        flat_words = words.flatten()
        offsets = lengths_to_offsets(as_numpy(words.value_lengths()))
        chunks = [
            _find_first_match(flat_words[start:end], terms)
            for start, end in slice_bounds(flat_words, _WORD_SLICE_BYTES)
        ]
        return build_list_array(
            pa.chunked_array(chunks, pa.int32()).combine_chunks(), offsets
        )

    term_indices = match_terms(
        F.filter("terms", lambda term: ~term.endswith(STEM_MARK))
    )
    hits = sort_array(array_remove(term_indices, len(terms))).alias("hits")
    counts = count_if("toxic").alias("n_toxic"), count("*").alias("n_all")
    return (
        examples_df.select(hits, "toxic")
        .groupBy("hits")
        .agg(*counts)
        .orderBy("hits")
        .toArrow()
    )


def _fit_weights(
    patterns: pa.Table, precisions: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit term weights by logistic regression, and return them with the base rate for texts with no hits.

    As a prior, each term gets one pseudo-example in which it is the only hit, labelled with its precision.
    """
    hits, n_toxic, n_all = (
        patterns[name].combine_chunks() for name in ("hits", "n_toxic", "n_all")
    )
    pseudo_counts = np.ones(len(precisions), np.int64)
    term_ids = np.append(hits.flatten(), np.arange(len(precisions)))
    n_hits = np.append(hits.value_lengths(), pseudo_counts)
    pattern_ids, n_toxic, n_all = (
        lengths_to_segment_ids(n_hits),
        np.append(n_toxic, precisions),
        np.append(n_all, pseudo_counts),
    )
    background = float(
        (n_toxic[n_hits == 0].sum() + 0.1) / (n_all[n_hits == 0].sum() + 1)
    )

    def log_odds(weights: np.ndarray) -> np.ndarray:
        return _logit(background) + np.bincount(
            pattern_ids, weights[term_ids], len(n_hits)
        )

    def loss(weights: np.ndarray) -> float:
        return n_all @ np.logaddexp(0, log_odds(weights)) - n_toxic @ log_odds(weights)

    weights = step = _logit(precisions) - _logit(background)
    while np.abs(step).max(initial=0) > _WEIGHT_TOLERANCE:
        probabilities = _sigmoid(log_odds(weights))
        gradient = np.bincount(term_ids, (n_toxic - n_all * probabilities)[pattern_ids])
        curvature = np.bincount(
            term_ids,
            (n_all * probabilities * (1 - probabilities) * n_hits)[pattern_ids],
        )
        # Take a Newton step per weight, damped to magnitude below 1 and halved until the loss decreases.
        step = gradient / (curvature + np.abs(gradient))
        while (
            loss(weights + step) >= loss(weights)
            and np.abs(step).max() > _WEIGHT_TOLERANCE
        ):
            step /= 2
        weights = weights + step
    return weights, background


def fit_toxicity_model(
    documents_df: DataFrame,
    labels_df: DataFrame,
    settings: LexiconSettings = LexiconSettings(),
) -> ToxicityModel:
    """Fit the character model on all documents, and the lexicon on those with a `toxic` label in `labels_df`.

    Labels with a null `doc_id` or `toxic`, or with no matching document, are ignored. Duplicate texts count
    once and are toxic if any of their labels is. If texts share a `doc_id`, the lexicographic maximum is used.
    With no toxic examples, the lexicon is empty and every text gets the same score, below 0.5.
    """
    with scratch_scope(documents_df.sparkSession):
        characters = fit_character_model(documents_df, settings.max_grams)
        examples_df = _build_training_examples(
            documents_df, labels_df, characters, settings
        )
        precisions = _greedy_set_cover(
            _find_candidate_terms(examples_df, settings), settings
        )
        patterns = _count_hit_patterns(examples_df, list(precisions))
    weights, background = _fit_weights(patterns, np.array([*precisions.values()]))
    prefixes = [
        term.removesuffix(STEM_MARK) if term.endswith(STEM_MARK) else f"{term} "
        for term in precisions
    ]
    characters = characters.expecting(prefixes, settings.disguised_share)
    return ToxicityModel(
        characters, dict(zip(precisions, weights.tolist(), strict=True)), background
    )
