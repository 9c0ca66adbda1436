import math
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.arrays import lengths_to_offsets
from halfstar.llm.language import LanguageModel, fit_language_model
from halfstar.llm.suffix_automaton import CrossParser, Segments, SuffixAutomaton
from tests.helpers import assert_same_rows, to_tuples
from tests.llm.corpora import (
    SYLLABLES,
    corpus,
    make_document_rows,
    make_edge_case_rows,
    prose,
    with_extra_columns,
    with_duplicates,
)


def brute_force_phrases(text: bytes, sample: bytes) -> int:
    n_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        start, n_phrases = end, n_phrases + 1
    return n_phrases


def count_phrases(sample: bytes, texts: list[bytes]) -> list[int]:
    segments = Segments.of(
        np.frombuffer(b"".join(texts), np.uint8), lengths_to_offsets([*map(len, texts)])
    )
    return CrossParser(SuffixAutomaton.of(sample)).count_phrases(segments).tolist()


def predictions(spark, model, rows):
    return to_tuples(
        corpus(spark, rows)
        .select(model.predict().alias("found"))
        .select("found.lang_pred", "found.score")
    )


@settings(max_examples=150, deadline=None)
@given(
    st.text("abé", max_size=40),
    st.lists(st.text("abéz", max_size=30), max_size=4),
    st.sampled_from([1, 40]),
)
def test_phrase_counts_match_brute_force(sample, texts, repeats):
    sample, texts = sample.encode(), [text.encode() * repeats for text in texts]
    assert SuffixAutomaton.of(sample).n_states <= max(2 * len(sample), 1)
    assert count_phrases(sample, texts) == [
        brute_force_phrases(text, sample) for text in texts
    ]


def test_counts_long_phrases_and_parses_that_never_synchronize():
    rng = random.Random(0)
    sample = f"{prose(rng, 600)} aaaaaaa".encode()
    texts = [sample, sample[100:] * 3, b"a" * 30_001, b"", prose(rng, 3000).encode()]
    assert count_phrases(sample, texts) == [
        1,
        3,
        4286,
        0,
        brute_force_phrases(texts[-1], sample),
    ]


def test_predictions_and_scores_match_brute_force(spark):
    def normalize(text):
        return re.sub(rb"[^a-z\x80-\xff]+", b" ", text.lower().encode())

    rng, expected = random.Random(1), []
    samples = {
        "de": prose(rng, 50, "de"),
        "en": prose(rng, 400),
        "ru": prose(rng, 20, "ru"),
    }
    lang_pairs = [rng.sample([*samples], 2) for _ in range(60)]
    texts = [
        ", ".join(prose(rng, rng.choice([1, 2, 90]), lang) for lang in langs)
        for langs in lang_pairs
    ]
    normalized_samples = {
        lang: normalize(f" {sample} ") for lang, sample in samples.items()
    }
    for text in map(normalize, texts):
        bits = {
            lang: brute_force_phrases(text, sample) * math.log2(len(sample))
            for lang, sample in normalized_samples.items()
        }
        min_bits = min(bits.values())
        temperature = (
            math.sqrt(
                min_bits
                * np.mean(
                    [math.log2(len(sample)) for sample in normalized_samples.values()]
                )
            )
            / 4
        )
        score = 1 / sum(
            math.exp((min_bits - n_bits) / temperature)
            for n_bits in [*bits.values(), 8 * len(text)]
        )
        expected.append((min(bits, key=bits.get), pytest.approx(score)))
    assert (
        predictions(spark, LanguageModel.of(samples), make_document_rows(texts))
        == expected
    )


def test_duplicate_rows_do_not_change_model(spark):
    rng = random.Random(2)
    rows = [
        row
        for lang in ("en", "de")
        for row in make_document_rows(
            [prose(rng, 9, lang) for _ in range(90)], lang=lang
        )
    ]
    documents = corpus(spark, rows).select("lang", "text")
    baseline, duplicated = (
        fit_language_model(df, passages_per_language=20)
        for df in (documents, with_duplicates(documents))
    )
    assert baseline.automata.keys() == duplicated.automata.keys() == {"en", "de"}
    assert all(
        np.array_equal(baseline.automata[lang].edges, duplicated.automata[lang].edges)
        for lang in baseline.automata
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        *make_edge_case_rows(),
        *make_document_rows(["ein ein ein"] * 500, lang="de"),
    ]
    for lang, n_docs in {"en": 300, "de": 30, "ru": 5}.items():
        rows += make_document_rows(
            [prose(rng, 60, lang) for _ in range(n_docs)], lang=lang
        )
    return fit_language_model(corpus(spark, rows))


def test_identifies_unseen_texts_despite_class_imbalance_and_duplicates(spark, model):
    rng = random.Random(1)
    langs = rng.choices(list(SYLLABLES), k=100)
    results = predictions(
        spark, model, make_document_rows(prose(rng, 12, lang).upper() for lang in langs)
    )
    assert [lang for lang, _ in results] == langs
    assert min(score for _, score in results) > 0.95


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(2)
    assert (
        predictions(
            spark,
            model,
            make_document_rows([f"{prose(rng, 3000)} {prose(rng, 9000, 'de')}"]),
        )[0][0]
        == "de"
    )


def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    rows = [*make_edge_case_rows(), *make_document_rows(["語言學語言學語言學"])]
    results = predictions(spark, model, rows)
    for (_, text, *_), (lang, score) in zip(rows, results, strict=True):
        assert (
            (lang == "und") == (score == 0) == (not any(map(str.isalpha, text or "")))
        )
    assert 0 < results[-1][1] < 0.1
    identified_rows = [
        row for row, (_, score) in zip(rows, results, strict=True) if score >= 0.4
    ]
    assert_same_rows(
        model.keep_identified(corpus(spark, rows)), with_extra_columns(identified_rows)
    )


def test_ties_break_alphabetically_and_unlabeled_corpus_predicts_undetermined(spark):
    rows = make_document_rows(["some text"], lang=None)
    tie_score = pytest.approx(0.5)
    assert predictions(
        spark, LanguageModel.of({"nl": "some text", "af": "some text"}), rows
    ) == [("af", tie_score)]
    assert predictions(spark, fit_language_model(corpus(spark, rows)), rows) == [
        ("und", 0.0)
    ]


def test_raises_when_max_languages_exceeded(spark):
    rows = [row for lang in "abc" for row in make_document_rows(["text"], lang=lang)]
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(corpus(spark, rows), max_languages=2)
