"""Tests for deobfuscation and toxicity scoring. The insults and obfuscated spellings are synthetic test data."""

import math
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.character_model import (
    BOUNDARY,
    words_to_code_points,
    fit_character_model,
)
from halfstar.llm.corpus import SCHEMAS
from halfstar.llm.deobfuscation import Decoder, deobfuscate_text
from halfstar.llm.toxicity import ToxicityModel, fit_toxicity_model
from halfstar.session import create_local_dataframe
from tests.llm.corpora import corpus, make_document_rows, make_edge_case_rows, prose

INSULTS = ["idiot", "stupid", "loser", "worthless", "scum"]
OBFUSCATED_SPELLINGS = {
    "1d10t": "idiot",
    "ID!OT!": "idiot!",
    "i d i o t": "idiot",
    "i.d.i.o.t.": "idiot.",
    "idiooooot": "idiot",
    "id\N{ZERO WIDTH SPACE}iot": "idiot",
    "stuupid": "stupid",
    "st*pid": "stupid",
    "$ t u p 1 d,": "stupid,",
    "l-0-s-3-r": "loser",
    "l000ser": "loser",
    "w0rthle$$": "worthless",
    "worthlesssss": "worthless",
    "5cum": "scum",
    "1 d 1 0 7": "idiot",
    "w.0.r.7.h.l.3.5.5": "worthless",
}
SHORT_WORDS = st.text("sto10$*.", min_size=1, max_size=5)
LONGER_WORDS = st.lists(
    st.sampled_from([*"p1d$", "stu", "los", "wort"]), min_size=2, max_size=5
).map("".join)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    toxic_texts = [
        f"{prose(rng, 20)} {rng.choice(INSULTS)} {prose(rng, 20)}, {rng.choice(INSULTS)}."
        for _ in range(80)
    ]
    # Add near-duplicates of one toxic text. Their benign words must not be learned as toxic.
    toxic_texts += [
        f"idiot loser stupid scum worthless gardening {prose(rng, 2)}"
        for _ in range(40)
    ]
    texts = [*toxic_texts, *(prose(rng, 50) for _ in range(400))]
    labels = [(i, 1, int(i < len(toxic_texts))) for i in range(len(texts))]
    labels += [
        (None, 1, 1),
        (300, 1, None),
        (9000, 1, 1),
        (9100, 1, 0),
        (9100, 1, 0),
        (123_456, 1, 1),
    ]
    documents_df = corpus(spark, [*make_document_rows(texts), *make_edge_case_rows()])
    return fit_toxicity_model(
        documents_df, create_local_dataframe(spark, labels, SCHEMAS["labels"])
    )


@pytest.fixture(scope="module")
def decoder(model):
    return Decoder(model.characters)


def column(spark, texts, expression) -> list:
    return [
        row[0]
        for row in corpus(spark, make_document_rows(texts)).select(expression).collect()
    ]


def path_score(decoder, chars, costs) -> float:
    n_histories, n_symbols = decoder.log_probabilities.shape
    history, score = 0, sum(costs)
    for symbol in (decoder.symbols[char] for char in chars if char >= 0):
        score += float(decoder.log_probabilities[history, symbol])
        history = (
            0 if symbol == BOUNDARY else (history * n_symbols + symbol) % n_histories
        )
    return score


@settings(max_examples=100, deadline=None)
@given(st.lists(SHORT_WORDS | LONGER_WORDS, min_size=1, max_size=4))
def test_viterbi_matches_brute_force_search(decoder, words):
    chars, offsets = words_to_code_points(pa.array(words))
    lattice = decoder.lattice(chars)
    best_path = decoder.best_path(lattice, offsets)
    for start, end in zip(offsets, offsets[1:]):
        candidates = [
            range(lattice.offsets[position], lattice.offsets[position + 1])
            for position in range(start, end)
        ]
        paths = [
            (lattice.chars[[*indices]], lattice.costs[[*indices]])
            for indices in product(*candidates)
        ]
        viterbi_score = max(
            path_score(decoder, *path)
            for path in paths
            if np.array_equal(path[0], best_path[start:end])
        )
        assert viterbi_score == pytest.approx(
            max(path_score(decoder, *path) for path in paths)
        )


def test_restores_obfuscated_spellings(spark, model):
    restored = column(
        spark,
        [f"the {word} there" for word in OBFUSCATED_SPELLINGS],
        deobfuscate_text(model.characters),
    )
    assert restored == [f"the {word} there" for word in OBFUSCATED_SPELLINGS.values()]


def test_restores_minority_script_words_with_large_alphabet(spark):
    # Synthetic data: runs of consecutive ideographs and an obfuscated Russian word.
    ideographs = " ".join(
        "".join(map(chr, range(start, start + 4)))
        for start in range(0x4E00, 0x4E00 + 20_000, 4)
    )
    texts = [*[ideographs] * 12, *["дурак"] * 10]
    char_model = fit_character_model(corpus(spark, make_document_rows(texts)))
    decoder = Decoder(char_model)
    assert (
        decoder.restore_words(pa.array(["дуурак", "ду-рак", "д.у.р.а.к"])).to_pylist()
        == ["дурак"] * 3
    )
    assert set(map(chr, char_model.alphabet)) == set("".join(texts)) - {" "}
    next_symbol_log_probs = decoder.log_probabilities[
        decoder.symbols[ord("д")], np.arange(char_model.n_symbols - 1)
    ]
    assert np.exp(next_symbol_log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_restores_word_at_any_offset_in_long_text_without_spaces(decoder):
    filler = prose(random.Random(3), 300).replace(" ", ",")[:1000]
    texts = [
        f"{filler[:offset]},w0rthle$$,{filler[offset:]}"
        for offset in range(len(filler))
    ]
    assert all(
        ",worthless," in restored
        for restored in decoder.restore_words(pa.array(texts)).to_pylist()
    )
    assert (
        decoder.restore_words(pa.array([".".join("idiot" * 100)]))[0]
        .as_py()
        .count("idiot")
        == 100
    )


def test_preserves_digits_outside_spelled_out_words(decoder):
    words = ["v1.2.3", "10.0.0.1", "1 0 5 3", "python-3.1.4"]
    assert decoder.restore_words(pa.array(words)).to_pylist() == words


def test_restores_rare_insult_despite_more_frequent_suffixes(spark):
    texts = [*["worthless"] * 30, *["tables cables handles " * 30] * 100]
    labels_df = create_local_dataframe(
        spark, [(i, 1, int(i < 30)) for i in range(len(texts))], SCHEMAS["labels"]
    )
    documents_df = corpus(
        spark, make_document_rows([f"{text} {i}" for i, text in enumerate(texts)])
    )
    char_models = (
        fit_character_model(documents_df),
        fit_toxicity_model(documents_df, labels_df).characters,
    )
    restored = [
        Decoder(model).restore_words(pa.array(["w0rthl355", "tables"])).to_pylist()
        for model in char_models
    ]
    assert restored == [["worthles5", "tables"], ["worthless", "tables"]]


def test_restores_words_with_non_bmp_letters(spark):
    word = "\U0001e922\U0001e923\U0001e924\U0001e925\U0001e926"
    decoder = Decoder(
        fit_character_model(corpus(spark, make_document_rows([word] * 10)))
    )
    assert (
        decoder.restore_words(
            pa.array([".".join(word), word + word[-1] * 4])
        ).to_pylist()
        == [word] * 2
    )


def test_character_model_caps_ngrams_and_keeps_full_alphabet(spark):
    rng = random.Random(4)
    letters = [*map(chr, range(0x4E00, 0x4F00))]
    for n_texts in (40, 200):
        texts = [
            "".join(rng.choices(letters, k=500)) + " idiot" for _ in range(n_texts)
        ]
        char_model = fit_character_model(
            corpus(spark, make_document_rows(texts)), max_grams=1000
        )
        assert set(map(chr, char_model.alphabet)) == {*letters, *"idiot"}
        assert (
            len(char_model.counts) <= 1000 + char_model.n_symbols
            and char_model.counts.sum() == 507 * n_texts
        )
        assert Decoder(char_model).restore_words(pa.array(["1d10t"])).to_pylist() == [
            "idiot"
        ]


def test_score_sums_weights_of_distinct_restored_words(spark, model):
    rng = random.Random(6)
    fixed_weight_model = ToxicityModel(
        model.characters,
        {"idiot": 1.5, "stup*": 0.7, "stupid": 9.0, "scum": -0.4},
        background=0.2,
    )
    texts = [
        " ".join(
            [prose(rng, 5), *rng.choices([*OBFUSCATED_SPELLINGS], k=rng.randrange(5))]
        )
        for _ in range(60)
    ]
    expected = []
    for restored in column(spark, texts, deobfuscate_text(model.characters)):
        log_odds = math.log(0.2 / 0.8)
        for word in set(re.findall(r"[^\W\d_]+", restored)):
            matches = (
                weight
                for term, weight in fixed_weight_model.lexicon.items()
                if re.fullmatch(term.replace("*", ".+"), word)
            )
            log_odds += next(matches, 0)
        expected.append(1 / (1 + math.exp(-log_odds)))
    assert column(spark, texts, fixed_weight_model.score()) == pytest.approx(expected)


def test_plain_text_is_unchanged(spark, model):
    texts = [
        prose(random.Random(5), 300),
        "in 2011, he-ing (there) $100 the$$$ an!",
        "語語 😀😀",
        "",
    ]
    assert column(spark, [*texts, None], deobfuscate_text(model.characters)) == [
        *texts,
        "",
    ]


def test_lexicon_contains_insults_but_not_cooccurring_words(model):
    assert set(model.lexicon) == set(INSULTS)


def test_single_obfuscated_insult_scores_toxic_regardless_of_text_length(spark, model):
    rng = random.Random(1)
    texts = [
        f"{prose(rng, rng.choice([5, 5000]))} {word} {prose(rng, 5)}"
        for word in OBFUSCATED_SPELLINGS
    ]
    assert min(column(spark, texts, model.score())) > 0.9


def test_benign_and_edge_case_texts_score_background_probability(spark, model):
    texts = ["gardening", *(row[1] for row in make_edge_case_rows())]
    assert 0 < model.background < 0.01
    assert column(spark, texts, model.score()) == pytest.approx(
        [model.background] * len(texts)
    )


def test_ambiguous_words_score_toxic_only_in_combination(spark):
    rng = random.Random(2)
    variants = [
        f"grobb{vowel}{consonant}" for vowel in "aeiou" for consonant in "lmnrst"
    ]
    toxic_texts = [
        " ".join([prose(rng, 30), *rng.sample(variants, rng.choice([2, 3]))])
        for _ in range(40)
    ]
    toxic_texts += [f"{prose(rng, 30)} idiot" for _ in range(20)]
    benign_texts = [
        f"{prose(rng, 30)} {word}"
        for word in [*rng.sample(variants, 10), *["grobb"] * 100, *[""] * 200]
    ]
    labels_df = create_local_dataframe(
        spark,
        [
            (i, 1, int(i < len(toxic_texts)))
            for i in range(len(toxic_texts + benign_texts))
        ],
        SCHEMAS["labels"],
    )
    fitted_model = fit_toxicity_model(
        corpus(spark, make_document_rows(toxic_texts + benign_texts)), labels_df
    )
    # The last text has two variants with the same prefix that do not appear in the training data.
    texts = [
        "grobb",
        "grobbal",
        "grobbal grobbal",
        "idiot",
        "grobbal grobbet",
        "grobbad grobbik",
    ]
    assert [score >= 0.7 for score in column(spark, texts, fitted_model.score())] == [
        False
    ] * 3 + [True] * 3


def test_model_fitted_without_labels_scores_nothing_as_toxic(spark):
    unlabeled_model = fit_toxicity_model(
        corpus(spark, make_edge_case_rows()[:5]),
        create_local_dataframe(spark, [], SCHEMAS["labels"]),
    )
    assert column(spark, ["idiot", None], unlabeled_model.score()) == pytest.approx(
        [0.1, 0.1]
    )
