import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm.collocations import score_phrases, top_collocations
from halfstar.llm.phrase_counts import (
    PhraseCounts,
    PhraseSettings,
    count_phrases,
    bin_pack,
)
from halfstar.llm.queries import phrase_collocations
from halfstar.llm.queries_sql import PHRASE_COLLOCATIONS
from halfstar.llm.word_suffixes import Suffixes
from halfstar.session import create_local_dataframe
from tests.helpers import assert_same_rows, to_tuples
from tests.llm.corpora import (
    corpus,
    make_document_rows,
    make_edge_case_rows,
    prose,
    run_corpus_sql,
)

COLUMNS = (
    "lang",
    "rank",
    "phrase",
    "count",
    "left_count",
    "right_count",
    "n_words",
    "score",
)
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_phrase_counts(rows, max_words):
    counts = Counter()
    for _, text, lang, *_ in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", segment)
            spans = (
                (i, i + n)
                for n in range(1, max_words + 1)
                for i in range(len(words) - n + 1)
            )
            counts.update(
                ("und" if lang is None else lang, *words[start:end])
                for start, end in spans
            )
    return counts


def reference_top_phrases(rows, settings, per_language, absorbing_percent):
    counts = reference_phrase_counts(rows, settings.max_words)
    totals = Counter()
    scored_by_lang = {}
    for (lang, *words), count in counts.items():
        totals[lang] += count * (len(words) == 1)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key) > 2 and count >= settings.min_count
    }
    subsumed = {
        subphrase
        for (lang, *words), count in candidates.items()
        for subphrase in (
            (lang, *words[i:j])
            for j in range(len(words) + 1)
            for i in range(j)
            if j - i < len(words)
        )
        if 100 * count >= absorbing_percent * counts[subphrase]
    }
    for lang, *words in candidates.keys() - subsumed:
        phrase_count, n_words = counts[lang, *words], totals[lang]
        split_counts = [
            (counts[lang, *words[:k]], counts[lang, *words[k:]])
            for k in range(1, len(words))
        ]
        score, _, left_count, right_count = min(
            (1000 * phrase_count * n_words // (x * y), k, x, y)
            for k, (x, y) in enumerate(split_counts)
        )
        scored_by_lang.setdefault(lang, []).append(
            (" ".join(words), phrase_count, left_count, right_count, n_words, score)
        )
    return [
        (lang, rank, *row)
        for lang, lang_rows in scored_by_lang.items()
        for rank, row in enumerate(
            sorted(lang_rows, key=lambda row: (-row[-1], -row[1], row[0].encode()))[
                :per_language
            ],
            1,
        )
    ]


def make_skewed_rows():
    """Return rows with a hot word, a hot phrase, a long run of one word, mixed case, all separators and several languages."""
    rng = random.Random(0)
    separators = [*" " * 30, "\t", "  ", *".,;:!?\n\v\f\r"]
    words = ["the"] * 6 + [
        "The",
        "of",
        "a",
        "É",
        "é",
        "\uffff",
        "😀",
        "x\x00y",
        "no\xa0break",
        "new york",
    ]
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(60))
        for _ in range(90)
    ]
    texts += [
        f"{prose(rng, 3)} all rights are reserved by us {prose(rng, 3)}"
        for _ in range(150)
    ] + ["la " * 400]
    langs = ["en", "en", "en", "de", None, "und", ""]
    return [
        row
        for text in texts
        for row in make_document_rows([text], lang=rng.choice(langs))
    ]


@pytest.mark.parametrize(
    "settings",
    [PhraseSettings(5, 3, 60), PhraseSettings(2, 1, 5000), PhraseSettings(7, 2)],
)
def test_counts_are_exact_regardless_of_partitioning(spark, settings):
    rows = make_skewed_rows()
    actual = count_phrases(corpus(spark, rows), settings)
    counts = reference_phrase_counts(rows, settings.max_words)
    expected = [
        (lang, " ".join(words), n)
        for (lang, *words), n in counts.items()
        if n >= settings.min_count
    ]
    assert_same_rows(actual.words.union(actual.phrases), expected)


def test_group_sizes_stay_near_budget_with_hot_word(spark):
    rng, budget = random.Random(1), 1500
    texts = [" ".join(f"the {prose(rng, 2)}" for _ in range(100)) for _ in range(100)]
    partitioning = count_phrases(
        corpus(spark, make_document_rows(texts)), PhraseSettings(5, 1, budget)
    ).partitioning
    suffixes = Suffixes.of_texts(
        pa.record_batch({"lang": ["en"] * len(texts), "text": texts}), 5, np.ones_like
    )
    group_sizes = np.bincount(partitioning.groups_of(suffixes, salt=0))
    assert (
        group_sizes.max() < 1.3 * budget
        and partitioning.n_groups < 1.3 * group_sizes.sum() / budget
    )


def test_bin_packing_stays_within_budget():
    sizes = np.random.default_rng(0).integers(6, 101, size=500)
    bin_sizes = np.bincount(bin_pack(sizes, 100), sizes)
    assert bin_sizes.max() <= 100 and bin_sizes.mean() > 80


@pytest.mark.parametrize(
    ("per_language", "absorbing_percent"), [(10**6, 100), (25, 70)]
)
def test_rankings_match_reference(spark, as_if_large, per_language, absorbing_percent):
    rows = [*make_skewed_rows(), *make_edge_case_rows()]
    settings = PhraseSettings(min_count=2, suffix_budget=4000)
    actual = top_collocations(
        corpus(spark, rows), per_language, settings, absorbing_percent
    )
    assert_same_rows(
        actual.select(*COLUMNS),
        reference_top_phrases(rows, settings, per_language, absorbing_percent),
    )


def test_scores_stay_exact_beyond_64_bits(spark):
    phrase_count = 10**15 + 1
    left_count = 3 * 10**15 + 3
    right_count = 10**16 + 1
    n_words = 3 * 10**16 + 2
    words = create_local_dataframe(
        spark,
        [("en", "x", left_count), ("en", "y", right_count)],
        "lang string, phrase string, count bigint",
    )
    phrases = create_local_dataframe(spark, [("en", "x y", phrase_count)], words.schema)
    counts = PhraseCounts(
        words,
        phrases,
        create_local_dataframe(spark, [("en", n_words)], "lang string, n_words bigint"),
        None,
    )
    assert (
        score_phrases(counts).first().score
        == 1000 * phrase_count * n_words // (left_count * right_count)
        == 999
    )


def test_report_matches_reference_sql(spark, medium_data):
    expected = run_corpus_sql(PHRASE_COLLOCATIONS, medium_data)
    actual = phrase_collocations(spark, medium_data).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert len(expected) > 0
    assert_same_rows(actual, expected)


def test_empty_corpus_has_no_collocations(spark, empty_corpus):
    assert to_tuples(phrase_collocations(spark, empty_corpus)) == []
