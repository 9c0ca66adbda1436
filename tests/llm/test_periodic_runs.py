import hashlib
import random
import time
from collections import Counter
from fractions import Fraction
from itertools import groupby

import pyarrow as pa
import pytest

from halfstar.llm import periodic_runs
from halfstar.llm.arrays import Words
from halfstar.llm.periodic_runs import (
    PeriodicRunRule,
    collapse_periodic_runs,
    split_at_rare_words,
)
from halfstar.llm.queries import periodic_run_report
from tests.helpers import assert_same_rows, physical_plan, to_tuples
from tests.llm.corpora import (
    corpus,
    make_document_rows,
    make_edge_case_rows,
    prose,
    split_words,
)


def reference_runs(words, rule=PeriodicRunRule()):
    runs = []
    for period in range(1, len(words) // rule.min_repeats + 1):
        start = 0
        for is_match, group in groupby(
            a == b for a, b in zip(words, words[period:], strict=False)
        ):
            group_size = len(list(group))
            if is_match and group_size + period >= max(
                rule.min_words, rule.min_repeats * period
            ):
                segment = words[start : start + group_size + period]
                if not any(
                    segment[shift:] == segment[:-shift] for shift in range(1, period)
                ):
                    runs.append((start, len(segment), period))
            start += group_size
    return sorted(runs, key=lambda run: (run[0], run[2]))


def remove_runs(words, runs):
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]


def reference_report(doc_id, words):
    runs = reference_runs(words)
    top_run = min(
        runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None
    )
    hash_inputs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    ), " ".join(remove_runs(words, runs))
    top_run_fields = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *top_run_fields,
        *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
    )


def random_repetitive_words(rng, depth=3):
    """Generate a word list with nested, overlapping and near-threshold periodic runs."""
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 4))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in random_repetitive_words(rng, rng.randrange(depth))
    ]
    return (unit * 9)[
        : rng.randint(len(unit), min(9 * len(unit), 150 + len(unit)))
    ] + random_repetitive_words(rng, 0)


def fibonacci_word(length):
    previous, current = "a", "ab"
    while len(current) < length:
        previous, current = current, current + previous
    return list(current[:length])


@pytest.mark.parametrize(
    "rule", [PeriodicRunRule(), PeriodicRunRule(1, 3), PeriodicRunRule(7, 4)]
)
def test_runs_match_reference_implementation(spark, configure, rule):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    rng = random.Random(0)
    edge_cases = [
        fibonacci_word(700),
        ["a"] * 23,
        ["a"] * 24,
        ["a"] * 24,
        [],
        [*"abcdefgh"] * 3,
        ([*"abcdefghi"] * 3)[:-1],
    ]
    texts = [
        *edge_cases,
        *(
            random_repetitive_words(rng) + random_repetitive_words(rng)
            for _ in range(500)
        ),
    ]
    results = collapse_periodic_runs(
        corpus(spark, make_document_rows(map(" ".join, texts))), rule
    ).collect()
    assert (
        len(results) == len(texts) and sum(len(row.runs) > 1 for row in results) > 100
    )
    for row in results:
        words = texts[row.doc_id]
        runs = reference_runs(words, rule)
        assert (row.n_words, row.runs, row.collapsed) == (
            len(words),
            runs,
            " ".join(remove_runs(words, runs)),
        )


@pytest.mark.parametrize("shared_rounds", [1, 100])
def test_splitting_converges_to_segments_without_rare_words(monkeypatch, shared_rounds):
    monkeypatch.setattr(periodic_runs, "_SHARED_ROUNDS", shared_rounds)

    def reference_split(words, start):
        counts = Counter(words)
        rare_index = next((i for i, word in enumerate(words) if counts[word] < 3), None)
        if len(words) < 24 or rare_index is None:
            return [(start, len(words))] * (len(words) >= 24)
        return reference_split(words[:rare_index], start) + reference_split(
            words[rare_index + 1 :], start + rare_index + 1
        )

    rng = random.Random(1)
    words = [
        word
        for _ in range(12)
        for word in [*prose(rng, 40).split(), *random_repetitive_words(rng)]
    ]
    for step in range(120):
        words += [
            str(step // 3 + step % 3),
            *(random_repetitive_words(rng) if step % 25 == 0 else []),
        ]
    starts, lengths = split_at_rare_words(
        Words.of(pa.array([" ".join(words)])), PeriodicRunRule()
    )
    assert (
        sorted(zip(starts.tolist(), lengths.tolist(), strict=True))
        == reference_split(words, 0)
        != []
    )


def test_collapse_removes_only_repeats_and_preserves_whitespace(spark):
    text = "\tHead  line\n" + "ça  va\n" * 15 + " tail \r\n"
    (row,) = collapse_periodic_runs(corpus(spark, make_document_rows([text]))).collect()
    assert (row.runs, row.collapsed) == (
        [(2, 30, 2)],
        "\tHead  line\nça  va\n tail \r\n",
    )


def test_long_texts_are_processed_in_near_linear_time(spark):
    n_words, rng = 600_000, random.Random(2)
    runs_by_text = {
        " ".join(["la"] * n_words): [(0, n_words, 1)],
        " ".join([f"w{i}" for i in range(n_words // 3)] * 3): [
            (0, n_words, n_words // 3)
        ],
        " ".join(rng.choices("abcdefghijklmnop", k=n_words)): [],
        " ".join(str(i // 3 + i % 3) for i in range(n_words)): [],
        # The Thue-Morse word has no runs but causes many polynomial hash collisions between distinct blocks.
        " ".join("ab"[i.bit_count() % 2] for i in range(n_words)): [],
    }
    documents = corpus(spark, make_document_rows(runs_by_text))
    start_time = time.monotonic()
    result_df = collapse_periodic_runs(documents).select("doc_id", "runs")
    assert dict(result_df.collect()) == dict(enumerate(runs_by_text.values()))
    assert time.monotonic() - start_time < 90
    assert "Exchange" not in physical_plan(result_df)


def test_report_handles_edge_case_rows_and_ties(spark):
    rng = random.Random(3)
    tie_text = " ".join(["x y"] * 12 + ["|"] + ["p q r"] * 12)
    texts = [
        tie_text,
        f" \n{tie_text}\x0b",
        *(
            " ".join(random_repetitive_words(rng) + random_repetitive_words(rng))
            for _ in range(60)
        ),
    ]
    rows = [
        *make_document_rows(texts),
        *(row for row in make_edge_case_rows() if len(row[1] or "") < 10_000),
    ]
    expected = [
        reference_report(doc_id, split_words(text)) for doc_id, text, *_ in rows
    ]
    assert expected[0][:6] == (0, 2, 0, 24, 2, 12_000)
    assert_same_rows(periodic_run_report(corpus(spark, rows)), expected)


def test_empty_input_returns_no_rows(spark):
    assert to_tuples(periodic_run_report(corpus(spark, []))) == []


def test_rejects_min_repeats_below_three():
    with pytest.raises(ValueError, match="min_repeats"):
        PeriodicRunRule(min_repeats=2)
