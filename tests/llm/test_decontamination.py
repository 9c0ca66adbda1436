import random
import re
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from halfstar.llm.corpus import SCHEMAS
from halfstar.llm.decontamination import find_contamination, winnow
from halfstar.session import create_local_dataframe
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    corpus,
    make_document_rows,
    make_edge_case_rows,
    prose,
    with_extra_columns,
)


def split_normalized_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force_contamination(text, items, window):
    words = split_normalized_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_normalized_words(item_text)
        width = min(len(item_words), window)
        ngrams = {
            tuple(item_words[i : i + width])
            for i in range(len(item_words) - width + 1)
            if width
        }
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in ngrams:
                hit_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    runs = [
        [pos for _, pos in run]
        for _, run in groupby(
            enumerate(sorted(hit_positions)), lambda pair: pair[1] - pair[0]
        )
    ]
    return (
        len(words),
        len(hit_positions),
        [(run[0], run[-1] + 1) for run in runs],
        sorted(map(str, matched_ids - {None})),
    )


def assert_matches_brute_force(spark, rows, items, window=10):
    result = find_contamination(
        corpus(spark, rows),
        create_local_dataframe(spark, items, SCHEMAS["benchmark"]),
        window,
    )
    expected = [
        (row[0], *brute_force_contamination(row[1], items, window)) for row in rows
    ]
    assert 0 < sum(n_hit > 0 for _, _, n_hit, *_ in expected) < len(rows)
    assert_same_rows(
        [
            (*row[:3], [*map(tuple, row.spans)], row.item_ids)
            for row in result.report().collect()
        ],
        expected,
    )
    clean_rows = [
        row for row, (_, _, n_hit, *_) in zip(rows, expected, strict=True) if not n_hit
    ]
    assert_same_rows(result.clean_documents(), with_extra_columns(clean_rows))


def test_detects_only_spans_of_at_least_window_length(spark):
    rng = random.Random(0)
    items = [(i, prose(rng, 30)) for i in (2, 10, 1)]
    texts = [f"{items[0][1]} {items[1][1]}. {items[2][1].upper().replace(' ', ', ')}"]
    for length in (9, 10, 11, 17):
        for start in range(31 - length):
            excerpt = " ".join(items[0][1].split()[start : start + length])
            texts.append(
                f"{prose(rng, rng.choice([0, 1, 20]))} {excerpt} {prose(rng, rng.choice([0, 1, 20]))}"
            )
    assert_matches_brute_force(spark, make_document_rows(texts), items)


@pytest.mark.parametrize("window", [4, 10])
def test_handles_repetitive_text_and_varying_item_lengths(spark, window):
    rng = random.Random(window)
    items = [(n, " ".join(rng.choices("ab", k=n))) for n in (5, 6, 7, 8, 9, 10, 11, 25)]
    items += [(1, "c"), (2, "d d"), (3, "a d b"), (4, "b " * 40)]
    texts = [
        " ".join(rng.choices("abcd", [50, 50, 1, 4], k=rng.randrange(30)))
        for _ in range(200)
    ]
    assert_matches_brute_force(
        spark, make_document_rows([*texts, "b " * 300]), items, window
    )


def test_handles_edge_cases_without_broadcast_joins(spark, as_if_large):
    shared_text = prose(random.Random(0), 12)
    rows = [
        *make_edge_case_rows(),
        *make_document_rows([shared_text] * 60),
        *make_document_rows([f"{i} {shared_text}" for i in range(60)], 100),
    ]
    items = [
        (None, rows[10][1]),
        (1, None),
        (2, "?!"),
        (3, "ÇÖdÉ"),
        (4, "çödé"),
        (5, rows[17][1][-900:]),
    ]
    assert_matches_brute_force(
        spark,
        rows,
        [*items, items[-1], *((100 + i, f"{shared_text} {i}") for i in range(30))],
    )


def test_winnowing_covers_all_windows_with_few_fingerprints(spark):
    words_df = create_local_dataframe(
        spark, [([str(i) for i in range(5000)],)], "words array<string>"
    )
    fingerprints = words_df.select(winnow(col("words"), 10)).first()[0]
    assert len(fingerprints) < 0.35 * 5000
    assert [
        start for fp in fingerprints for start in range(fp.first, fp.last + 1)
    ] == list(range(1, 4992))
