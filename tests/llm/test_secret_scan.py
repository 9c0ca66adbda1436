"""Tests for secret scanning. All credentials in this module are fake."""

import hashlib
import math
import random
import time
from itertools import takewhile
from string import ascii_letters, ascii_lowercase, digits, hexdigits

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from halfstar.llm.queries import secret_report
from halfstar.llm.secret_features import Featurizer, extract_candidates
from halfstar.llm.secret_scan import find_candidates, train_secret_filter
from tests.helpers import assert_same_rows, to_tuples
from tests.llm.corpora import (
    corpus,
    make_document_rows,
    make_edge_case_rows,
    prose,
    with_duplicates,
)


def make_candidate_documents(seed: int, n: int) -> list[tuple]:
    """Generate documents with one candidate each: a secret for even IDs, a false positive for odd IDs."""
    rng, rows = random.Random(seed), []
    for doc_id in range(n):
        random_hex = rng.randbytes(20).hex()
        random_text = "".join(rng.choices(ascii_letters + digits, k=24))
        secrets = [
            (f'token = "{random_hex}"', "app/config.py"),
            (f"password={random_text}", "app/config.py"),
        ]
        false_positives = [
            (f'commit = "{random_hex}"', "app/config.py"),
            (f"password={random_text}", "tests/fixtures.py"),
            (
                f"password={''.join(rng.choices(['Your', 'Secret', 'Goes', 'Here'], k=5))}",
                "app/config.py",
            ),
            (f'token = "{rng.choice("x0*") * 40}"', "app/config.py"),
        ]
        snippet, path = rng.choice(false_positives if doc_id % 2 else secrets)
        rows += make_document_rows(
            [f"{prose(rng, 30)} {snippet} {prose(rng, 5)}"], doc_id, source=path
        )
    return rows


@pytest.fixture(scope="module")
def labelled(spark):
    candidates = find_candidates(corpus(spark, make_candidate_documents(seed=0, n=600)))
    return candidates.withColumn(
        "is_secret", when(col("doc_id") > 5, col("doc_id") % 2 == 0)
    )


@pytest.fixture(scope="module")
def secret_filter(labelled):
    return train_secret_filter(
        labelled.withColumn("after", when(col("doc_id") > 20, col("after")))
    )


def test_candidates_of_each_kind_have_exact_spans(spark):
    cases = {
        '語😀 api_key: "s3cr3t-value".': [("assigned", "s3cr3t-value")],
        "A_VERY_LONG_VARIABLE_NAME=hunter22.": [("assigned", "hunter22")],
        "url = postgres://admin:p4ssw0rd@db.example.com": [
            ("url_password", "p4ssw0rd")
        ],
        "password=Xk29fjq81Lm&next=https://a.example/": [("assigned", "Xk29fjq81Lm")],
        "use MADEUP0123456789ABCD, then bWFkZSB1cCBmb3IgdGVzdA==": [
            ("bare", "MADEUP0123456789ABCD"),
            ("bare", "bWFkZSB1cCBmb3IgdGVzdA=="),
        ],
        "-----BEGIN PRIVATE KEY-----\nbWFkZSB1cCBm\nb3IgdGVz\n-----END": [
            ("private_key", "bWFkZSB1cCBm\nb3IgdGVz")
        ],
        "Incomprehensibilities at https://example.com/a-long-plain/path-name": [],
    }
    candidates = find_candidates(corpus(spark, make_document_rows(cases))).collect()
    assert [
        [(row.kind, row.value) for row in candidates if row.doc_id == i]
        for i in range(len(cases))
    ] == [*cases.values()]
    assert all(
        [*cases][row.doc_id][row.start : row.end] == row.value for row in candidates
    )


def extract_values(texts) -> list[list[str]]:
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "path": [""] * len(texts), "text": texts}
    )
    values = [[] for _ in texts]
    for row in pa.Table.from_batches(extract_candidates([batch])).to_pylist():
        values[row["doc_id"]].append(row["value"])
    return values


def reference_extract_values(text: str) -> list[str]:
    """Extract URL passwords and assigned values character by character. Assumes the text has no long bare strings."""

    def read_while(start, predicate):
        return "".join(takewhile(predicate, text[start:]))

    def is_query_param_start(pos):
        name = read_while(pos + 1, lambda char: char.isalnum() or char in "_.-")
        return (
            text[pos] == "&"
            and name != ""
            and text.startswith("=", pos + 1 + len(name))
        )

    values, pos = [], 0
    while pos < len(text):
        value, end = "", pos + 1
        if text.startswith("://", pos):
            user, _, password = (
                userinfo := read_while(pos + 3, lambda char: char not in " /@")
            ).partition(":")
            if (
                user
                and len(password) >= 4
                and text.startswith("@", pos + 3 + len(userinfo))
            ):
                value, end = password, pos + 4 + len(userinfo)
        elif text[pos] in "=:":
            start = pos + 1 + text.startswith(":=", pos)
            start += len(read_while(start, " ".__eq__))
            start += text.startswith('"', start)
            raw_value = read_while(start, lambda char: char not in ' ",').partition(
                "://"
            )[0]
            is_scheme = raw_value.isalpha() and text.startswith(
                "://", start + len(raw_value)
            )
            if len(raw_value) >= 6 and raw_value[0] not in "/=" and not is_scheme:
                end = next(
                    filter(
                        is_query_param_start, range(start + 6, start + len(raw_value))
                    ),
                    start + len(raw_value),
                )
                value = text[start:end]
        values, pos = values + [value.rstrip(".")] * bool(value.rstrip(".")), end
    return values


def test_candidates_match_reference_implementation():
    rng = random.Random(3)
    parts = [
        "key=",
        "key: ",
        ":=",
        "Xk2.",
        "9fj!",
        "&",
        "&u=",
        "://",
        "postgres://",
        ":",
        "@",
        "/.",
        " ",
        '"',
        ",",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(5000)]
    expected = [reference_extract_values(text) for text in texts]
    assert extract_values(texts) == expected and sum(map(len, expected)) > 1000


def test_scans_long_url_chains_in_linear_time():
    start_time = time.process_time()
    assert extract_values(["u=http://a.b/c&" * 140_000 + "password=Xk29fjq81Lm"]) == [
        ["Xk29fjq81Lm"]
    ]
    assert time.process_time() - start_time < 5


def test_features_match_expected_values():
    featurizer = Featurizer(
        frozenset({"pass"}),
        cues=["path:tests", "path:app", "name:key", "near:api", "sign:="],
    )
    value, char_classes = "passAB11-", "aaaaAA00_"
    transitions = [char_classes[i : i + 2] for i in range(8)]
    assert featurizer.features(
        "tests/a.py", 'apiKey = "', value, '" next'
    ) == pytest.approx(
        [
            9,
            -sum(math.log2(value.count(char) / 9) for char in value) / 9,
            sum(char in hexdigits for char in value) / 9,
            3 / 8,
            *(
                transitions.count(first + second) / 8
                for first in "aA0_"
                for second in "aA0_"
            ),
            2 / 8,
            1 / 8,
            4 / 9,
            *(1, 0, 1, 1, 1),
        ]
    )


def test_detects_secret_format_unseen_in_training(spark, labelled):
    rng = random.Random(4)
    values = [
        "-".join("".join(rng.choices(ascii_lowercase + digits, k=8)) for _ in range(3))
        for _ in range(100)
    ]
    rows = make_document_rows(
        [f"{prose(rng, 9)} secret: {value}" for value in values], source="app/config.py"
    )
    assert secret_report(corpus(spark, rows), labelled).where("is_secret").count() >= 90


def test_duplicate_rows_do_not_change_random_forest(spark, labelled):
    train_df = labelled.select("path", "before", "value", "after", "is_secret")
    baseline, duplicated = (
        train_secret_filter(df).forest for df in (train_df, with_duplicates(train_df))
    )
    assert baseline.featureImportances == duplicated.featureImportances


def test_filters_held_out_false_positives_by_value_context_and_path(
    spark, secret_filter
):
    predictions = to_tuples(
        secret_filter.scan(
            corpus(spark, make_candidate_documents(seed=1, n=400))
        ).select("doc_id", "is_secret")
    )
    assert len(predictions) == 400
    assert (
        sum(is_secret == (doc_id % 2 == 0) for doc_id, is_secret in predictions) >= 392
    )


def test_scan_handles_edge_cases_and_secret_at_end_of_long_text(spark, secret_filter):
    value = random.Random(0).randbytes(20).hex()
    long_row = (
        None,
        f'{prose(random.Random(0), 50_000)} token = "{value}"',
        None,
        "app/config.py",
        None,
    )
    result_df = secret_filter.scan(
        corpus(spark, [*make_edge_case_rows(), long_row, long_row])
    )
    expected = (
        None,
        len(long_row[1]) - 1,
        hashlib.sha256(value.encode()).hexdigest(),
        True,
    )
    assert_same_rows(
        result_df.select("doc_id", "end", "value_sha256", "is_secret"), [expected] * 2
    )
    assert secret_filter.scan(corpus(spark, [])).isEmpty()


@pytest.mark.parametrize("condition", ["false", "NOT is_secret"])
def test_flags_all_candidates_when_training_data_lacks_a_class(
    spark, labelled, condition
):
    result_df = train_secret_filter(labelled.where(condition)).scan(
        corpus(spark, make_candidate_documents(seed=2, n=4))
    )
    assert to_tuples(result_df.select("score", "is_secret")) == [(1.0, True)] * 4


def test_dictionary_coverage_counts_overlapping_words_once():
    featurizer = Featurizer(frozenset({"pass", "password", "sword"}), cues=[])
    assert [featurizer.coverage(value) for value in ("MyPassword", "x7Qz", "")] == [
        0.8,
        0,
        0,
    ]
