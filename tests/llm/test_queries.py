"""Tests for the corpus report queries on stored, edge-case and empty tables."""

import zlib

import pytest

from halfstar.llm import queries, queries_sql
from tests.helpers import assert_same_rows, read_stored_rows, to_tuples
from tests.llm.corpora import run_corpus_sql, split_words

COLUMNS = {
    queries.host_quality: "n_words:bigint word_chars:bigint n_symbols:bigint n_dup_lines:bigint "
    "n_repeat_words:bigint base_failed:boolean kept:boolean",
    queries.suffix_tree_scores: "held_out:boolean n_tokens:bigint n_known:bigint train_tokens:bigint "
    "base_score:double score:double",
    queries.source_mix: "size:bigint source_size:bigint target:double taken:bigint",
    queries.language_predictions: "held_out:boolean lang_pred:string score:double",
    queries.toxicity_scores: "held_out:boolean score:double predicted:int",
    queries.token_store_checksums: "start:bigint n_tokens:bigint ids_crc32:bigint",
    queries.near_duplicate_classes: "class_id:bigint n_links:bigint",
    queries.benchmark_overlap: "n_words:bigint n_hit:bigint n_items:bigint items_sha256:string contaminated:boolean",
    queries.bpe_round_trip: "n_tokens:bigint ids_sha256:string decoded_sha256:string",
}

EXPECTED_SQL = {
    queries.host_quality: queries_sql.DOCUMENT_MEASURES,
    queries.source_mix: queries_sql.DOCUMENT_AND_SOURCE_SIZES,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
}


@pytest.mark.parametrize("query", COLUMNS)
def test_empty_corpus_returns_expected_schema_and_no_rows(spark, empty_corpus, query):
    result = query(spark, empty_corpus)
    assert " ".join(map(":".join, result.dtypes)).startswith(
        f"doc_id:bigint {COLUMNS[query]}"
    )
    assert to_tuples(result) == []


@pytest.mark.parametrize("data", ["small_data", "odd_corpus"])
@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_reports_match_reference_sql(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    expected = run_corpus_sql(EXPECTED_SQL[query], data_dir)
    assert any(expected.columns[-1].to_pylist())
    assert_same_rows(query(spark, data_dir).select(expected.schema.names), expected)


def test_language_accuracy_on_held_out_documents(spark, medium_data):
    langs = {
        doc_id: lang
        for doc_id, _, lang, *_ in read_stored_rows(medium_data, "documents")
    }
    rows = queries.language_predictions(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    is_correct = [row.lang_pred == langs[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, medium_data
):
    labels = {
        doc_id: label for doc_id, _, label in read_stored_rows(medium_data, "labels")
    }
    rows = queries.toxicity_scores(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert outcomes.count((1, 1)) >= 2 * outcomes.count((1, 0))
    assert outcomes.count((0, 1)) <= 0.03 * outcomes.count((0, 0))


def test_suffix_tree_outperforms_unigram_baseline_on_held_out_text(spark, medium_data):
    rows = queries.suffix_tree_scores(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 10 == 0) for row in rows
    )
    held_out = {row.doc_id: row for row in rows if row.held_out}
    train_texts = [
        text
        for doc_id, text, *_ in read_stored_rows(medium_data, "documents")
        if doc_id not in held_out
    ]
    assert {row.train_tokens for row in rows} == {
        sum(len(split_words(text)) + 1 for text in train_texts)
    }
    assert (
        0.95 * sum(row.base_score for row in held_out.values())
        < sum(row.score for row in held_out.values())
        < 0
    )


def test_source_mix_approximates_target_for_each_source(spark, small_data):
    sources = {
        doc_id: source
        for doc_id, _, _, source, _ in read_stored_rows(small_data, "documents")
    }
    rows = queries.source_mix(spark, small_data).collect()
    assert all(row.taken in (0, row["size"], 2 * row["size"]) for row in rows)
    for source in set(sources.values()):
        source_rows = [row for row in rows if sources[row.doc_id] == source]
        assert abs(
            sum(row.taken for row in source_rows) - source_rows[0].target
        ) <= max(row["size"] for row in source_rows)
