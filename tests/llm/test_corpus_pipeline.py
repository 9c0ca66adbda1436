import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from halfstar.llm.corpus import files_checksum, read_corpus_table
from halfstar.llm.language import fit_language_model
from halfstar.llm.settings import END_OF_DOCUMENT_ID, TOKENIZER_FILE
from halfstar.llm.token_store import TokenStore
from halfstar.llm.tokenizing import Vocabulary
from halfstar.sources.scratch import stage
from halfstar.sources.tables import table_path
from tests.helpers import assert_same_rows, to_tuples
from tests.llm.corpora import (
    corpus,
    make_document_rows,
    make_edge_case_rows,
    prose,
    with_extra_columns,
    split_words,
)

N_CLEAN = 90


@pytest.fixture(scope="module")
def rows():
    rng, rows = random.Random(0), []
    for source, lang in (("a", "en"), ("b", "de"), ("c", "ru")):
        rows += make_document_rows(
            [prose(rng, 100, lang) for _ in range(N_CLEAN // 3)],
            len(rows),
            lang,
            source,
        )
    return rows


def test_pipeline_applies_every_stage_and_writes_token_store(
    spark, rows, write_corpus, tmp_path
):
    rng = random.Random(1)
    benchmark_text = prose(rng, 15)
    texts_to_drop = [
        None,
        "12 345 !!!",
        "語言學語言學",
        rows[0][1],
        f"{rows[1][1]} more",
        f"{prose(rng, 50)} {benchmark_text}",
    ]
    documents = [
        *rows,
        *make_document_rows(texts_to_drop, N_CLEAN, lang=None, source="a"),
    ]
    data_dir = write_corpus(documents=documents, benchmark=[(1, benchmark_text)])

    doc_counts = Counter(
        row.doc_id
        for row in corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()
    )
    # With weights 3, 1 and 2, source a is upsampled 2x, and b and c share the remaining 75 documents.
    assert max(doc_counts) < N_CLEAN
    assert Counter(rows[doc_id][3] for doc_id in doc_counts.elements()) == {
        "a": 60,
        "b": 25,
        "c": 50,
    }
    tokenizer = Vocabulary.load(TOKENIZER_FILE).encoder().tokenizer
    for stored_row in TokenStore(spark, str(tmp_path)).read().collect():
        assert stored_row.ids == [
            *tokenizer.encode(rows[stored_row.doc_id][1]).ids,
            END_OF_DOCUMENT_ID,
        ]


def test_edge_case_rows_and_conflicting_columns_pass_through_unchanged(
    spark, rows, odd_corpus
):
    rows = [*rows, *make_edge_case_rows()]
    docs = corpus(spark, rows)
    *selection_stages, (_, encode) = corpus_pipeline.STAGES
    for _, select in selection_stages:
        selected_df = stage(select(spark, docs, odd_corpus))
        assert selected_df.dtypes == docs.dtypes
        assert set(to_tuples(selected_df)) <= set(with_extra_columns(rows))
        docs = selected_df
    assert all(split_words(row.text) for row in docs.collect())
    assert encode(spark, docs, odd_corpus).count() == docs.count() > N_CLEAN


def test_unlabelled_corpus_is_not_filtered_by_language_unless_model_is_given(
    spark, rows, odd_corpus, caplog
):
    unlabelled_rows = make_document_rows(
        [*(row[1] for row in rows), "語言學語言學", "12 345", None], lang=None
    )
    docs = corpus(spark, unlabelled_rows)
    assert_same_rows(
        corpus_pipeline.keep_identified_languages(spark, docs, odd_corpus),
        with_extra_columns(unlabelled_rows[:-2]),
    )
    assert "no language was learned" in caplog.text
    filtered_df = corpus_pipeline.keep_identified_languages(
        spark, docs, odd_corpus, fit_language_model(corpus(spark, rows))
    )
    assert_same_rows(filtered_df, with_extra_columns(unlabelled_rows[:-3]))


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, odd_corpus, name, apply
):
    rows = with_extra_columns(make_edge_case_rows())
    input_counts = Counter(rows)
    output_counts = Counter(
        to_tuples(apply(spark, corpus(spark, make_edge_case_rows()), odd_corpus))
    )
    if name == "language_id":
        assert output_counts and all(
            n == input_counts[row] and any(map(str.isalpha, row[1]))
            for row, n in output_counts.items()
        )
    elif name == "near_duplicates":
        assert output_counts == Counter(set(rows))
    elif name == "decontamination":
        assert output_counts == Counter(row for row in rows if row[1] != "two words")
    elif name == "mixing":
        assert (
            all(n <= 2 * input_counts[row] for row, n in output_counts.items())
            and output_counts[rows[0]] == output_counts[rows[1]] == 2
        )
    else:
        assert Counter(row[0] for row in output_counts.elements()) == Counter(
            row[0] for row in rows
        )
    assert apply(spark, corpus(spark, []), odd_corpus).isEmpty()


def test_interrupted_job_resumes_without_rerunning_completed_stages(
    spark, rows, write_corpus, out, crash_once
):
    data_dir = write_corpus(
        documents=[*rows, rows[0], (N_CLEAN, None, None, "a", None)]
    )
    with crash_once(before_writing="decontamination"):
        corpus_pipeline.build_corpus(data_dir, out)
    row_counts = corpus_pipeline.build_corpus(data_dir, out)

    assert [n_rows for _, n_rows in to_tuples(row_counts)] == [92, 91, 90, 90, 135, 135]
    assert {out.table(name).count() for name, _ in corpus_pipeline.STAGES} == {1}
    assert TokenStore(spark, out.path("tokens")).read().count() == 135


def test_checksum_changes_when_input_is_rewritten(spark, rows, write_corpus):
    data_dir = write_corpus(documents=rows)
    original_checksum = files_checksum(read_corpus_table(spark, data_dir, "documents"))
    path = table_path(data_dir, "documents")
    pq.write_table(pq.read_table(path)[1:], path)
    assert (
        files_checksum(read_corpus_table(spark, data_dir, "documents"))
        != original_checksum
    )


def test_empty_corpus_produces_empty_store(spark, empty_corpus):
    result = corpus_pipeline.run(spark, empty_corpus)
    assert (result.columns, result.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )
