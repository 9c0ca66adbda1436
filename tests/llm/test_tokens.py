"""Tests for piecewise encoding, incremental token counts and the token store against full-text tokenization."""

import pickle
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from halfstar.llm import tokenizing
from halfstar.llm.queries import edited_token_report
from halfstar.llm.token_counts import apply_edits, count_tokens
from halfstar.llm.token_store import DICTIONARY_FILE, TokenStore
from halfstar.llm.tokenizing import Vocabulary, WorkerEncoder
from halfstar.session import create_local_dataframe
from halfstar.sources.scratch import stage
from tests.helpers import assert_same_rows, make_failing_df, to_tuples
from tests.llm.corpora import (
    corpus,
    make_document_rows,
    make_edge_case_rows,
    prose,
    with_duplicates,
)

EDIT_SCHEMA = "doc_id bigint, start int, end int, replacement string"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,!'#&*aZ1éİж×Σ語😀\x00\x1c\x85\xa0\u0301\u1680\u2003\u2028\u3000«—。、-_)\u0958\u037e",
    *("  ", "'s", "'ll", "the", "<|endoftext|>"),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder(request):
    return Vocabulary.load(request.param).encoder()


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=20
        ).map("".join),
        max_size=5,
    )
)
def test_piecewise_encoding_matches_full_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string())).token_ids()
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:])[:-1]] == expected


def test_alphabetic_words_match_full_tokenizer(encoder):
    rng = random.Random(0)
    letters = [letter for letter in map(chr, range(0x500)) if letter.isalpha()]
    text = " ".join(
        "".join(rng.choices(letters, k=rng.randint(1, 3))) for _ in range(20_000)
    )
    assert (
        encoder.encode(pa.array([text])).token_ids()[0].tolist()
        == encoder.tokenizer.encode(text).ids
    )


def test_added_token_is_matched_inside_word(vocabulary, tmp_path):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.add_tokens(["star"])
    tokenizer.save(str(tmp_path / "extended.json"))
    ids, _ = (
        Vocabulary.load("extended.json", str(tmp_path))
        .encoder()
        .encode(pa.array(["halfstars"]))
        .token_ids()
    )
    assert ids.tolist() == tokenizer.encode("halfstars").ids


def test_characters_before_punctuation_match_full_tokenizer(encoder):
    text = " ".join(
        f"a{chr(code_point)}{suffix}"
        for code_point in range(0x500)
        for suffix in ".\n#"
    )
    assert (
        encoder.encode(pa.array([text])).token_ids()[0].tolist()
        == encoder.tokenizer.encode(text).ids
    )


def test_splitting_matches_full_tokenizer_across_scripts(encoder):
    code_points = [
        *range(0x500, 0x3500),
        *range(0xA000, 0xAD00),
        *range(0xF900, 0x1FC00, 3),
        *range(0x2F800, 0x2FA20),
    ]
    text = " ".join(
        f"{chr(code_point)}。a{chr(code_point)}.7{chr(code_point)}\n"
        for code_point in code_points
    )
    assert (
        encoder.encode(pa.array([text])).token_ids()[0].tolist()
        == encoder.tokenizer.encode(text).ids
    )


@pytest.mark.parametrize("limit", ["MAX_CACHED_PIECES", "MAX_CACHED_BYTES"])
def test_cache_eviction_preserves_token_ids(encoder, monkeypatch, limit):
    monkeypatch.setattr(tokenizing, limit, 10)
    for seed in range(3):
        text = prose(random.Random(seed), 50)
        pieces = encoder.encode(pa.array([text]))
        assert pieces.token_ids()[0].tolist() == encoder.tokenizer.encode(text).ids
        assert len(pieces.token_pool) <= pieces.n_tokens.sum()


def test_cache_collisions_preserve_token_ids(vocabulary, encode, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_SLOTS", 3)
    small_cache_encoder = vocabulary.encoder()
    for seed in (0, 1, 0):
        text = prose(random.Random(seed), 200)
        assert small_cache_encoder.encode(pa.array([text])).token_ids()[
            0
        ].tolist() == encode(text)


def test_worker_encoder_pickles_without_package_dependency_and_reuses_cache(
    spark, vocabulary, encode
):
    worker = WorkerEncoder(spark, vocabulary)
    assert b"halfstar" not in pickle.dumps(worker.state.value)
    first, second = (
        worker.encode(pa.array([text])) for text in ("one two three", "one three")
    )
    assert second.token_ids()[0].tolist() == encode("one three")
    assert len(second.token_pool) == len(first.token_pool)


def test_rejects_tokenizer_that_merges_across_words(tmp_path):
    Tokenizer(models.BPE({"s": 0, " ": 1, "s ": 2}, [("s", " ")])).save(
        str(tmp_path / "spanning.json")
    )
    with pytest.raises(ValueError, match="independently"):
        Vocabulary.load("spanning.json", str(tmp_path))


def test_count_tokens_handles_edge_case_rows(spark, vocabulary, encode):
    counts_df = count_tokens(corpus(spark, make_edge_case_rows()), vocabulary).select(
        "doc_id", "n_tokens"
    )
    assert_same_rows(
        counts_df,
        [(doc_id, len(encode(text))) for doc_id, text, *_ in make_edge_case_rows()],
    )


def test_counts_and_segment_trees_stay_exact_after_repeated_edits(
    spark, vocabulary, encode
):
    rng = random.Random(0)

    def random_text(n_fragments):
        return "".join(
            rng.choice([*EDGE_CASE_FRAGMENTS, *[" " + prose(rng, 1)] * 20])
            for _ in range(n_fragments)
        )

    texts = {doc_id: random_text(rng.choice([0, 1, 10, 300])) for doc_id in range(150)}
    counts_df = count_tokens(
        corpus(spark, make_document_rows(texts.values())), vocabulary
    )
    for _ in range(4):
        edits = []
        for doc_id, text in texts.items():
            starts = sorted(
                rng.sample(
                    range(len(text) + 1), min(len(text) + 1, rng.choice([0, 1, 3, 40]))
                )
            )
            for start, max_end in reversed(list(zip(starts, [*starts[1:], len(text)]))):
                end = rng.choice([start, min(start + 2, max_end), max_end])
                replacement = random_text(rng.choice([0, 1, 1, 150]))
                edits.append((doc_id, start, end, replacement))
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
        counts_df = stage(
            apply_edits(
                counts_df, create_local_dataframe(spark, edits, EDIT_SCHEMA), vocabulary
            )
        )
        rows = counts_df.collect()
        assert {row.doc_id: row.text for row in rows} == texts
        for row in rows:
            assert (row.n_tokens, row.char_tree[1], row.n_refused) == (
                len(encode(row.text)),
                len(row.text),
                0,
            )
            for tree in (row.char_tree, row.token_tree):
                assert all(
                    tree[node] == tree[2 * node] + tree[2 * node + 1]
                    for node in range(1, len(tree) // 2)
                )


def test_small_edit_to_long_document_reencodes_few_chars(spark, vocabulary, encode):
    text = prose(random.Random(0), 50_000)
    counts_df = count_tokens(corpus(spark, make_document_rows([text])), vocabulary)
    edited_row = apply_edits(
        counts_df,
        create_local_dataframe(spark, [(0, 1000, 1003, "new")], EDIT_SCHEMA),
        vocabulary,
    ).first()
    assert edited_row.n_tokens == len(encode(f"{text[:1000]}new{text[1003:]}"))
    assert edited_row.n_reencoded_chars < 200


@pytest.mark.parametrize(
    ("letters", "separator"),
    [("語言學的一是", "。"), ("語言學的一是", "\n"), ("ことばカナ", " ")],
)
def test_edit_to_cjk_text_reencodes_few_chars(spark, encode, letters, separator):
    rng = random.Random(1)
    text = separator.join("".join(rng.choices(letters, k=40)) for _ in range(2000))
    edits_df = create_local_dataframe(spark, [(0, 50_000, 50_001, "新")], EDIT_SCHEMA)
    report = edited_token_report(
        corpus(spark, make_document_rows([text])), edits_df
    ).first()
    assert report[:4] == (
        0,
        len(encode(text)),
        len(encode(f"{text[:50_000]}新{text[50_001:]}")),
        1,
    )
    assert report.n_reencoded_chars < 1000


def test_invalid_edits_are_rejected_and_unmatched_edits_ignored(
    spark, vocabulary, as_if_large
):
    rows = [
        *make_document_rows(["one two three", None, "untouched"]),
        *make_document_rows(["one two three"]),
    ]
    valid_edits = [
        (0, 0, 3, "1"),
        (0, 0, 3, "1"),
        (0, 7, 13, None),
        (1, 0, 0, "filled"),
    ]
    invalid_edits = [
        (0, 2, 5, "overlap"),
        (0, None, 1, ""),
        (0, -1, 0, ""),
        (0, 6, 5, ""),
        (0, 13, 14, ""),
    ]
    edits_df = create_local_dataframe(
        spark,
        [*valid_edits, *invalid_edits, (None, 0, 1, ""), (99, 0, 1, "")],
        EDIT_SCHEMA,
    )
    edited_df = apply_edits(
        count_tokens(corpus(spark, rows), vocabulary), edits_df, vocabulary
    )
    expected = [
        (0, "1 two", 2, 2, 5),
        (0, "1 two", 2, 2, 5),
        (1, "filled", 1, 1, 0),
        (2, "untouched", 2, 0, 0),
    ]
    assert_same_rows(
        edited_df.select("doc_id", "text", "n_tokens", "n_applied", "n_refused"),
        expected,
    )
    assert apply_edits(
        count_tokens(corpus(spark, []), vocabulary), edits_df, vocabulary
    ).isEmpty()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    rows = [
        *make_document_rows(prose(rng, rng.randrange(40)) for _ in range(600)),
        *make_edge_case_rows(),
    ]
    return rng.sample(rows, len(rows))


@pytest.fixture
def store(spark, tmp_path, rows, vocabulary, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    store = TokenStore(spark, str(tmp_path / "token store"))
    store.replace(corpus(spark, rows), vocabulary, end_id=2)
    return store


def test_store_round_trips_documents_in_id_order(store, rows, encode):
    stored_rows = sorted(store.read().collect(), key=lambda row: row.start)
    assert_same_rows(
        [(row.doc_id, row.ids) for row in stored_rows],
        [(row[0], [*encode(row[1]), 2]) for row in rows],
    )
    assert [row.doc_id for row in stored_rows] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is not None, doc_id or 0)
    )
    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows), initial=0)
    )[:-1]
    checksums = [
        (*row[:3], zlib.crc32(np.array(row.ids, "<u4"))) for row in stored_rows
    ]
    assert_same_rows(store.checksums(), checksums)
    assert_same_rows(
        store.read("doc_id IN (3, 4, 77)"),
        [tuple(row) for row in stored_rows if row.doc_id in (3, 4, 77)],
    )


def test_zstd_frame_is_readable_without_spark_and_dictionary_improves_compression(
    store, rows, encode
):
    part_dir = Path(store.path, store.get().parts[0])
    entry = store.index().where("doc_id = 5").first()
    frame = (part_dir / "shards" / entry.shard).read_bytes()[entry.offset :][
        : entry.n_bytes
    ]
    dictionary = zstandard.ZstdCompressionDict(
        (part_dir / DICTIONARY_FILE).read_bytes()
    )
    token_bytes = {
        row[0]: np.array([*encode(row[1]), 2], "<u2").tobytes()
        for row in rows
        if row[0] in range(600)
    }
    assert zstandard.ZstdDecompressor(dictionary).decompress(frame) == token_bytes[5]
    n_bytes = (
        store.index()
        .where("doc_id BETWEEN 0 AND 599")
        .groupBy()
        .sum("n_bytes")
        .first()[0]
    )
    assert n_bytes < 0.9 * sum(
        len(zstandard.compress(data)) for data in token_bytes.values()
    )


def test_read_ignores_failed_writes_and_detects_corrupt_dictionary(
    spark, store, rows, vocabulary, crash_once
):
    with crash_once("token store"):
        store.replace(corpus(spark, rows[:3]), vocabulary, end_id=2)
    with pytest.raises(Exception, match="stopped"):
        store.replace(
            make_failing_df(stage(corpus(spark, rows[:3]))), vocabulary, end_id=2
        )
    assert store.read().count() == len(rows)
    # Deliberately corrupt the compression dictionary.
    Path(store.path, store.get().parts[0], DICTIONARY_FILE).write_bytes(
        b"not the dictionary"
    )
    with pytest.raises(ValueError, match="not the dictionary"):
        store.read()


def test_duplicate_documents_do_not_change_dictionary(
    spark, tmp_path, rows, vocabulary
):
    documents_df = corpus(spark, [*rows, *make_document_rows(["a hot text"])]).select(
        "doc_id", "text"
    )
    store = TokenStore(spark, str(tmp_path))
    for input_df in (documents_df, with_duplicates(documents_df)):
        store.replace(input_df, vocabulary, end_id=2)
    assert (
        store.get(1).notes["dictionary_sha256"]
        == store.get(2).notes["dictionary_sha256"]
    )


def test_store_handles_ids_over_16_bits_and_corpus_without_short_documents(
    spark, tmp_path, vocabulary, encode
):
    text = prose(random.Random(0), 2000)
    store = TokenStore(spark, str(tmp_path))
    store.replace(corpus(spark, make_document_rows([text])), vocabulary, end_id=70_000)
    assert to_tuples(store.read().select("ids")) == [([*encode(text), 70_000],)]
