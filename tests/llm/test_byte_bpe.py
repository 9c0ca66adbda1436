import hashlib
import json
import random
import struct
import sys
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfstar.llm.arrays import lengths_to_offsets, utf8_bytes
from halfstar.llm.byte_bpe import ByteBpe
from halfstar.llm.merges import N_BYTES, Merges
from halfstar.llm.queries import bpe_round_trip
from halfstar.llm.settings import BYTE_BPE_FILE, TOKENIZER_FILE
from halfstar.llm.tokenizing import read_tokenizer_definition
from halfstar.session import create_local_dataframe
from tests.helpers import assert_same_rows, physical_plan, read_stored_rows, to_tuples
from tests.llm.corpora import corpus, make_edge_case_rows

CHARACTERS = "'''   \n\tstrevmldSx1².!é語😀\x00\x1c\x85\N{NO-BREAK SPACE}\N{EM SPACE}\N{COMBINING ACUTE ACCENT}"
TEXT_FRAGMENTS = [*CHARACTERS, "'ll", "'re", "<|endoftext|>", "<|", "endoftext|>"]


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.load(BYTE_BPE_FILE)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_tokenizer_definition(BYTE_BPE_FILE))


def assert_encodes_like_library(bpe, library, texts):
    ids, offsets, _ = bpe.encode_texts(pa.array(texts, pa.string()))
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
    assert bpe.decode_ids(ids, offsets) == texts


def reference_bpe_merge(word, pairs):
    tokens = list(word)
    while candidates := [
        (pairs.index(pair), pos)
        for pos, pair in enumerate(pairwise(tokens))
        if pair in pairs
    ]:
        rank, pos = min(candidates)
        tokens[pos : pos + 2] = [N_BYTES + rank]
    return tokens


def reference_greedy_tokenize(word, vocab):
    tokens = []
    while word:
        longest_match = max(
            (token_bytes for token_bytes in vocab if word.startswith(token_bytes)),
            key=len,
        )
        tokens.append(vocab[longest_match])
        word = word[len(longest_match) :]
    return tokens


def random_merges(rng, n_merges):
    bytes_by_id = {byte: bytes([byte]) for byte in b"ab"}
    pairs = []
    while len(pairs) < n_merges:
        left, right = rng.choices(list(bytes_by_id), k=2)
        token_bytes = bytes_by_id[left] + bytes_by_id[right]
        if len(token_bytes) <= 6 and token_bytes not in bytes_by_id.values():
            bytes_by_id[N_BYTES + len(pairs)] = token_bytes
            pairs.append((left, right))
    return pairs


@pytest.mark.parametrize("seed", range(12))
def test_falls_back_to_merging_only_when_greedy_matching_is_wrong(seed):
    rng = random.Random(seed)
    pairs = random_merges(rng, 25)
    merges = Merges(pairs)
    reachable_vocab = {
        token_bytes: token
        for token, token_bytes in enumerate(merges.spellings)
        if set(token_bytes) <= set(b"ab")
        and reference_bpe_merge(token_bytes, pairs) == [token]
    }
    words = [
        bytes(word) for length in range(1, 9) for word in product(b"ab", repeat=length)
    ]
    words += [
        b"a" * 101,
        *(bytes(rng.choices(b"ab", k=length)) for length in range(60, 90)),
    ]

    encoded = merges.encode(*utf8_bytes(pa.array(words)))
    expected = [reference_bpe_merge(word, pairs) for word in words]
    assert [
        encoded.tokens[start:end].tolist() for start, end in pairwise(encoded.offsets)
    ] == expected
    greedy_differs = [
        reference_greedy_tokenize(word, reachable_vocab) != tokens
        for word, tokens in zip(words, expected, strict=True)
    ]
    assert encoded.was_merged.tolist() == greedy_differs


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(),
        max_size=6,
    )
)
def test_encoding_matches_library_on_arbitrary_texts(bpe, library, texts):
    assert_encodes_like_library(bpe, library, texts)


def test_encoding_matches_library_on_apostrophe_space_and_letter_combinations(
    bpe, library
):
    assert_encodes_like_library(
        bpe, library, ["".join(parts) for parts in product("' \nsl1.", repeat=5)]
    )


def test_character_classes_match_library(bpe, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x33500),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    # A contraction is not matched after punctuation or a symbol, and two newlines stay together only before whitespace.
    probes = [f"\n\n{chr(code_point)}'s" for code_point in code_points]
    assert_encodes_like_library(
        bpe, library, ["".join(probes[i : i + 500]) for i in range(0, len(probes), 500)]
    )


def test_very_long_words(bpe, library):
    rng = random.Random(0)
    latin_word = "".join(rng.choices("etaoinshr", k=200_000))
    han_word = "".join(rng.choices("語言學的一是", k=30_000))
    assert_encodes_like_library(
        bpe,
        library,
        [latin_word, han_word, "a" * 100_001, " " * 50_000 + "x", "=" * 70_003],
    )


def test_decoding_matches_library_on_arbitrary_ids(bpe, library):
    rng = random.Random(1)
    id_pool = [*range(90, 256), *range(50_250, 50_260)]
    id_lists = [rng.choices(id_pool, k=rng.randrange(9)) for _ in range(3000)]
    texts = bpe.decode_ids(
        np.array([i for ids in id_lists for i in ids]),
        lengths_to_offsets([*map(len, id_lists)]),
    )
    assert texts == library.decode_batch(id_lists, skip_special_tokens=False)


def test_added_tokens_use_longest_match():
    definition = json.loads(read_tokenizer_definition(BYTE_BPE_FILE))
    (special_token,) = definition["added_tokens"]
    contents = ["<|end", "<|endoftext|>!", "[語 語]"]
    definition["added_tokens"] += [
        special_token | {"id": 50_257 + i, "content": text}
        for i, text in enumerate(contents)
    ]
    texts = ["a <|endoftext|>! <|endoftext|> <|endof[語 語]'s", "<|e", "nd"]
    assert_encodes_like_library(
        ByteBpe(json.dumps(definition)),
        Tokenizer.from_str(json.dumps(definition)),
        texts,
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="no normalizer"):
        ByteBpe.load(TOKENIZER_FILE)


def test_edge_case_rows_round_trip_without_shuffle(spark, bpe, library):
    rows = make_edge_case_rows()
    decoded_df = bpe.decode(bpe.encode(corpus(spark, rows))).select(
        "doc_id", "ids", "text"
    )
    assert_same_rows(
        decoded_df,
        [
            (doc_id, library.encode(text or "").ids, text or "")
            for doc_id, text, *_ in rows
        ],
    )
    assert "Exchange" not in physical_plan(decoded_df)


def test_decode_skips_null_and_unknown_ids(spark, bpe):
    rows = [
        (None, "old", 1),
        ([], "old", None),
        ([None, 64, -1, 10**6, 50_256], "old", 3),
    ]
    encoded_df = create_local_dataframe(
        spark, rows, "ids array<bigint>, text string, `a.b` int"
    )
    assert [row[1:] for row in to_tuples(bpe.decode(encoded_df))] == [
        ("", 1),
        ("", None),
        ("a<|endoftext|>", 3),
    ]


@pytest.mark.parametrize("data", ["small_data", "odd_corpus"])
def test_report_digests_match_library(spark, request, library, data):
    data_dir = request.getfixturevalue(data)
    expected = []
    for doc_id, text, *_ in read_stored_rows(data_dir, "documents"):
        ids = library.encode(text or "", add_special_tokens=False).ids
        contents = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(content).hexdigest() for content in contents),
            )
        )
    assert_same_rows(bpe_round_trip(spark, data_dir).drop("n_merged"), expected)
