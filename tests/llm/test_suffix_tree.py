import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.llm.arrays import unique_with_inverse, lengths_to_offsets
from halfstar.llm.bundles import BUNDLE_SCHEMA, ShuffleRoute, deserialize_bundles
from halfstar.llm.packing import compress, decompress, decode_varints, encode_varints
from halfstar.llm.suffix_tree import (
    INTERPOLATION_WEIGHTS,
    TreeSettings,
    score_with_suffix_tree,
)
from tests.helpers import assert_same_rows, physical_plan, to_tuples
from tests.llm.corpora import (
    corpus,
    make_document_rows,
    make_edge_case_rows,
    split_words,
)

END = None


def token_contexts(text, max_depth):
    """Yield each token with its preceding contexts, ordered from empty to longest."""
    tokens = [END, *(word.encode().lower() for word in split_words(text)), END]
    for i in range(1, len(tokens)):
        yield tokens[i], [
            tuple(tokens[i - depth : i]) for depth in range(min(i, max_depth) + 1)
        ]


def brute_force_scores_and_tree(rows, is_held_out, settings):
    next_counts = defaultdict(Counter)
    for doc_id, text, *_ in rows:
        for token, contexts in (
            [] if is_held_out(doc_id) else token_contexts(text, settings.max_depth)
        ):
            for context in contexts:
                next_counts[context][token] += 1
    totals = {context: counts.total() for context, counts in next_counts.items()}
    min_count = settings.min_context_count

    def compute_gain(context, weight):
        suffix, total = context[1:], 0.0
        for token, n in next_counts[context].items():
            suffix_prob = (next_counts[suffix][token] - 1) / (totals[suffix] - 1)
            ratio = (n - 1) / (totals[context] - 1) / suffix_prob if n > 1 else 0
            total += n * math.log(1 - weight + weight * ratio)
        return total

    tree = {}
    for context in (
        context for context, total in totals.items() if context and total >= min_count
    ):
        weight = max(
            INTERPOLATION_WEIGHTS, key=lambda weight: compute_gain(context, weight)
        )
        if compute_gain(context, weight) >= settings.min_divergence:
            tree[context] = weight

    scores = []
    for doc_id, text, *_ in rows:
        n_tokens = n_known = base_score = score = depth_sum = 0
        for token, contexts in token_contexts(text, settings.max_depth):
            probability = unigram_prob = (next_counts[()][token] + 0.1) / (
                totals[()] + 0.1 * (len(next_counts[()]) + 1)
            )
            matched_contexts = [context for context in contexts if context in tree]
            for context in matched_contexts:
                probability += tree[context] * (
                    next_counts[context][token] / totals[context] - probability
                )
            n_tokens = n_tokens + 1
            n_known = n_known + (token in next_counts[()])
            depth_sum = depth_sum + len([(), *matched_contexts][-1])
            base_score = base_score + math.log10(unigram_prob)
            score = score + math.log10(probability)
        scores.append(
            (
                doc_id,
                is_held_out(doc_id),
                n_tokens,
                n_known,
                base_score,
                score,
                depth_sum / n_tokens,
            )
        )
    return scores, tree


@pytest.fixture(scope="module")
def rows():
    """Generate documents of independent random words, except that `c` follows `a b` and `y` follows `x`."""
    rng, texts = random.Random(0), []
    for _ in range(200):
        words = ["Dear"]
        for _ in range(rng.randrange(80)):
            words.append(
                "c"
                if words[-2:] == ["a", "b"]
                else "y" if words[-1] == "x" else rng.choice("abdeÉx")
            )
        texts.append(" ".join(words))
    return make_document_rows(texts)


@pytest.mark.parametrize(
    ("block_bytes", "fan_out"), [(2**24, 1000), (6000, 1000), (20_000, 3)]
)
def test_scores_match_brute_force_regardless_of_partitioning(
    spark, rows, block_bytes, fan_out
):
    rows = [
        *rows,
        *make_document_rows(["p q r s t p q r u"] * 40, 500),
        *make_edge_case_rows(),
    ]
    settings = replace(TreeSettings(), block_bytes=block_bytes, fan_out=fan_out)
    expected, tree = brute_force_scores_and_tree(
        rows, lambda doc_id: doc_id is not None and doc_id % 10 == 0, settings
    )
    result = score_with_suffix_tree(
        corpus(spark, rows), col("doc_id") % 10 == 0, settings
    )
    assert_same_rows(result.scores, expected)
    assert sum(level.n_kept for level in result.levels) == len(tree)
    assert "hashpartitioning" not in physical_plan(result.scores)


def test_prunes_unnecessarily_long_contexts(rows):
    _, tree = brute_force_scores_and_tree(rows, lambda doc_id: False, TreeSettings())
    assert tree[b"x",] == tree[b"a", b"b"] == tree[END,] == max(INTERPOLATION_WEIGHTS)
    assert all(
        len(context) == 1 or (len(context), context[-1]) == (2, b"b")
        for context in tree
    )


def test_scores_are_zero_without_training_data(spark):
    result = score_with_suffix_tree(
        corpus(spark, make_document_rows(["a b", None])), held_out=lit(True)
    )
    assert sorted(to_tuples(result.scores)) == [
        (0, True, 3, 0, 0.0, 0.0, 0.0),
        (1, True, 1, 0, 0.0, 0.0, 0.0),
    ]


def test_retains_rare_context_in_large_corpus(spark):
    rows = make_document_rows([*["p q r s"] * 6, *["a " * 10_000] * 60])
    expected, tree = brute_force_scores_and_tree(
        rows, lambda doc_id: doc_id == 0, TreeSettings()
    )
    result = score_with_suffix_tree(corpus(spark, rows), col("doc_id") == 0)
    assert (b"p",) in tree
    assert_same_rows(result.scores, expected)


def test_context_gain_uses_exact_counts_for_rare_words(spark):
    rows = make_document_rows([*["a b x", "a b y", "a b z"] * 2, *["c b d"] * 14])
    expected, tree = brute_force_scores_and_tree(
        rows, lambda doc_id: False, TreeSettings()
    )
    result = score_with_suffix_tree(corpus(spark, rows), lit(False))
    assert (b"a", b"b") in tree
    assert_same_rows(result.scores, expected)


def test_handles_large_vocabulary_with_many_contexts(spark):
    rows = make_document_rows([" ".join(map(str, range(70_000)))] * 2)
    settings = TreeSettings(max_depth=1, min_context_count=2)
    expected, _ = brute_force_scores_and_tree(rows, lambda doc_id: False, settings)
    assert_same_rows(
        score_with_suffix_tree(corpus(spark, rows), lit(False), settings).scores,
        expected,
    )


def test_rejects_min_context_count_below_two():
    with pytest.raises(ValueError, match="min_context_count"):
        TreeSettings(min_context_count=1)


@pytest.mark.parametrize("n_tasks", [25, 125])
def test_shuffle_delivers_all_messages_with_bounded_bundles_per_task(spark, n_tasks):
    route = ShuffleRoute("sender", "recipient", n_tasks, fan_out=5)
    sent = [
        route.send(pa.table({"sender": [task] * n_tasks, "recipient": range(n_tasks)}))
        for task in range(n_tasks)
    ]
    received = route.forward(
        spark.createDataFrame(pa.concat_tables(sent), from_arrow_schema(BUNDLE_SCHEMA))
    ).toArrow()
    assert max(map(len, sent)) <= 5 and len(received) <= 5 * n_tasks
    for task in range(n_tasks):
        task_messages = deserialize_bundles(
            received.filter(received["address"].to_numpy() == task)
        )
        assert sorted(to_tuples(task_messages)) == [
            (sender, task) for sender in range(n_tasks)
        ]


@given(
    st.lists(
        st.lists(
            st.integers(0, 2**64 - 1) | st.sampled_from([127, 128, 2**63]), max_size=5
        ),
        max_size=5,
    )
)
def test_varint_encoding_and_compression_round_trip(groups):
    values = np.array([value for group in groups for value in group], np.uint64)
    offsets = lengths_to_offsets([*map(len, groups)])
    decoded, decoded_offsets = decode_varints(
        pa.chunked_array([encode_varints(values, offsets)])
    )
    assert decoded.tolist() == decompress(compress(values)).tolist() == values.tolist()
    assert decoded_offsets.tolist() == offsets.tolist()


@given(
    st.lists(
        st.integers(0, 5)
        | st.integers(0, 2**63 - 1)
        | st.sampled_from([2**59, 2**60 - 1, 2**60, 2**61])
    )
)
def test_unique_with_inverse_returns_sorted_keys_and_inverse_indices(keys):
    unique_keys, inverse = unique_with_inverse(np.array(keys, np.int64))
    assert (unique_keys.tolist(), unique_keys[inverse].tolist()) == (
        sorted(set(keys)),
        keys,
    )
