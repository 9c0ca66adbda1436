import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from halfstar.llm import family_links
from halfstar.llm.chosen_path import JoinSettings, join_similar
from halfstar.llm.components import connected_components
from halfstar.session import create_local_dataframe
from tests.helpers import assert_same_rows, to_tuples
from tests.llm.corpora import (
    corpus,
    make_document_rows,
    make_edge_case_rows,
    prose,
    with_extra_columns,
    split_words,
)


def get_shingles(text):
    words = split_words((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def find_component_roots(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def mutate_text(rng, text, n_changes):
    words = text.split()
    for pos in rng.sample(range(len(words)), n_changes):
        words[pos] = f"new{rng.random()}"
    return " ".join(words)


def assert_matches_brute_force(spark, rows, settings):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    shingles = [get_shingles(row[1]) for row in rows]
    overlaps = {
        (i, j): len(shingles[i] & shingles[j])
        for i, j in combinations(range(len(rows)), 2)
    }
    similarities = {
        (i, j): n / (len(shingles[i]) + len(shingles[j]) - n)
        for (i, j), n in overlaps.items()
        if n
    }
    links = {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= settings.threshold
    }
    degrees = Counter(i for pair in links for i in pair)
    roots = find_component_roots(links)
    first_occurrences = {
        min(i for i, row in enumerate(rows) if row[1] == text)
        for text in {row[1] for row in rows}
    }

    result = join_similar(corpus(spark, rows), settings, keep_links=True)
    assert_same_rows(
        result.classes(),
        [(row[0], rows[roots.get(i, i)][0], degrees[i]) for i, row in enumerate(rows)],
    )
    distinct_text_links = [
        (rows[i][0], rows[j][0], value)
        for (i, j), value in links.items()
        if {i, j} <= first_occurrences
    ]
    member_pairs = combinations(sorted(result.families().collect()), 2)
    implied_links = {
        (a.doc_id, b.doc_id)
        for a, b in member_pairs
        if a.family == b.family and a.slack + b.slack >= 0
    }
    assert implied_links <= {link[:2] for link in distinct_text_links}
    assert_same_rows(
        result.links(),
        [link for link in distinct_text_links if link[:2] not in implied_links],
    )
    assert_same_rows(
        result.deduplicated(),
        with_extra_columns(row for i, row in enumerate(rows) if roots.get(i, i) == i),
    )
    return result


def test_handles_edge_case_rows_threshold_ties_and_transitive_chains(spark):
    rng = random.Random(0)
    chain = [prose(rng, 200)]
    for _ in range(12):
        chain.append(mutate_text(rng, chain[-1], 3))
    numbers = [str(n) for n in range(15)]
    at_threshold = [
        " ".join(numbers[:12]),
        " ".join(numbers[:14]),
        " ".join(numbers[3:]),
    ]
    texts = [
        *chain,
        *at_threshold,
        "TWO\n words ",
        "",
        None,
        *(prose(rng, 40) for _ in range(50)),
    ]
    assert_matches_brute_force(
        spark,
        [*make_document_rows(rng.sample(texts, len(texts))), *make_edge_case_rows()],
        JoinSettings(),
    )


def test_skewed_groups_are_split_into_buckets_tiles_and_blocks(
    spark, as_if_large, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = random.Random(1)
    original = prose(rng, 150)
    boilerplate = prose(rng, 40)
    near_duplicates = [mutate_text(rng, original, rng.randint(1, 3)) for _ in range(80)]
    texts = [
        *[original] * 70,
        *near_duplicates,
        *(f"{boilerplate} {prose(rng, 40)}" for _ in range(80)),
    ]
    settings = JoinSettings(
        target_recall=0.999999, brute_force_size=4, tile_size=25, block_bytes=30_000
    )
    assert_matches_brute_force(
        spark, make_document_rows(rng.sample(texts, len(texts))), settings
    )


def test_close_near_duplicates_are_counted_without_materializing_pairs(spark):
    rng = random.Random(2)
    templates = [prose(rng, 200), prose(rng, 300)]
    texts = [
        mutate_text(rng, template, 1) for template in templates for _ in range(120)
    ]
    settings = JoinSettings(target_recall=0.999999, brute_force_size=4, tile_size=25)
    result = assert_matches_brute_force(
        spark,
        [*make_document_rows(texts + texts[::7]), *make_edge_case_rows()],
        settings,
    )
    assert sorted(
        Counter(family for _, family, _ in to_tuples(result.families())).values()
    ) == [120, 120]
    assert result.links().isEmpty()


def test_slack_is_negative_only_below_threshold(spark):
    # Changing one word replaces five shingles. Two such texts have Jaccard 80/100 with 90 shingles, but 79/99 with 89.
    texts = [
        " ".join("changed" if n == pos else f"{n_words}-{n}" for n in range(n_words))
        for n_words in (94, 93)
        for pos in range(4, 84)
    ]
    settings = JoinSettings(target_recall=0.999999, brute_force_size=4, tile_size=25)
    result = assert_matches_brute_force(spark, make_document_rows(texts), settings)
    assert sorted(
        doc_id for doc_id, _, slack in to_tuples(result.families()) if slack >= 0
    ) == list(range(80))


def test_handles_family_with_outliers_variants_and_truncated_copies(spark, monkeypatch):
    monkeypatch.setattr(family_links, "_PART_MEMBERS", 40)
    monkeypatch.setattr(family_links, "_MATCHES_AT_ONCE", 500)
    rng = random.Random(3)
    original = prose(rng, 150)
    texts = [
        mutate_text(rng, original, rng.choice([1, 2, 2, 2, 3, 5, 9, 14, 20]))
        for _ in range(260)
    ]
    texts += [mutate_text(rng, text, 1) for text in texts[:70]] + [
        original[: rng.randrange(500, 900)] for _ in range(30)
    ]
    rows = make_document_rows(rng.sample(texts + texts[::9], len(texts)))
    result = assert_matches_brute_force(
        spark, rows, JoinSettings(target_recall=0.999999, brute_force_size=4)
    )
    assert result.families().count() > 200 and result.links().count() > 200

    result_without_counts = join_similar(
        corpus(spark, rows), JoinSettings(target_recall=0.999999), count_links=False
    )
    assert_same_rows(result_without_counts.classes(), result.classes().drop("n_links"))


def test_loose_near_duplicates_avoid_bucketing_and_pairwise_comparison(spark):
    rng = random.Random(4)
    original = prose(rng, 150)
    for n_texts in (300, 1500):
        rows = make_document_rows(mutate_text(rng, original, 2) for _ in range(n_texts))
        result = join_similar(corpus(spark, rows), count_links=False)
        n_comparisons = sum(
            len(candidates) for _, candidates in to_tuples(result.candidates)
        )
        n_lookups = result.in_families.contenders.where("NOT in_core").count() * n_texts
        assert result.leaves.count() + n_comparisons + n_lookups < 3 * n_texts
        assert result.deduplicated().count() == 1


def test_links_require_keep_links(spark):
    result = join_similar(
        corpus(spark, make_document_rows(["two words", "Two  words"]))
    )
    assert_same_rows(result.classes(), [(0, 0, 1), (1, 0, 1)])
    with pytest.raises(ValueError, match="keep_links"):
        result.links()


def test_pairs_at_threshold_meet_target_recall(spark):
    texts = [
        " ".join(f"{pair}-{n}" for n in range(length))
        for pair in range(1000)
        for length in (44, 54)
    ]
    # No bucket is small enough to end the recursion early, which is the worst case.
    settings = JoinSettings(target_recall=0.95, brute_force_size=1)
    assert (
        920
        < join_similar(
            corpus(spark, make_document_rows(texts)), settings, keep_links=True
        )
        .links()
        .count()
        < 1000
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 1.0])
def test_runs_needed_is_minimum_for_target_recall(threshold):
    settings = JoinSettings(threshold)
    for depth in (1, settings.depth(10**11)):
        n_runs = settings.runs_needed(depth)
        assert (
            settings.recall(depth, n_runs - 1)
            < settings.target_recall
            <= settings.recall(depth, n_runs)
        )


def test_connected_components_on_long_paths_and_stars(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(-500, 500), 400)
    edges = [
        *pairwise(nodes[:60]),
        *pairwise(sorted(nodes[60:100])),
        *((999, node) for node in nodes[100:]),
        (7, 7),
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges * 2, "a bigint, b bigint")
    )
    assert sorted(to_tuples(components_df)) == sorted(
        (node, root)
        for node, root in find_component_roots(edges).items()
        if node != root
    )
