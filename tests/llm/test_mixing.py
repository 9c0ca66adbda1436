import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, cycle, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, pmod, xxhash64

from halfstar.llm.mixing import (
    WEIGHT_UNITS,
    mix_sources,
    named_weights,
    round_robin_weights,
)
from halfstar.llm.prefix_sums import with_prefix_sum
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

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def brute_force_targets(sizes, weights, budget, max_repeats):
    targets, remaining_budget = {}, Fraction(budget) * sum(sizes.values())
    while unallocated := [source for source in sizes if source not in targets]:
        shares = {
            source: remaining_budget
            * weights[source]
            / sum(map(weights.get, unallocated))
            for source in unallocated
        }
        capped = {
            source: limit
            for source in shares
            if shares[source] > (limit := max_repeats * sizes[source])
        }
        targets |= capped or shares
        remaining_budget -= sum(capped.values())
    return targets


@pytest.fixture(scope="module")
def rows():
    rng, rows = random.Random(0), []
    for source, n_docs in {
        "web": 400,
        "Zeta": 150,
        "books": 3,
        "\U0001f600": 120,
        "～": 130,
        None: 100,
    }.items():
        rows += make_document_rows(
            [prose(rng, int(rng.lognormvariate(3, 1))) for _ in range(n_docs)],
            len(rows),
            source=source,
        )
    return rows


def test_exclusive_prefix_sum_across_partitions_and_ties(spark, configure):
    configure(NO_COALESCE_CONF)
    values = [7] * 300 + list(range(600))
    prefix_sum_df = with_prefix_sum(
        create_local_dataframe(spark, zip(values), "value bigint"), "value", "value"
    )
    assert_same_rows(
        prefix_sum_df, list(zip(sorted(values), accumulate(sorted(values), initial=0)))
    )


def test_each_source_is_within_one_document_of_target(
    spark, rows, as_if_large, configure
):
    configure(NO_COALESCE_CONF)
    sizes = defaultdict(int)
    for _, text, _, source, _ in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = [*sorted(source for source in sizes if source is not None), None]
    targets = brute_force_targets(
        sizes, dict(zip(sorted_sources, cycle([3, 1, 2]))), 1.5, 2
    )
    assert (
        0 < sum(targets[source] == 2 * sizes[source] for source in sizes) < len(sizes)
    )

    draws = mix_sources(
        corpus(spark, rows), round_robin_weights([3, 1, 2]), budget=1.5
    ).draws.collect()
    assert len(draws) == len(rows)
    for source, target in targets.items():
        source_draws, rate = [
            draw for draw in draws if rows[draw.doc_id][3] == source
        ], target / sizes[source]
        assert all(
            (draw.source_size, draw.target) == (sizes[source], pytest.approx(target))
            for draw in source_draws
        )
        assert {draw.copies for draw in source_draws} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert (
            abs(sum(draw.copies for draw in source_draws) - rate * len(source_draws))
            < 1
        )
        assert abs(
            sum(draw.copies * draw["size"] for draw in source_draws) - target
        ) < max(draw["size"] for draw in source_draws)


def test_copy_counts_match_systematic_sampling(spark, rows, configure):
    configure(NO_COALESCE_CONF)
    mix = mix_sources(
        corpus(spark, rows), round_robin_weights([3, 1, 2]), budget=1.5, seed=5
    )
    draws = mix.draws.orderBy("size", xxhash64(lit(5), "row_key")).collect()
    offset_col = pmod(
        xxhash64(lit(5), coalesce(concat(lit("="), "source"), lit(""))),
        lit(WEIGHT_UNITS),
    )
    for source, rate, offset in mix.sources.select(
        "source", col("target") / col("source_size"), offset_col
    ).collect():
        copies = [draw.copies for draw in draws if rows[draw.doc_id][3] == source]
        boundaries = [
            Fraction(offset + i * round(rate * WEIGHT_UNITS), WEIGHT_UNITS)
            for i in range(len(copies) + 1)
        ]
        assert copies == [
            math.floor(end) - math.floor(start) for start, end in pairwise(boundaries)
        ]


def test_sampling_depends_on_seed_but_not_partitioning(spark, rows):
    def sample_copy_counts(rows, n_partitions, seed):
        mix = mix_sources(
            corpus(spark, rows, n_partitions),
            named_weights({"web": 1, None: 1}),
            budget=0.2,
            seed=seed,
        )
        return dict(to_tuples(mix.draws.select("doc_id", "copies")))

    baseline = sample_copy_counts(rows, 3, seed=0)
    assert (
        baseline
        == sample_copy_counts(rows[::-1], 1, seed=0)
        != sample_copy_counts(rows, 3, seed=1)
    )
    assert {rows[doc_id][3] for doc_id, copies in baseline.items() if copies} == {
        "web",
        None,
    }


def test_edge_case_rows_are_emitted_unchanged_once_per_copy(spark, as_if_large):
    rows = [*make_edge_case_rows(), *[(5, "a hot row", "en", "web", 9)] * 100]
    mix = mix_sources(
        corpus(spark, [*rows, (6, " ", "en", "wordless", 1)]),
        named_weights({}, default=1),
        budget=9,
    )
    assert Counter(to_tuples(mix.documents())) == Counter(with_extra_columns(rows * 2))
    assert mix.draws.agg(count("*"), F.sum("copies")).first() == (
        len(rows) + 1,
        2 * len(rows),
    )


def test_rejects_negative_or_empty_weights():
    with pytest.raises(ValueError, match="negative"):
        named_weights({"web": -1})
    with pytest.raises(ValueError, match="at least one"):
        round_robin_weights([])
