from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from halfstar.operators.ordering import (
    RankedValue,
    exact_quantiles,
    select_ranks,
    take_top_k,
    with_global_rank,
)
from halfstar.session import create_local_dataframe
from tests.helpers import to_tuples


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.floats(-1e6, 1e6) | st.sampled_from([0.0, -0.0, 1.0, 1 + 2**-52]),
        min_size=1,
        max_size=30,
    )
)
def test_select_ranks_is_exact_with_incorrect_bounds(spark, values):
    df = create_local_dataframe(spark, zip(values), "x double")
    result = select_ranks(
        df, col("x"), lambda n: range(1, n + 1), bounds=(0, 1), buckets=2
    )
    assert result.at == {
        rank: RankedValue(
            value,
            sum(other < value for other in values),
            sum(other <= value for other in values),
        )
        for rank, value in enumerate(sorted(values), start=1)
    }


def test_select_ranks_preserves_large_integer_precision(spark):
    df = spark.range(2**62, 2**62 + 50)
    result = select_ranks(df, col("id"), lambda _: [1, 20, 50], bounds=(0, 2**63))
    assert {rank: ranked.value - 2**62 for rank, ranked in result.at.items()} == {
        1: 0,
        20: 19,
        50: 49,
    }


def test_exact_quantiles_resolves_clustered_values_over_multiple_passes(spark):
    rng = np.random.default_rng(1)
    values = np.concatenate(
        [
            1 + rng.normal(size=20_000) * 1e-9,
            rng.normal(size=5000),
            np.full(10_000, 0.25),
        ]
    )
    probabilities = [Fraction(pct, 100) for pct in (0, 1, 25, 50, 77, 100)]
    n, quantiles = exact_quantiles(
        create_local_dataframe(spark, zip(values), "x double"),
        col("x"),
        probabilities,
        (-1000, 1000),
    )
    assert n == len(values)
    assert quantiles == pytest.approx(
        np.quantile(values, [float(p) for p in probabilities]), rel=1e-14
    )


def test_exact_quantiles_handles_empty_input(spark):
    assert exact_quantiles(spark.range(0), col("id"), [Fraction(1, 2)], (0, 1)) == (
        0,
        [],
    )


def test_global_rank_is_consecutive_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(1000, numPartitions=5).withColumn("score", col("id") % 3)
    sorted_ids = sorted(range(1000), key=lambda i: (-(i % 3), i))
    expected = [(rank, i, i % 3) for rank, i in enumerate(sorted_ids, start=1)]
    assert sorted(to_tuples(with_global_rank(df, desc("score"), "id"))) == expected
    assert sorted(to_tuples(take_top_k(df, 4, desc("score"), "id"))) == expected[:4]
