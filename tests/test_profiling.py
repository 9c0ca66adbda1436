from collections import Counter, defaultdict
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from halfstar.models.diagnostics import normal_quantile_line, normal_quantile_points
from halfstar.operators import profile, sampling, sketches
from halfstar.operators.dense_core import filter_k_core
from halfstar.queries import profiling
from halfstar.sources.tables import read_table, table_path
from tests import brute_force
from tests.helpers import assert_same_rows, make_ratings_df, read_stored_rows, to_tuples

SIX_RATINGS = [
    (1, 10, 5.0),
    (1, 20, 4.0),
    (2, 10, 4.0),
    (2, 20, 2.0),
    (2, 30, 5.0),
    (3, 20, 1.0),
]


def largest_gap(sample, population) -> float:
    """Return the Kolmogorov-Smirnov distance between two empirical CDFs, sorting nulls first."""
    sample, population = (
        np.sort([-np.inf if x is None else x for x in xs])
        for xs in (sample, population)
    )
    cdfs = [
        np.searchsorted(xs, population, side="right") / len(xs)
        for xs in (sample, population)
    ]
    return np.abs(cdfs[0] - cdfs[1]).max()


def test_filter_popular_items_excludes_item_at_threshold(spark):
    rows = [(1, 10, 3.0, 1)] * 3 + [(None, 20, None, 1)] * 4 + [(1, None, 3.0, 1)] * 5
    assert_same_rows(
        profile.filter_popular_items(make_ratings_df(spark, rows), above=3), rows[3:7]
    )


def test_top_items_are_ranked_by_rating_count(spark, popular_data):
    ratings_df, movies_df = (
        read_table(spark, popular_data, name) for name in ("ratings", "movies")
    )
    top_items = sorted(to_tuples(profiling.top_items_by_count(spark, popular_data)))
    assert top_items[:3] == [
        (1, 11, "Film 11 (1990)", 2840),
        (2, 12, "Film 12 (1990)", 2840),
        (3, 10, None, 2800),
    ]
    assert [row[1] for row in top_items[3:]] == [9, 8, 7, 6, 5, 4, 3]
    assert {
        row.item_id
        for row in profile.get_most_rated_items(ratings_df, movies_df, k=20).collect()
    } == set(range(1, 13))
    report_df = profile.report(ratings_df, movies_df).where("section = 'top_items'")
    assert_same_rows(report_df.select("place", "item_id", "label", "n"), top_items)


def test_profile_reports_columns_from_file_schema(spark, tmp_path):
    columns = {
        "rating": [0.0, None],
        "device": ["tv", "tv"],
        "item_id": [1, 2],
        "ts": [1, 1],
        "user_id": [1, None],
    }
    pq.write_table(pa.table(columns), table_path(str(tmp_path), "ratings"))
    assert to_tuples(profiling.ratings_profile(spark, str(tmp_path))) == [
        (2, 5, ",".join(columns), 1, 1, 2, 2)
    ]


@pytest.mark.parametrize("tables", ["medium_data", "odd_data"])
def test_sample_approximates_source_distribution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = brute_force.filter_valid_ratings(read_stored_rows(data_dir, "ratings"))
    sample = to_tuples(profiling.sample_rows(spark, data_dir))
    assert len(sample) == 1000
    assert Counter(sample) <= Counter(rows)
    assert (
        max(map(largest_gap, zip(*sample, strict=True), zip(*rows, strict=True))) < 0.08
    )


def test_duplicates_are_sampled_proportionally_regardless_of_partitioning(spark):
    rows = [(1, 1, 3.0, 1)] * 3000 + [(user, 2, 4.0, None) for user in range(6000)]
    sample = to_tuples(sampling.sample_rows(make_ratings_df(spark, rows), size=300))
    assert 70 < sample.count(rows[0]) < 130
    assert_same_rows(
        sampling.sample_rows(
            make_ratings_df(spark, rows[::-1]).repartition(7), size=300
        ),
        sample,
    )


def test_sample_returns_all_rows_of_small_table(spark):
    ratings_df = make_ratings_df(spark, SIX_RATINGS * 2)
    assert_same_rows(sampling.sample_rows(ratings_df), ratings_df)


@pytest.mark.parametrize("tables", ["medium_data", "odd_data"])
def test_qq_points_approximate_rating_distribution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ranks, theoretical, sample = zip(
        *sorted(to_tuples(profiling.qq_points(spark, data_dir))), strict=True
    )
    assert ranks == tuple(range(1, 1001))
    assert (theoretical[0], theoretical[-1]) == pytest.approx((-3.290527, 3.290527))
    assert list(sample) == sorted(sample)
    assert (
        largest_gap(
            sample,
            [
                row[2]
                for row in brute_force.filter_valid_ratings(
                    read_stored_rows(data_dir, "ratings")
                )
            ],
        )
        < 0.08
    )


def test_qq_points_and_line_match_known_values(spark):
    ratings_df = make_ratings_df(spark, SIX_RATINGS)
    quantiles = [-1.281552, -0.643345, -0.201893, 0.201893, 0.643345, 1.281552]
    expected = list(
        zip(range(1, 7), quantiles, [1.0, 2.0, 4.0, 4.0, 5.0, 5.0], strict=True)
    )
    assert_same_rows(normal_quantile_points(ratings_df), expected, tolerance=1e-6)
    assert_same_rows(
        normal_quantile_line(ratings_df),
        [(6, 2.5, 4.75, 1.667927, 3.625)],
        tolerance=1e-6,
    )


@pytest.mark.parametrize("tables", ["medium_data", "odd_data"])
def test_distinct_estimates_are_within_tolerance_and_ignore_duplicates(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    pairs_by_period = defaultdict(list)
    for user, item, _, ts in read_stored_rows(data_dir, "ratings"):
        if user is not None and item is not None:
            pairs_by_period["all"].append((user, item))
            if ts is not None and 1 <= ts <= 4_102_444_799:
                pairs_by_period[str(datetime.fromtimestamp(ts, UTC).year)].append(
                    (user, item)
                )

    estimates = to_tuples(profiling.approx_distinct_keys(spark, data_dir))
    assert {period: n for period, n, *_ in estimates} == {
        period: len(pairs) for period, pairs in pairs_by_period.items()
    }
    for period, _, *counts in estimates:
        users, items = zip(*pairs_by_period[period], strict=True)
        assert counts == pytest.approx(
            [len(set(keys)) for keys in (users, items, pairs_by_period[period])],
            rel=0.05,
            abs=2,
        )

    ratings_df = read_table(spark, data_dir, "ratings")
    estimates_with_duplicates_df = sketches.estimate_distinct_keys(
        ratings_df.union(ratings_df).repartition(5)
    )
    assert_same_rows(
        estimates_with_duplicates_df,
        [(period, 2 * n, *counts) for period, n, *counts in estimates],
    )


def test_popular_items_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 10_000
    item = (
        when(bucket < 3000, -1)
        .when(bucket < 3050, -2)
        .when(bucket < 3089, -3)
        .otherwise(col("id"))
    )
    estimates = to_tuples(
        sketches.estimate_popular_items(
            spark.range(400_000, numPartitions=4).select(item.alias("item_id"))
        )
    )
    assert {item: n for item, n, _ in estimates} == pytest.approx(
        {-1: 120_000, -2: 2000}, abs=400
    )
    assert {total for *_, total in estimates} == {400_000}


def test_popular_items_exclude_null_ids(spark, odd_data):
    counts = Counter(
        row[1] for row in read_stored_rows(odd_data, "ratings") if row[1] is not None
    )
    expected = [
        (item, n, counts.total())
        for item, n in counts.items()
        if n >= 0.0045 * counts.total()
    ]
    assert_same_rows(profiling.approx_popular_items(spark, odd_data), expected)


def test_k_core_matches_brute_force(spark, medium_data):
    expected = brute_force.k_core(
        brute_force.filter_valid_ratings(read_stored_rows(medium_data, "ratings")), 20
    )
    assert expected
    assert_same_rows(profiling.dense_rating_core(spark, medium_data), expected)


def test_k_core_pruning_cascades_and_counts_duplicates_once(spark, as_if_large):
    core_rows = [(user, item, 3.0, 1) for user in (-1, 0) for item in (-1, 0)] * 15
    chain_rows = [
        (user, item, 3.0, 1) for user in range(1, 6) for item in (user - 1, user)
    ] * 2
    assert_same_rows(
        filter_k_core(make_ratings_df(spark, core_rows + chain_rows), minimum=2),
        core_rows,
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (profiling.sample_rows, []),
        (profiling.qq_points, []),
        (profiling.dense_rating_core, []),
        (profiling.approx_popular_items, []),
        (profiling.approx_distinct_keys, [("all", 0, 0, 0, 0)]),
    ],
)
def test_profiling_queries_handle_empty_input(spark, empty_data, query, expected):
    assert to_tuples(query(spark, empty_data)) == expected
