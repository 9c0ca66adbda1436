import math
import random
from collections import Counter
from fractions import Fraction
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import count_if, lit

from halfstar.operators import overlap, splits
from halfstar.queries import holdouts
from halfstar.settings import VALIDATION_HOLDOUT, Draw
from tests import brute_force
from tests.helpers import assert_same_rows, make_ratings_df, read_stored_rows, to_tuples

_rng = random.Random(3)

CASES = {
    "one row": [(1, 1, 3.0, None)],
    "constant rating": [(user, 1, 4.0, user) for user in range(25)],
    "only copies": [(1, 1, 2.5, 9)] * 95,
    "same digest, different rating": [(1, 1, 3 + step / 100, 9) for step in range(45)]
    * 2,
    "continuous ratings": [
        (user, user % 7, _rng.uniform(0, 5), None) for user in range(3000)
    ],
}


@pytest.mark.parametrize("rows", CASES.values(), ids=CASES)
def test_holdout_matches_per_stratum_sort(spark, rows):
    flagged_df = splits.flag_holdouts(
        make_ratings_df(spark, rows), is_holdout=VALIDATION_HOLDOUT
    )
    assert_same_rows(
        flagged_df,
        brute_force.draw(rows, VALIDATION_HOLDOUT.share, VALIDATION_HOLDOUT.seed),
    )


def test_holdout_sizes_round_up_without_float_error(spark):
    ratings_df = make_ratings_df(spark, [(user, 1, 4.0) for user in range(100)])
    flagged_df = splits.flag_holdouts(
        ratings_df, few=Draw(Fraction(7, 100), -3), everything=Draw(Fraction(1), 3)
    )
    assert tuple(flagged_df.agg(count_if("few"), count_if("everything")).first()) == (
        7,
        100,
    )


def test_holdout_is_independent_of_partitioning_and_preserves_extra_columns(
    spark, odd_data
):
    rows = brute_force.filter_valid_ratings(read_stored_rows(odd_data, "ratings"))
    ratings_df = (
        make_ratings_df(spark, rows[::-1])
        .repartition(5)
        .withColumn("title", lit(None).cast("string"))
    )
    holdout = splits.split_holdout(ratings_df, VALIDATION_HOLDOUT)

    flagged_rows = brute_force.draw(
        rows, VALIDATION_HOLDOUT.share, VALIDATION_HOLDOUT.seed
    )
    train_rows, holdout_rows = (
        [(*row[:4], None) for row in flagged_rows if row[-1] == is_holdout]
        for is_holdout in (False, True)
    )
    users, items = ({row[column] for row in train_rows} for column in (0, 1))
    cold_start_rows = [
        row for row in holdout_rows if row[0] not in users or row[1] not in items
    ]
    assert cold_start_rows
    assert_same_rows(holdout.training(), train_rows + cold_start_rows)
    assert_same_rows(
        holdout.known, [row for row in holdout_rows if row not in cold_start_rows]
    )


def test_flag_unseen_ids_checks_user_and_item_independently(spark):
    train_df = make_ratings_df(spark, [(1, 10, 5.0), (2, 30, 5.0)])
    holdout_df = make_ratings_df(
        spark, [(1, 30, 5.0), (1, 30, 5.0), (4, 10, 4.0), (1, 40, 2.0), (4, 40, 1.0)]
    )
    expected = [
        (1, 30, None),
        (1, 30, None),
        (4, 10, "unknown_user"),
        (1, 40, "unknown_item"),
        (4, 40, "unknown_both"),
    ]
    assert_same_rows(
        overlap.flag_unseen_ids(holdout_df, train_df).drop("rating", "ts"), expected
    )


@pytest.mark.parametrize("tables", ["medium_data", "odd_data"])
def test_approx_split_holds_out_about_ten_percent_of_each_large_group(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    flagged_rows = to_tuples(holdouts.approx_stratified_split(spark, data_dir))
    rows = brute_force.filter_valid_ratings(read_stored_rows(data_dir, "ratings"))
    assert Counter(row[:5] for row in flagged_rows) == Counter(
        row[:5] for row in brute_force.draw(rows, 0.1, 1)
    )

    distinct_rows = set(flagged_rows)
    assert len(distinct_rows) == len(set(rows))
    for column in (0, 1, 4):
        holdout_counts = Counter(row[column] for row in distinct_rows if row[-1])
        for key, n in Counter(row[column] for row in distinct_rows).items():
            assert n < 1000 or abs(holdout_counts[key] - n / 10) <= 2 * math.sqrt(n)


@pytest.fixture
def as_if_long(monkeypatch):
    """Treat every table as too large to store full-length sampling hashes."""
    monkeypatch.setattr(splits, "_SMALL_INPUT_ROWS_PER_CORE", 0)


@pytest.mark.parametrize("rows", CASES.values(), ids=CASES)
def test_holdout_with_truncated_hashes_matches_per_stratum_sort(
    spark, as_if_long, rows
):
    flagged_df = splits.flag_holdouts(
        make_ratings_df(spark, rows), is_holdout=VALIDATION_HOLDOUT
    )
    assert_same_rows(
        flagged_df,
        brute_force.draw(rows, VALIDATION_HOLDOUT.share, VALIDATION_HOLDOUT.seed),
    )


def test_exact_holdout_of_large_table_stores_under_four_bytes_per_row(
    spark, as_if_long
):
    rows = [(i // 9, i % 50, i % 10 / 2, i) for i in range(90_000)]
    flagged_df = splits.flag_holdouts(
        make_ratings_df(spark, rows).coalesce(1), is_holdout=VALIDATION_HOLDOUT
    )
    assert Counter(to_tuples(flagged_df)) == Counter(
        brute_force.draw(rows, VALIDATION_HOLDOUT.share, VALIDATION_HOLDOUT.seed)
    )
    assert sum(
        Path(urlparse(file).path).stat().st_size for file in flagged_df.inputFiles()
    ) < 4 * len(rows)
