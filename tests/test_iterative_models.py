import numpy as np
import pytest

from halfstar.models.bias import fit
from halfstar.models.ridge import compute_als_curve
from halfstar.sources.tables import read_table
from tests import brute_force
from tests.helpers import assert_same_rows, make_ratings_df, read_stored_rows


def history(data_dir, name="ratings"):
    return brute_force.filter_valid_ratings(read_stored_rows(data_dir, name))


def root_mean_square(values):
    return np.sqrt(np.mean(np.square(values)))


def expected_curve(train, test, passes):
    rows, b_u = [], None
    for iteration in range(1, passes + 1):
        mu, b_i, b_u = brute_force.fit(train, b_u=b_u)
        train_residuals, test_residuals = (
            brute_force.residuals(split, mu, b_i, b_u) for split in (train, test)
        )
        loss = (
            np.square(train_residuals).sum()
            + 4 * np.square([*b_i.values(), *b_u.values()]).sum()
        )
        rows.append(
            (
                iteration,
                loss,
                root_mean_square(train_residuals),
                root_mean_square(test_residuals),
            )
        )
    return rows


def test_als_curve_matches_brute_force_with_hot_keys(spark, odd_data, as_if_large):
    train = history(odd_data)
    test = history(odd_data, "probe_ratings")
    curve = compute_als_curve(
        make_ratings_df(spark, train), make_ratings_df(spark, test), passes=2
    )
    assert_same_rows(curve, expected_curve(train, test, passes=2))


def test_als_curve_handles_empty_input(spark):
    empty_df = make_ratings_df(spark, [])
    assert_same_rows(
        compute_als_curve(empty_df, empty_df, passes=2),
        [(1, 0.0, None, None), (2, 0.0, None, None)],
    )
