"""Tests for column expressions. All lines and titles, including the malformed ones, are synthetic."""

from datetime import date
from fractions import Fraction

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql.functions import col

from halfstar.functions import formula, ratings, text
from halfstar.session import create_local_dataframe
from halfstar.settings import INTERACTION_GRID, SHRINKAGE_GRID, Draw
from halfstar.sources.lines import validate_ratings, parse_items
from tests.helpers import assert_same_rows, make_ratings_df, to_tuples
from tests.odd_tables import NAN


def apply(spark, column_fn, values, schema="x string"):
    df = create_local_dataframe(spark, zip(values), schema)
    return [value for (value,) in to_tuples(df.select(column_fn(col(df.columns[0]))))]


def test_parameter_grids_contain_exact_tenths():
    assert (
        len(SHRINKAGE_GRID),
        SHRINKAGE_GRID[0],
        SHRINKAGE_GRID[10],
        SHRINKAGE_GRID[-1],
    ) == (31, 3.0, 4.0, 6.0)
    assert (len(INTERACTION_GRID), INTERACTION_GRID[7], INTERACTION_GRID[10]) == (
        21,
        -0.3,
        0.0,
    )


@pytest.mark.parametrize("share", [0.1, Fraction(0), Fraction(3, 2)])
def test_holdout_spec_rejects_float_or_out_of_range_share(share):
    with pytest.raises(ValueError, match="share"):
        Draw(share, seed=1)


def test_clamp_preserves_null_and_nan(spark):
    low, in_range, high, null, nan = apply(
        spark, formula.clamp, [-0.1, 2.5, 5.1, None, NAN], "x double"
    )
    assert (low, in_range, high, null) == (0.0, 2.5, 5.0, None)
    assert nan != nan


def test_snap_to_zero_only_affects_values_within_tolerance(spark):
    assert apply(spark, formula.snap_to_zero, [-1e-12, 1e-8, None], "x double") == [
        0.0,
        1e-8,
        None,
    ]


def test_rmse_matches_mllib(spark):
    df = create_local_dataframe(
        spark, [(5.0, 4.2), (3.0, 3.5), (1.0, 2.9)], "rating double, prediction double"
    )
    expected = RegressionEvaluator(labelCol="rating").evaluate(df)
    assert df.agg(formula.rmse(col("prediction"))).first()[0] == pytest.approx(expected)


def test_rmse_is_null_unless_null_predictions_are_skipped(spark):
    df = create_local_dataframe(
        spark, [(5.0, 3.0), (3.0, None)], "rating double, prediction double"
    )
    strict_rmse, lenient_rmse = (
        formula.rmse(col("prediction"), skip_nulls) for skip_nulls in (False, True)
    )
    assert tuple(df.agg(strict_rmse, lenient_rmse).first()) == (None, 2.0)


def test_invalid_ratings_report_first_failed_check(spark):
    rows = [
        (1, 1, 0.0),
        (1, 1, 5.0),
        (None, 1, NAN),
        (1, None, 3.0),
        (1, 1, None),
        (1, 1, NAN),
        (1, 1, 5.5),
    ]
    actual = to_tuples(
        make_ratings_df(spark, rows).select(
            ratings.is_valid_rating(), ratings.invalid_rating_reason()
        )
    )
    expected_reasons = [
        None,
        None,
        "bad_id",
        "bad_id",
        "bad_rating",
        "bad_rating",
        "off_scale",
    ]
    assert actual == [(reason is None, reason) for reason in expected_reasons]


def test_rating_date_is_utc_regardless_of_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    timestamps = [0, 1, 1_577_836_800, 4_102_444_799, 4_102_444_800, 2**62, None]
    dates = apply(spark, lambda _: ratings.rating_date(), timestamps, "ts bigint")
    assert dates == [
        None,
        date(1970, 1, 1),
        date(2020, 1, 1),
        date(2099, 12, 31),
        None,
        None,
        None,
    ]


def test_separators_are_counted_without_overlap(spark):
    assert apply(
        spark, text.count_separators, ["", ":", ":::", "::::", "é::b:c::"]
    ) == [0, 0, 1, 2, 2]


def test_release_year_matches_only_at_end_of_title(spark):
    titles = ["A (1999)", "A (1999) ", "A (1999)\n", "(2001) (2002)", "A (99)", None]
    assert apply(spark, text.release_year, titles) == [
        "1999",
        None,
        None,
        "2002",
        None,
        None,
    ]


def test_genre_lists_are_trimmed_and_deduplicated(spark):
    genre_lists = apply(spark, text.genre_list, ["Drama |Drama||drama", " | ", None])
    assert genre_lists == [["Drama", "drama"], [text.NO_GENRE], [text.NO_GENRE]]


def test_parse_items_preserves_raw_field_text(spark):
    expected = [
        ('1::"Big" Trip, The (1963)::Drama', 1, '"Big" Trip, The (1963)', "Drama"),
        (" 02 :: Part 2: Café ::Comedy ", 2, " Part 2: Café ", "Comedy "),
        ("3::short", 3, "short", ""),
        ("4::a::b::c", 4, "a", "b::c"),
        ("x::a:::b", None, "a", ":b"),
        ("", None, "", ""),
    ]
    assert_same_rows(
        parse_items(
            create_local_dataframe(spark, [row[:1] for row in expected], "line string")
        ),
        expected,
    )


def test_invalid_rating_lines_report_first_failed_check(spark):
    expected = [
        (" 007 ::8::3.50::NA", None),
        ("  ", "blank"),
        ("\t", "bad_shape"),
        ("1::2::3::4::", "bad_shape"),
        ("1:::2::9::4", "bad_id"),
        ("1::2::4.::4", "bad_rating"),
        ("1::2::-1::4", "off_scale"),
    ]
    validated_df = validate_ratings(
        create_local_dataframe(spark, [row[:1] for row in expected], "line string")
    )
    assert_same_rows(validated_df.select("line", "reason"), expected)
    assert to_tuples(
        validated_df.where("reason IS NULL").select(*ratings.RATING_COLUMNS)
    ) == [(7, 8, 3.5, None)]
