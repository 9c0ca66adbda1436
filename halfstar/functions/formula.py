"""Prediction formula and error metrics for the bias model."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnan, lit, rint, sqrt, when

from halfstar.settings import RATING_SCALE

# Floating-point sums depend on the order of addition, so smaller differences are treated as rounding error.
SIGNIFICANT_DECIMALS = 9
RANKING_TOLERANCE = 10.0**-SIGNIFICANT_DECIMALS


def double(value: float | None) -> Column:
    """Return a literal of type double, even when the value is null."""
    return lit(value).cast("double")


def bias_score(
    mu: Column, b_i: Column, b_u: Column, c: Column | float | None = None
) -> Column:
    """Return the unclamped prediction mu + b_i + b_u, plus the interaction term c * b_i * b_u if `c` is given."""
    additive = mu + b_i + b_u
    return additive if c is None else additive + c * b_i * b_u


def clamp(value: Column, limits: tuple[float, float] = RATING_SCALE) -> Column:
    """Clamp the value to `limits`. Preserves null and NaN, which least/greatest would mask."""
    low, high = limits
    return (
        when(value < low, low)
        .when((value > high) & ~isnan(value), high)
        .otherwise(value)
    )


def snap_to_zero(value: Column) -> Column:
    """Replace values within `RANKING_TOLERANCE` of zero with exactly 0."""
    return when(F.abs(value) <= RANKING_TOLERANCE, 0.0).otherwise(value)


def quantize_for_ranking(value: Column) -> Column:
    """Return a sort key in whole units of `RANKING_TOLERANCE`, so floating-point error does not break ties."""
    return rint(value * 10**SIGNIFICANT_DECIMALS)


def square(value: Column) -> Column:
    """Return the square of the value."""
    return value * value


def squared_error(prediction: Column) -> Column:
    """Return the squared error of a prediction against the `rating` column."""
    return square(col("rating") - prediction)


def rmse(prediction: Column, skip_unscored: bool = False) -> Column:
    """Aggregate function: return the root mean squared error of a prediction against `rating`.

    Any null prediction makes the result null, so a model cannot improve its score by skipping
    hard rows. Set `skip_unscored` when such rows are counted and reported separately.
    """
    error = squared_error(prediction)
    value = sqrt(avg(error))
    return value if skip_unscored else when(count(error) == count("*"), value)


def coverage(user_known: Column, item_known: Column, both_known: str | None) -> Column:
    """Label a user-item pair by whether its user, item or both are unknown, or as `both_known` if neither is."""
    return (
        when(user_known & item_known, lit(both_known))
        .when(item_known, "unknown_user")
        .when(user_known, "unknown_item")
        .otherwise("unknown_both")
    )
