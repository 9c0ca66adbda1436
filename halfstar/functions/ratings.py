"""Validation predicates and date expressions for `(user_id, item_id, rating, ts)` rows."""

from pyspark.sql import Column
from pyspark.sql.functions import col, date_from_unix_date, floor, isnan, when, year

from halfstar.settings import RATING_SCALE, RatingScale

USER_ITEM_KEY = ("user_id", "item_id")
RATING_COLUMNS = (*USER_ITEM_KEY, "rating", "ts")

SECONDS_PER_DAY = 86_400
# The last second of 2099. Larger values are in milliseconds or come from a faulty clock.
MAX_VALID_TS = 4_102_444_799


def has_ids() -> Column:
    """Check that both `user_id` and `item_id` are non-null."""
    return col("user_id").isNotNull() & col("item_id").isNotNull()


def is_rating_missing() -> Column:
    """Check whether the rating is null or NaN."""
    return col("rating").isNull() | isnan("rating")


def is_on_scale(scale: RatingScale = RATING_SCALE) -> Column:
    """Check that the rating is within `scale`. False for NaN, which Spark orders above every number."""
    return col("rating").isNotNull() & col("rating").between(*scale)


def is_valid_rating(scale: RatingScale = RATING_SCALE) -> Column:
    """Check that the row is valid for training or scoring. Never null, so its negation selects all other rows."""
    return has_ids() & is_on_scale(scale)


def invalid_rating_reason(scale: RatingScale = RATING_SCALE) -> Column:
    """Return the reason code of the first failed validation check, or null for a valid row."""
    return (
        when(~has_ids(), "bad_id")
        .when(is_rating_missing(), "bad_rating")
        .when(~is_on_scale(scale), "off_scale")
    )


def valid_ts_or_null() -> Column:
    """Return `ts` if it is a valid Unix timestamp in seconds, otherwise null."""
    return when(col("ts").between(1, MAX_VALID_TS), col("ts"))


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, regardless of the session time zone."""
    return date_from_unix_date(floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def rating_date() -> Column:
    """Return the UTC date of the rating, or null if `ts` is missing or invalid."""
    return utc_date(valid_ts_or_null())


def rating_year() -> Column:
    """Return the UTC year of the rating, or null if `ts` is missing or invalid."""
    return year(rating_date())
