"""Parse headerless, '::'-delimited text files of ratings and catalogue entries.

Lines are read as text and split here because Spark's CSV reader would treat quotes in titles as
field quoting, and silently drop extra fields and blank lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, trim, when

from halfstar.functions.ratings import RATING_COLUMNS, invalid_rating_reason
from halfstar.functions.text import (
    count_separators,
    parse_decimal,
    parse_unsigned_int,
    split_fixed,
)
from halfstar.settings import RATING_SCALE, RatingScale

REJECTION_REASONS = ("blank", "bad_shape", "bad_id", "bad_rating", "off_scale")


def shape_rejection_reason() -> Column:
    """Return the rejection reason if `line` does not have exactly four fields, otherwise null."""
    line = col("line")
    is_malformed = count_separators(line) != len(RATING_COLUMNS) - 1
    return when(is_malformed, when(trim(line) == "", "blank").otherwise("bad_shape"))


def _with_rating_fields(lines: DataFrame) -> DataFrame:
    user_id, item_id, rating, ts = split_fixed(col("line"), len(RATING_COLUMNS))
    return lines.withColumns(
        {
            "user_id": parse_unsigned_int(user_id),
            "item_id": parse_unsigned_int(item_id),
            "rating": parse_decimal(rating),
            "ts": parse_unsigned_int(ts),
        }
    )


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse four-field lines, replacing `line` with typed columns. Unparseable values become null."""
    return _with_rating_fields(lines.where(shape_rejection_reason().isNull())).drop(
        "line"
    )


def get_malformed_ratings(lines: DataFrame) -> DataFrame:
    """Return the raw lines that `parse_ratings` drops, with their rejection `reason`."""
    return lines.withColumn("reason", shape_rejection_reason()).where(
        col("reason").isNotNull()
    )


def validate_ratings(lines: DataFrame, scale: RatingScale = RATING_SCALE) -> DataFrame:
    """Add typed columns and the first rejection `reason` (null if valid) to every line."""
    return _with_rating_fields(lines).withColumn(
        "reason", coalesce(shape_rejection_reason(), invalid_rating_reason(scale))
    )


def parse_items(lines: DataFrame) -> DataFrame:
    """Add `item_id` (null if unparseable) and the raw `title` and `genres` to every line."""
    item_id, title, genres = split_fixed(col("line"), 3)
    return lines.withColumns(
        {"item_id": parse_unsigned_int(item_id), "title": title, "genres": genres}
    )
