"""Column expressions for parsing '::'-delimited lines, titles and genre lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    concat_ws,
    get,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    size,
    split,
    transform,
    trim,
    when,
)

SEPARATOR = "::"
NO_GENRE = "(none)"

# Patterns end in \z because $ would also match before a trailing Unicode line separator.
_INTEGER_PATTERN = r"\A *[0-9]{1,18} *\z"
_DECIMAL_PATTERN = r"\A *-?[0-9]+(\.[0-9]+)? *\z"
_RELEASE_YEAR_PATTERN = r"\(([0-9]{4})\)\z"


def replace_separators(line: Column, replacement: str) -> Column:
    """Replace every non-overlapping separator in the line, from left to right."""
    return replace(line, lit(SEPARATOR), lit(replacement))


def count_separators(line: Column) -> Column:
    """Count the separators in the line. Much cheaper than splitting it."""
    removed_bytes = octet_length(line) - octet_length(replace_separators(line, ""))
    return (removed_bytes / len(SEPARATOR)).cast("int")


def split_fixed(line: Column, n_fields: int) -> list[Column]:
    """Split the line into exactly `n_fields` fields. Missing fields are empty; extra separators stay in the last."""
    fields = split(line, SEPARATOR, n_fields)
    return [coalesce(get(fields, index), lit("")) for index in range(n_fields)]


def parse_unsigned_int(field: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint, ignoring surrounding spaces. Anything else yields null."""
    return when(field.rlike(_INTEGER_PATTERN), field.try_cast("bigint"))


def parse_decimal(field: Column) -> Column:
    """Parse a plain decimal such as '-1' or '3.50' as a double. 'NaN', '4.', '+4' and '1e3' yield null."""
    return when(field.rlike(_DECIMAL_PATTERN), field.try_cast("double"))


def release_year(title: Column) -> Column:
    """Extract the four-digit year in parentheses at the very end of a title, or null if there is none."""
    return nullif(regexp_extract(title, _RELEASE_YEAR_PATTERN, 1), lit(""))


def parse_genres(genres: Column) -> Column:
    """Split a '|'-delimited genre string into an array of distinct, trimmed, non-empty genres."""
    return array_remove(
        array_distinct(transform(split(genres, r"\|"), lambda g: trim(g))), ""
    )


def genre_list(genres: Column) -> Column:
    """Return the result of `parse_genres`, or `[NO_GENRE]` if there are no genres."""
    parsed_genres = parse_genres(genres)
    return when(size(parsed_genres) > 0, parsed_genres).otherwise(array(lit(NO_GENRE)))


def format_report_line(label: Column, value: Column) -> Column:
    """Format a report line as 'label: value'."""
    return concat_ws(": ", label, value.cast("string"))
