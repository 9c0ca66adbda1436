"""Jobs that ingest zip archives and text files into tables. Bad input is quarantined and never fails the job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from halfstar.functions.ratings import RATING_COLUMNS
from halfstar.functions.text import count_separators, replace_separators
from halfstar.operators.catalogue import CATALOGUE_COLUMNS, enrich_with_catalogue
from halfstar.operators.merge import deduplicate_catalogue
from halfstar.settings import RATING_SCALE, RatingScale
from halfstar.sources.archives import (
    MOVIES_MEMBER,
    RATINGS_MEMBER,
    list_archives,
    parse_serial_number,
    extract_archives,
)
from halfstar.sources.lines import (
    REJECTION_REASONS,
    validate_ratings,
    get_malformed_ratings,
    parse_items,
    parse_ratings,
)
from halfstar.sources.outputs import Output
from halfstar.sources.scratch import stage
from halfstar.sources.text_files import read_text_files


def extract_members(archive_folder: str, out: Output) -> DataFrame:
    """Extract the rating and catalogue members from a folder of zip archives and return their numbered lines.

    Writes `lines` and `damaged_archives`.
    """
    extracted = extract_archives(list_archives(out.spark, archive_folder))
    out.write(
        lines=extracted.lines().drop("path"), damaged_archives=extracted.damaged()
    )
    return out.read("lines")


def ingest_archives(archive_folder: str, out: Output) -> DataFrame:
    """Load a folder of zipped exports and return its ratings with `archive_id`, title and genres.

    The archives are treated as a single export. The catalogue is deduplicated to each item's last line
    in the highest-numbered archive that lists it. Unnumbered archives sort first, and ties are broken
    by path. Writes `ratings`, `catalogue`, `damaged_archives` and `malformed_lines`; a rerun overwrites them.
    """
    extracted = extract_archives(list_archives(out.spark, archive_folder))
    rating_lines = extracted.lines(RATINGS_MEMBER).drop("path")
    catalogue_entries = parse_items(extracted.lines(MOVIES_MEMBER))
    out.write(
        catalogue=deduplicate_catalogue(
            catalogue_entries, parse_serial_number(), "path", "member", "line_no"
        ),
        damaged_archives=extracted.damaged(),
        malformed_lines=get_malformed_ratings(rating_lines),
    )
    out.write(
        ratings=enrich_with_catalogue(
            parse_ratings(rating_lines.select("archive_id", "line")),
            out.read("catalogue"),
        )
    )
    return out.read("ratings")


def load_rating_files(folder: str, out: Output) -> DataFrame:
    """Parse the four-field lines in a folder of rating files into typed rows, without validating values.

    Writes `ratings`, `malformed_lines` and `files`, a manifest of every file in the folder.
    """
    text_files = read_text_files(out.spark, folder)
    ratings = parse_ratings(text_files.lines).select(*RATING_COLUMNS)
    out.write(
        ratings=ratings,
        malformed_lines=get_malformed_ratings(text_files.lines),
        files=text_files.files,
    )
    return out.read("ratings")


def load_catalogue_files(folder: str, out: Output) -> DataFrame:
    """Parse every line in a folder of catalogue files into id, title and genres. Writes `entries` and `files`."""
    text_files = read_text_files(out.spark, folder)
    out.write(
        entries=parse_items(text_files.lines).select(*CATALOGUE_COLUMNS),
        files=text_files.files,
    )
    return out.read("entries")


def load_text_lines(folder: str, out: Output) -> DataFrame:
    """Return `file_name` and `line` for a folder of text files. Writes `files`, a manifest of every file."""
    text_files = read_text_files(out.spark, folder)
    out.write(files=text_files.files)
    return text_files.lines


def validate_rating_lines(
    lines: DataFrame, out: Output, scale: RatingScale = RATING_SCALE
) -> DataFrame:
    """Validate lines against the schema and rating scale, and return per-file counts of each outcome.

    Writes `accepted` as typed rows, `rejected` with each raw line and its reason, and the counts as `verdicts`.
    """
    validated_df = stage(validate_ratings(lines, scale))
    reason = col("reason")
    counts_by_file = validated_df.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        *(count_if(reason == name).alias(f"n_{name}") for name in REJECTION_REASONS),
        count_if(reason.isNull()).alias("n_accepted"),
    )
    out.write(
        accepted=validated_df.where(reason.isNull()).drop("line", "reason"),
        rejected=validated_df.where(reason.isNotNull()).select(
            *lines.columns, "reason"
        ),
        verdicts=counts_by_file,
    )
    return out.read("verdicts")


def convert_to_tabs(lines: DataFrame, out: Output) -> DataFrame:
    """Replace every '::' delimiter with a tab and add `n_replaced`. Writes the text output `tab_separated`."""
    line = col("line")
    converted_df = lines.withColumns(
        {"line": replace_separators(line, "\t"), "n_replaced": count_separators(line)}
    )
    out.text("tab_separated").replace(converted_df.select("line"))
    return converted_df
