"""Extract and audit zipped rating exports.

Zip files are not splittable, so each archive is decompressed by a single task. That task only
stages the text in small blocks, so line splitting and parsing are distributed across the cluster
even when archive sizes are skewed. Tasks list and stream the files directly, since Spark's binary
reader skips empty files and names that start with `_` or `.`, and fails on files over 2 GB.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    nullif,
    pmod,
    posexplode,
    regexp_extract,
    split,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from halfstar.operators.frames import checksums
from halfstar.operators.joins import Keyed, join_lookups
from halfstar.sources import unzip
from halfstar.sources.listing import Listing, list_files
from halfstar.sources.scratch import stage

# The archive members that contain the ratings and the movie catalogue.
RATINGS_MEMBER = "ratings.dat"
MOVIES_MEMBER = "movies.dat"

_COMPRESSED_BYTES_PER_TASK = 32 * 2**20


def is_archive() -> Column:
    """Return whether `path` has a .zip extension, ignoring case."""
    return lower("path").endswith(".zip")


def list_archives(spark: SparkSession, folder: str) -> Listing:
    """Recursively list all zip files in a folder, regardless of name or size."""
    listing = list_files(spark, folder)
    return replace(listing, files=listing.files.where(is_archive()))


def parse_serial_number() -> Column:
    """Parse the numeric suffix of the file name in `path`. Return null if it is missing or overflows 64 bits."""
    return regexp_extract("path", r"(?i)((?:(?<![^/])-)?[0-9]+)\.zip$", 1).try_cast(
        "bigint"
    )


def archive_id() -> Column:
    """Return the serial number, falling back to a large negative hash of the path. Independent of other files."""
    return coalesce(
        parse_serial_number(), pmod(xxhash64("path"), lit(2**62)) + lit(-(2**63))
    ).alias("archive_id")


def fingerprint_folder(spark: SparkSession, folder: str) -> str:
    """Return a fingerprint that changes when a zip file in the folder is added, removed or modified."""
    n_files, *checksum_values = checksums({folder: list_archives(spark, folder).files})[
        folder
    ]
    return f"{n_files} files, checksums {checksum_values}"


def _has_member_name(name: str) -> Column:
    return substring_index("member", "/", -1) == name


@dataclass(frozen=True)
class Unpacked:
    """Staged integrity check results and text blocks of archives, keyed by the `labels` columns."""

    blocks: DataFrame
    labels: Sequence[str]

    def verdicts(self) -> DataFrame:
        """Return one row per archive with `n_bytes`, the SHA-256 `digest` and `damage` (null if valid)."""
        return self.blocks.where(col("member").isNull()).select(
            *self.labels, "n_bytes", "digest", "damage"
        )

    def damaged(self) -> DataFrame:
        """Return the archives that failed extraction and yield no lines, with the failure `reason`."""
        damaged_df = self.verdicts().where(col("damage").isNotNull())
        return damaged_df.select(*self.labels, "n_bytes", col("damage").alias("reason"))

    def only(self, archives: Keyed) -> "Unpacked":
        """Filter the extracted data to the given archives."""
        return Unpacked(
            join_lookups(self.blocks, archives, how="left_semi"), self.labels
        )

    @cached_property
    def _sound_blocks(self) -> DataFrame:
        corrupt_df = (
            self.verdicts()
            .where(col("damage") == unzip.CORRUPT_MEMBER)
            .select(*self.labels)
        )
        return join_lookups(
            self.blocks.where(col("member").isNotNull()),
            Keyed(corrupt_df, *self.labels),
            how="left_anti",
        )

    def lines(self, name: str | None = None) -> DataFrame:
        """Return `member`, `line_no` and `line` from valid archives, optionally filtered by member file name."""
        blocks = (
            self._sound_blocks
            if name is None
            else self._sound_blocks.where(_has_member_name(name))
        )
        exploded_lines = posexplode(split("text", "\n")).alias("offset", "line")
        line_no = (col("first_line_no") + col("offset")).alias("line_no")
        return blocks.select("*", exploded_lines).select(
            *self.labels, "member", line_no, "line"
        )


def _decompress_archives(
    archives: DataFrame, names: Sequence[str], uri: str | None = None
) -> DataFrame:
    schema = StructType(
        [*archives.drop("content").schema, *from_arrow_schema(unzip.BLOCK_SCHEMA)]
    )
    return archives.mapInArrow(
        partial(unzip.inflate, names=frozenset(names), uri=uri), schema
    )


def extract_archives(
    listing: Listing, names: Sequence[str] = (RATINGS_MEMBER, MOVIES_MEMBER)
) -> Unpacked:
    """Decompress and validate the listed archives once, staging the result keyed by `archive_id` and `path`."""
    parallelism = listing.files.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(parallelism, listing.n_bytes // _COMPRESSED_BYTES_PER_TASK)
    archives = listing.files.select(archive_id(), "path").repartition(n_tasks, "path")
    return Unpacked(
        stage(_decompress_archives(archives, names, listing.uri)), archives.columns
    )


def audit(archives: DataFrame) -> DataFrame:
    """Return the size, status and line counts per `archive_id`, and the earlier archive it duplicates, if any."""
    blocks = _decompress_archives(
        archives.select("archive_id", "content"), [RATINGS_MEMBER, MOVIES_MEMBER]
    )
    unpacked = Unpacked(stage(blocks.drop("text")), ["archive_id"])
    archive_stats = unpacked.blocks.groupBy("archive_id").agg(
        F.max("n_bytes").alias("n_bytes"),
        F.max("digest").alias("digest"),
        (count("damage") == 0).alias("is_sound"),
        F.sum(when(_has_member_name(RATINGS_MEMBER), col("n_lines"))).alias("ratings"),
        F.sum(when(_has_member_name(MOVIES_MEMBER), col("n_lines"))).alias("movies"),
    )
    originals = (
        unpacked.verdicts().groupBy("digest").agg(F.min("archive_id").alias("original"))
    )
    status = (
        when(~col("is_sound"), "damaged")
        .when(col("ratings").isNull(), "no_ratings")
        .when(col("movies").isNull(), "no_movies")
        .otherwise("ok")
    )
    return join_lookups(archive_stats, Keyed(originals, "digest")).select(
        "archive_id",
        "n_bytes",
        status.alias("status"),
        when(col("is_sound"), zeroifnull("ratings")).alias("n_rating_lines"),
        when(col("is_sound"), zeroifnull("movies")).alias("n_movie_lines"),
        nullif("original", "archive_id").alias("copy_of"),
    )
