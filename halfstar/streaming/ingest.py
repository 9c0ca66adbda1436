"""Streaming jobs that ingest rating archives and rating lines as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, when

from halfstar.functions.ratings import RATING_COLUMNS
from halfstar.operators.catalogue import build_catalogue_lookup
from halfstar.operators.joins import Keyed, join_lookups
from halfstar.settings import RATING_SCALE, RatingScale
from halfstar.sources.archives import RATINGS_MEMBER, is_archive, extract_archives
from halfstar.sources.lines import validate_ratings, parse_ratings
from halfstar.sources.listing import Listing
from halfstar.sources.outputs import Output
from halfstar.sources.scratch import stage
from halfstar.sources.tables import RATING_SCHEMA
from halfstar.streaming.files import SWEEP_SECONDS, for_each_file_batch
from halfstar.streaming.runner import RunningJob, for_each_batch
from halfstar.streaming.tables import StreamTable


def _classify_archives(
    validation_results: DataFrame, archive_log: StreamTable
) -> DataFrame:
    """Assign each archive a `status`. Of valid archives with the same digest, only the first to arrive is loaded."""
    archives = validation_results.select("digest", "path", lit(True).alias("is_new"))
    if archive_log.exists():
        previous_archives = archive_log.read(
            only=Keyed(validation_results.select("digest").distinct(), "digest")
        )
        archives = archives.union(
            previous_archives.select("digest", "path", lit(False))
        )
    first_paths = archives.groupBy("digest").agg(
        when(bool_and("is_new"), F.min("path")).alias("first_path")
    )
    status = (
        when(col("damage").isNotNull(), "damaged")
        .when(col("path") == col("first_path"), "loaded")
        .otherwise("copy")
    )
    joined = join_lookups(
        validation_results,
        Keyed(first_paths.where(col("first_path").isNotNull()), "digest"),
    )
    return joined.withColumn("status", status).drop("first_path")


def ingest_archive_stream(
    archive_folder: str,
    out: Output,
    interval: str | None = None,
    sweep_seconds: int = SWEEP_SECONDS,
) -> RunningJob:
    """Append the rating lines from zip archives that land in a folder to `ratings`.

    The `archives` table records every file as `loaded`, `copy` or `damaged`. It is written last, so a
    retried batch sees the same prior state and classifies its files the same way. Empty files and
    names that start with `_` or `.` are discovered at startup and then every `sweep_seconds`.
    """
    ratings = StreamTable(out, "ratings")
    archive_log = StreamTable(out, "archives")

    def load_batch(archives: Listing, batch_id: int) -> None:
        extracted = extract_archives(archives, [RATINGS_MEMBER])
        statuses = stage(_classify_archives(extracted.verdicts(), archive_log))
        to_load = extracted.only(
            Keyed(statuses.where(col("status") == "loaded").select("path"), "path")
        )
        ratings.write(parse_ratings(to_load.lines()).select(*RATING_COLUMNS), batch_id)
        archive_log.write(statuses, batch_id)

    query = for_each_file_batch(
        archive_folder,
        is_archive(),
        load_batch,
        out,
        "archives",
        interval,
        sweep_seconds,
    )
    return RunningJob(query, ratings.reader(RATING_SCHEMA))


def _get_catalogue_entries(batch: DataFrame, catalogue: Keyed) -> Keyed:
    """Return the catalogue, filtered to the batch's items if it is too large to broadcast, to avoid shuffling it."""
    if catalogue.fits_broadcast:
        return catalogue
    item_ids = Keyed(batch.select("item_id").distinct(), "item_id")
    return build_catalogue_lookup(
        stage(join_lookups(catalogue.frame, item_ids, how="left_semi"))
    )


def ingest_line_stream(
    lines: DataFrame,
    movies: DataFrame,
    out: Output,
    interval: str | None = None,
    scale: RatingScale = RATING_SCALE,
) -> RunningJob:
    """Append valid lines to `accepted`, parsed and enriched, and invalid lines to `rejected` with a reason."""
    accepted = StreamTable(out, "accepted")
    rejected = StreamTable(out, "rejected")
    catalogue = build_catalogue_lookup(movies)
    reason = col("reason")

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        validated = stage(validate_ratings(batch, scale))
        valid_rows = validated.where(reason.isNull()).select("line_id", *RATING_COLUMNS)
        accepted.write(
            join_lookups(valid_rows, _get_catalogue_entries(valid_rows, catalogue)),
            batch_id,
        )
        rejected.write(
            validated.where(reason.isNotNull()).select(*batch.columns, reason), batch_id
        )

    read_result = accepted.reader(
        f"line_id bigint, {RATING_SCHEMA}, title string, genres string"
    )
    return RunningJob(
        for_each_batch(lines, route_batch, out, "lines", interval), read_result
    )
