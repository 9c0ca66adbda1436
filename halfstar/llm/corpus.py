"""Corpus table schemas and readers, plus column expressions and sampling helpers shared across operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from halfstar.sources.scratch import stage
from halfstar.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def files_checksum(table: DataFrame) -> int | None:
    """Return a checksum that changes when a non-empty data file of the table is added, removed or rewritten."""
    files = table.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    return files.distinct().agg(bit_xor(xxhash64(*files.columns))).first()[0]


def sanitized_text() -> Column:
    """Return `text` as valid UTF-8, with nulls replaced by the empty string."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def limit_text_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to `BATCH_BYTES`, unless the session already sets a limit.

    By default a batch of documents can reach 64 MB, and several copies of it are held outside the JVM heap.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def select_text_batches(documents: DataFrame, *columns: Column) -> DataFrame:
    """Select `doc_id`, the given columns and `sanitized_text`, and limit the session's Arrow batch size."""
    limit_text_batches(documents.sparkSession)
    return documents.select(col("doc_id").cast("bigint"), *columns, sanitized_text())


def text_key() -> Column:
    """Return a 64-bit hash of `text`. It is the join key for text-only results, since ids may not be unique."""
    return xxhash64("text").alias("text_key")


def in_fold(fold_index: int, n_folds: int) -> Column:
    """Return whether the CRC32 of `doc_id` modulo `n_folds` equals `fold_index`. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold_index)


def packed(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Pack each row into the struct `row`, so the extra `columns` cannot collide with input column names."""
    return documents.select(struct("*").alias("row"), *columns)


def _uniform_row_hash(rows: DataFrame) -> Column:
    """Return a deterministic hash of the row's content, uniform in [0, 1)."""
    return shiftrightunsigned(xxhash64(*rows.columns), 11) / 2**53


def _bottom_k_sample(
    rows: DataFrame, size: int, stratum: Column, row_counts: Mapping[str, int]
) -> DataFrame:
    """Return the distinct rows with the lowest hashes per stratum: at least `size`, or all if there are fewer.

    A hash threshold filters out nearly all rows before the shuffle. It is first estimated from the row
    count, then raised while duplicates leave too few distinct rows.
    """
    thresholds = {name: 2 * size / max(n, 1) for name, n in row_counts.items()}
    while True:
        threshold = coalesce(
            *(when(stratum == name, value) for name, value in thresholds.items()),
            lit(1.0)
        )
        sampled = stage(rows.where(_uniform_row_hash(rows) < threshold).distinct())
        sample_counts = dict.fromkeys(thresholds, 0) | dict(
            sampled.groupBy(stratum).count().collect()
        )
        undersampled = [
            name
            for name in thresholds
            if thresholds[name] < 1 and sample_counts[name] < size
        ]
        if not undersampled:
            return sampled
        thresholds |= {
            name: thresholds[name] * 2 * size / (sample_counts[name] + 1)
            for name in undersampled
        }


def hash_sample(rows: DataFrame, size: int) -> DataFrame:
    """Return the `size` distinct rows with the lowest hashes, or all if fewer. Duplicates do not bias the sample."""
    sampled = _bottom_k_sample(rows, size, lit(""), {"": rows.count()})
    return sampled.orderBy(_uniform_row_hash(rows), *rows.columns).limit(size)


def stratified_hash_sample(
    rows: DataFrame, size: int, stratum: str, row_counts: Mapping[str, int]
) -> DataFrame:
    """Take a `hash_sample` per value of `stratum`. `row_counts` must give an approximate count for every value."""
    row_number = F.row_number().over(
        Window.partitionBy(stratum).orderBy(_uniform_row_hash(rows), *rows.columns)
    )
    sampled = _bottom_k_sample(rows, size, col(stratum), row_counts)
    return (
        packed(sampled, row_number.alias("turn"))
        .where(col("turn") <= size)
        .select("row.*")
    )
