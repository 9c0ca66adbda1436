"""Recursively read the lines of all text files in a folder, regardless of file name.

Spark's reader skips every name that starts with `_` or `.`, although only a few such files are really
metadata, and one corrupt download fails the whole job. Tasks therefore list the folder and read hidden
and compressed files directly, in byte ranges and by the same rules as Spark: lines end at LF, CRLF or CR,
and a leading byte order mark is stripped.
"""

import io
import re
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.operators.joins import Keyed, join_lookups
from halfstar.session import register_pickle_by_value
from halfstar.sources.listing import Listing, is_hidden, list_files, relative_input_path
from halfstar.sources.remote import open_filesystem
from halfstar.sources.scratch import stage

register_pickle_by_value(__name__)

RANGE_BYTES = 64 * 2**20
MAX_INDEXED_FILES = 100_000

# Names that Hadoop, Spark, Git, NFS and macOS use for marker files, checksums and in-progress writes.
METADATA_NAME_PATTERNS = (
    r"_SUCCESS",
    r"_(common_|spark_)?metadata",
    r"_temporary",
    r"\.spark-staging-[^/]*",
    r"\.[^/]*\.crc",
    r"[^/]*\._COPYING_",
    r"\.git(keep|ignore)?",
    r"\.nfs[0-9a-f]+",
    r"\.DS_Store",
    r"\._[^/]*",
)

# Compression codec by file extension. The gzip codec also accepts the zlib format.
_CODECS = {
    ".gz": "gzip",
    ".gzip": "gzip",
    ".deflate": "gzip",
    ".bz2": "bz2",
    ".zst": "zstd",
    ".zstd": "zstd",
}
# Extensions of Hadoop-specific block formats, which only Spark's reader can open.
_HADOOP_CODECS = (".lz4", ".snappy")
# pyarrow raises the same exception type for corrupt data and for filesystem failures, so match on the message.
_CORRUPTION_ERROR_PATTERN = re.compile(
    r"\w+ (inflate|decompress) failed|Truncated compressed stream"
)

_LINE_BATCH_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "position": pa.int64(),
        "line": pa.binary(),
        "problem": pa.string(),
    }
)
_LINE_END = re.compile(rb"\r\n?|\n")
_BLOCK_BYTES = 2**20
_PEEK_BYTES = 2**14


@dataclass(frozen=True)
class TextFiles:
    """All `lines` as `(file_name, line)` and all `files` as `(file_name, n_bytes, status)`, by relative path.

    Only files with status `read` contribute lines. The other statuses are `empty`, `bookkeeping` (metadata),
    `damaged` (a truncated or corrupt compressed file) and `unsupported` (a Hadoop block format that was
    not handled by Spark's reader).
    """

    lines: DataFrame
    files: DataFrame


def is_metadata_path() -> Column:
    """Return whether any component of `path` matches one of the `METADATA_NAME_PATTERNS`."""
    return col("path").rlike(f"(^|/)({'|'.join(METADATA_NAME_PATTERNS)})(/|$)")


def _ends_with(path: Column, suffixes: Iterable[str]) -> Column:
    return path.rlike(rf"({'|'.join(map(re.escape, suffixes))})\z")


def _is_compressed(path: Column) -> Column:
    return _ends_with(path, _CODECS)


def _find_next_line_start(file: pa.NativeFile, position: int) -> int:
    """Return the offset of the first line that starts at or after `position`, or the file size if there is none."""
    while 0 < position < file.size():
        # Read one extra byte to detect a CRLF that straddles the end of the search window.
        match = _LINE_END.search(file.read_at(_PEEK_BYTES + 1, position - 1))
        if match and match.start() < _PEEK_BYTES:
            return position - 1 + match.end()
        position += _PEEK_BYTES
    return min(position, file.size())


def _read_line_blocks(
    folder: FileSystem, path: str, start: int, end: int
) -> Iterator[bytes]:
    """Yield the lines that start within a byte range as LF-joined blocks. A compressed file is a single range."""
    with folder.open_input_file(path) as file:
        if codec := _CODECS.get(path[path.rfind(".") :]):
            stream = pa.CompressedInputStream(file, codec)
        else:
            aligned_start = _find_next_line_start(file, start)
            stream = file.get_stream(
                aligned_start, _find_next_line_start(file, end) - aligned_start
            )
        bom = b"" if start else BOM_UTF8
        # Latin-1 round-trips every byte unchanged, which matches Spark's reader.
        with io.TextIOWrapper(stream, encoding="latin-1", newline=None) as reader:
            while (
                block := (reader.read(_BLOCK_BYTES) + reader.readline())
                .encode("latin-1")
                .removeprefix(bom)
            ):
                yield block.removesuffix(b"\n")
                bom = b""


def _read_line_batches(
    folder: FileSystem, path: str, start: int, end: int
) -> Iterator[pa.RecordBatch]:
    position = start
    for block in _read_line_blocks(folder, path, start, end):
        lines = pc.split_pattern(pa.array([block]), b"\n").flatten()
        n = len(lines)
        yield pa.record_batch(
            [
                pa.repeat(path, n),
                position + np.arange(n),
                lines,
                pa.nulls(n, pa.string()),
            ],
            _LINE_BATCH_SCHEMA,
        )
        position += n


def _read_range(
    folder: FileSystem, path: str, start: int, end: int
) -> Iterator[pa.RecordBatch]:
    """Yield a byte range's lines, ending with a `problem` row if the file is corrupt or unsupported. Storage errors propagate."""
    if path.endswith(_HADOOP_CODECS):
        yield pa.RecordBatch.from_pylist(
            [{"file_name": path, "problem": "unsupported"}], _LINE_BATCH_SCHEMA
        )
        return
    try:
        yield from _read_line_batches(folder, path, start, end)
    except OSError as error:
        if not _CORRUPTION_ERROR_PATTERN.match(str(error)):
            raise
        yield pa.RecordBatch.from_pylist(
            [{"file_name": path, "problem": "damaged"}], _LINE_BATCH_SCHEMA
        )


def _read_ranges(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    filesystem = open_filesystem(uri)
    for batch in batches:
        for row in batch.to_pylist():
            yield from _read_range(filesystem, **row)


def read_listed_files(listing: Listing, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read the listed files as `file_name`, `position` and `line`. Positions increase within a file, with gaps.

    A file that cannot be fully read gets an extra row with a null `line` and the reason in `problem`.
    """
    range_size = when(_is_compressed(col("path")), col("length")).otherwise(range_bytes)
    start_offsets = explode(
        sequence(lit(0).cast("bigint"), col("length") - 1, range_size)
    )
    ranges = listing.files.where(col("length") > 0).withColumn("start", start_offsets)
    parallelism = listing.files.sparkSession.sparkContext.defaultParallelism
    return (
        ranges.select("path", "start", (col("start") + range_size).alias("end"))
        .repartition(max(parallelism, listing.n_bytes // RANGE_BYTES), "path", "start")
        .mapInArrow(
            partial(_read_ranges, uri=listing.uri),
            from_arrow_schema(_LINE_BATCH_SCHEMA),
        )
        .withColumn("line", col("line").cast("string"))
    )


def _read_intact_files(listing: Listing) -> tuple[DataFrame, Keyed | None]:
    """Return the lines of fully readable files and the `problem` of each other file (None if nothing is compressed).

    Corruption may only surface in a file's last bytes. Compressed files are therefore decompressed once
    into scratch space, which also lets many tasks process the lines of a large file in parallel.
    """
    has_codec = _is_compressed(col("path")) | _ends_with(col("path"), _HADOOP_CODECS)
    compressed_files = listing.where(has_codec)
    if not compressed_files.n_bytes:
        return read_listed_files(listing).drop("problem"), None
    decompressed = stage(read_listed_files(compressed_files))
    problems = Keyed(decompressed.select("file_name", "problem").dropna(), "file_name")
    intact_lines = (
        decompressed
        if problems.frame.isEmpty()
        else join_lookups(decompressed, problems, how="left_anti")
    )
    return (
        read_listed_files(listing.where(~has_codec))
        .union(intact_lines)
        .drop("problem"),
        problems,
    )


def _get_file_statuses(listing: Listing, problems: Keyed | None = None) -> DataFrame:
    status = (
        when(is_metadata_path(), "bookkeeping")
        .when(col("length") == 0, "empty")
        .otherwise("read")
    )
    files = listing.files.select("path", "length", status).toDF(
        "file_name", "n_bytes", "status"
    )
    if problems is None:
        return files
    return (
        join_lookups(files, problems)
        .withColumn("status", coalesce("problem", "status"))
        .drop("problem")
    )


def read_text_listing(listing: Listing) -> TextFiles:
    """Read the listed files with the custom reader and report each file's status. `lines` includes `position`."""
    lines, problems = _read_intact_files(listing.where(~is_metadata_path()))
    return TextFiles(lines, _get_file_statuses(listing, problems))


def _needs_custom_reader(path: Column) -> Column:
    """Return whether Spark's reader would skip the file, or fail the job if it were corrupt."""
    return is_hidden(path) | _is_compressed(path)


def read_text_files(
    spark: SparkSession, folder: str, max_indexed_files: int = MAX_INDEXED_FILES
) -> TextFiles:
    """Recursively read every non-metadata UTF-8 file in a folder, and report the status of all files.

    Spark's built-in reader is faster but keeps a file index on the driver, so it is only used for
    directory trees of up to `max_indexed_files` files.
    """
    listing = list_files(spark, folder)
    use_custom_reader = (
        _needs_custom_reader(col("path")) & ~is_metadata_path() & (col("length") > 0)
    )
    n_files, n_custom_files = listing.files.agg(
        count("*"), count_if(use_custom_reader)
    ).first()
    if n_files > max_indexed_files:
        text_files = read_text_listing(listing)
        return replace(text_files, lines=text_files.lines.drop("position"))

    native_lines = (
        spark.read.schema("line string")
        .option("recursiveFileLookup", True)
        .text(folder)
    )
    lines = native_lines.select(
        relative_input_path(spark, folder).alias("file_name"), "line"
    )
    if not n_custom_files:
        return TextFiles(lines, _get_file_statuses(listing))
    custom_lines, problems = _read_intact_files(listing.where(use_custom_reader))
    # Filtering on the path alone lets Spark prune these files without opening them.
    lines = lines.where(~_needs_custom_reader(col("file_name"))).union(
        custom_lines.drop("position")
    )
    return TextFiles(lines, _get_file_statuses(listing, problems))
