"""Recursive file listing that includes the files Spark's readers skip."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    lit,
    regexp_replace,
    replace,
    substr,
    url_decode,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.operators.frames import union_all
from halfstar.session import (
    create_local_dataframe,
    estimate_num_partitions,
    register_pickle_by_value,
)
from halfstar.sources.filesystem import Folder
from halfstar.sources.remote import open_filesystem
from halfstar.sources.scratch import stage

register_pickle_by_value(__name__)

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "length": pa.int64(),
        "modified": pa.int64(),
    }
)


@dataclass(frozen=True)
class Listing:
    """The `path`, `length` and `modified` time of each file under `uri`, and their total size in bytes."""

    uri: str
    files: DataFrame
    n_bytes: int

    def where(self, condition: Column) -> "Listing":
        """Filter the files by a condition and recompute their total size."""
        files = self.files.where(condition)
        return Listing(
            self.uri, files, files.agg(zeroifnull(F.sum("length"))).first()[0]
        )


def _list_children(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    filesystem = open_filesystem(uri)
    for batch in batches:
        for folder in batch["path"].to_pylist():
            entries = filesystem.get_file_info(FileSelector(folder))
            rows = [
                (
                    entry.path,
                    entry.type == FileType.Directory,
                    entry.size,
                    entry.mtime_ns,
                )
                for entry in entries
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_ENTRY_SCHEMA))
            )


def list_files(spark: SparkSession, folder: str) -> Listing:
    """List a directory tree breadth-first on the executors, without collecting paths to the driver."""
    uri = Folder(spark, folder).uri()
    folders = create_local_dataframe(spark, [("",)], "path string")
    levels = []
    total_bytes = 0
    while True:
        levels.append(
            stage(
                folders.mapInArrow(
                    partial(_list_children, uri=uri), from_arrow_schema(_ENTRY_SCHEMA)
                )
            )
        )
        n_folders, n_bytes = (
            levels[-1].agg(count_if("is_folder"), zeroifnull(F.sum("length"))).first()
        )
        total_bytes += n_bytes
        if not n_folders:
            return Listing(
                uri,
                union_all(levels).where("NOT is_folder").drop("is_folder"),
                total_bytes,
            )
        folders = (
            levels[-1]
            .where("is_folder")
            .repartition(estimate_num_partitions(spark, n_folders, 1), "path")
        )


def is_hidden(path: Column) -> Column:
    """Return whether any component of a relative path starts with `_` or `.`, which Spark treats as metadata."""
    return path.rlike(r"(^|/)[_.]")


def relative_input_path(spark: SparkSession, folder: str) -> Column:
    """Return the path of each row's source file, relative to `folder`."""
    prefix = unquote(urlparse(Folder(spark, folder).uri()).path).rstrip("/") + "/"
    encoded_path = regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?", "")
    # The path is percent-encoded, but `+` is literal. Escape it so it is not decoded as a space.
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return when(path.startswith(prefix), substr(path, lit(len(prefix) + 1))).otherwise(
        path
    )
