"""Versioned job outputs that are safe to rerun and to interrupt.

Nothing is overwritten. Data is written to a new subfolder (a "part"), then committed with a
numbered JSON manifest that lists the parts of that version:

    ratings/data-1f0c.../part-*.parquet
    ratings/_versions/000001.json

Readers use the latest manifest, so they never see a partial write, and earlier versions stay
readable. Each output supports only one writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from halfstar.operators.frames import union_all
from halfstar.operators.joins import Keyed, join_lookups, anti_join_by_row
from halfstar.session import run_concurrently
from halfstar.sources.filesystem import Folder
from halfstar.sources.scratch import stage

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Version:
    """A committed version, with its data subfolders (`parts`) and commit metadata (`notes`)."""

    number: int
    parts: Sequence[str]
    notes: Mapping[str, Any]


class VersionLog:
    """The commit log of the output at `path`. Versions are numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._log = Folder(spark, f"{path}/_versions")

    @staticmethod
    def _file(version_number: int) -> str:
        return f"{version_number:06d}.json"

    @staticmethod
    def new_part() -> str:
        """Generate a unique subfolder name to write to before `commit`."""
        return f"data-{uuid.uuid4().hex}"

    def count(self) -> int:
        """Return the number of versions, using binary search because a stream commits one per micro-batch."""
        low, high = 0, 1
        while self._log.has(self._file(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._log.has(self._file(mid)) else (low, mid)
        return low

    def get(self, version_number: int | None = None) -> Version:
        """Return the given version, by default the latest."""
        version_number = self.count() if version_number is None else version_number
        if not self._log.has(self._file(version_number)):
            raise FileNotFoundError(
                f"{self.path} has no finished version {version_number or ''}".rstrip()
            )
        return Version(
            version_number,
            **json.loads(self._log.read_text(self._file(version_number))),
        )

    def latest_notes(self) -> Mapping[str, Any]:
        """Return the latest version's commit metadata, or an empty mapping if there are no versions."""
        version_number = self.count()
        return self.get(version_number).notes if version_number else {}

    def commit(self, parts: Sequence[str] = (), **notes: Any) -> None:
        """Commit the given parts as the next version. They must already be fully written."""
        self._log.publish_text(
            self._file(self.count() + 1), json.dumps({"parts": parts, "notes": notes})
        )


def _get_latest_per_key(parts: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, with later parts taking precedence."""
    if len(parts) == 1:
        return parts[0]
    combined_df = union_all(
        part.withColumn("_part", lit(index)) for index, part in enumerate(parts)
    )
    return (
        combined_df.groupBy(*keys)
        .agg(max_by(struct(*parts[0].columns), "_part").alias("_row"))
        .select("_row.*")
    )


class VersionedTable(VersionLog):
    """A versioned Parquet table. Writers can pass `partition_by` in `notes` to set the partition columns."""

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read the given version, by default the latest."""
        version = self.get(version_number)
        schema = StructType.fromJson(version.notes["schema"])
        keys = version.notes.get("upsert_keys")
        if not keys or len(version.parts) == 1:
            return self._scan(version.parts, schema, version.notes)
        # The base part is by far the largest. The anti join avoids shuffling it as long as the deltas are small.
        base_df, *delta_dfs = (
            self._scan([part], schema, version.notes) for part in version.parts
        )
        changes = _get_latest_per_key(delta_dfs, keys)
        return join_lookups(
            base_df, Keyed(changes.select(*keys), *keys), how="left_anti"
        ).unionByName(changes)

    def replace(self, df: DataFrame, **notes: Any) -> None:
        """Write a new version containing only the given rows."""
        self._write(df, [], notes)

    def append(
        self,
        df: DataFrame,
        n_parts_to_compact: int = 0,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        **notes: Any,
    ) -> None:
        """Write a new version that appends the given rows to the previous version.

        To limit small files, the newest `n_parts_to_compact` parts are unioned with the new rows,
        passed through `compact_fn` and rewritten as one part.
        """
        parts = self.get().parts if self.count() else []
        if n_parts_to_compact:
            parts, parts_to_compact = (
                parts[:-n_parts_to_compact],
                parts[-n_parts_to_compact:],
            )
            df = compact_fn(
                df.unionByName(self._scan(parts_to_compact, df.schema, notes))
            )
        self._write(df, parts, notes)

    def append_new(self, df: DataFrame) -> None:
        """Append only the rows that are not already in the table, so reruns are idempotent."""
        if self.count():
            df = stage(anti_join_by_row(df, self.read()))
            if df.isEmpty():
                return
        self.append(df)

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `changes`, which must have one row per key, as a new version.

        Only the changes are written, compacted with the newest parts of similar or smaller size. This keeps
        the part count low, and the base part is rewritten only once the changes reach about half its size.
        """
        version = self.get()
        parts = list(version.parts)
        schema = StructType.fromJson(version.notes["schema"])
        dfs_to_merge = [changes.select(*schema.names)]
        n_rows = changes.count()
        if not n_rows:
            return
        row_counts = version.notes.get("part_rows") or [
            self._scan([part], schema, {}).count() for part in parts
        ]
        while parts and row_counts[-1].bit_length() <= n_rows.bit_length():
            n_rows += row_counts.pop()
            dfs_to_merge.insert(0, self._scan([parts.pop()], schema, {}))
        self._write(
            _get_latest_per_key(dfs_to_merge, keys),
            parts,
            {"upsert_keys": keys, "part_rows": [*row_counts, n_rows]},
        )

    def _scan(
        self, parts: Sequence[str], schema: StructType, notes: Mapping[str, Any]
    ) -> DataFrame:
        paths = [f"{self.path}/{part}" for part in parts]
        if notes.get("partition_by"):
            # Spark's partition discovery supports only one root path per read.
            return union_all(
                self.spark.read.schema(schema).parquet(path) for path in paths
            ).select(*schema.names)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(
        self, df: DataFrame, retained_parts: Sequence[str], notes: Mapping[str, Any]
    ) -> None:
        part = self.new_part()
        df.write.parquet(
            f"{self.path}/{part}", partitionBy=notes.get("partition_by") or None
        )
        self.commit([*retained_parts, part], schema=df.schema.jsonValue(), **notes)


class TextExport(VersionLog):
    """A versioned folder of UTF-8 text files for consumers outside Spark."""

    def folder(self) -> str:
        """Return the path of the latest version's data folder."""
        return f"{self.path}/{self.get().parts[0]}"

    def replace(self, lines: DataFrame) -> None:
        """Write a DataFrame with a single string column as a new version, one line per row."""
        part = self.new_part()
        lines.write.text(f"{self.path}/{part}")
        self.commit([part], format="text")
        _log.info("wrote text files to %s/%s", self.path, part)


@dataclass(frozen=True)
class Output:
    """The root folder for a job's named outputs."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(self, name: str) -> VersionedTable:
        """Return a handle to the named table, which may not exist yet."""
        return VersionedTable(self.spark, self.path(name))

    def text(self, name: str) -> TextExport:
        """Return a handle to the named text export, which may not exist yet."""
        return TextExport(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read the latest version of the named table."""
        return self.table(name).read()

    def write(self, **dfs: DataFrame) -> None:
        """Replace the named tables concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self.table(name).replace, df) for name, df in dfs.items()),
        )
