"""Saving and loading models."""

from collections.abc import Collection, Mapping
from enum import StrEnum
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from halfstar.models.bias import BiasModel
from halfstar.session import run_concurrently
from halfstar.sources.outputs import Version, VersionLog

_SCALAR_FIELDS = ("n_rows", "n_items", "n_users", "mu", "lam", "c")
_CANDIDATES = "candidates"


class Kind(StrEnum):
    """How a saved model was fitted."""

    ONE_PASS = "one_pass"
    JOINT = "joint"
    FACTORS = "factors"


def _list_table_parts(version: Version, table_name: str) -> list[str]:
    """Return the subdirectories that hold a table, or an empty list if the version has no such table."""
    if table_name not in version.notes["schemas"]:
        return []
    return [*version.notes.get("earlier_parts", {}).get(table_name, []), *version.parts]


class ModelStore(VersionLog):
    """Versioned model storage. A version is committed only after all its tables are written."""

    def save(
        self,
        model: BiasModel,
        extra_tables: Mapping[str, DataFrame] | None = None,
        kind: Kind = Kind.ONE_PASS,
        base_version: Version | None = None,
        overwrite_tables: Collection[str] = (),
        **metadata: Any,
    ) -> None:
        """Save a model as the next version, along with any extra tables and metadata.

        Extra tables are appended to their existing rows in `base_version`, which are not rewritten.
        Tables listed in `overwrite_tables` contain only the new rows.
        """
        extra_tables = extra_tables or {}
        append_tables = [
            name
            for name in extra_tables
            if base_version and name not in overwrite_tables
        ]
        tables = {"items": model.items, "users": model.users, **extra_tables}
        part = self.new_part()
        writes = (
            partial(df.write.parquet, f"{self.path}/{part}/{name}")
            for name, df in tables.items()
        )
        run_concurrently(self.spark, *writes)
        self.commit(
            [part],
            kind=kind,
            parameters={name: getattr(model, name) for name in _SCALAR_FIELDS},
            limits=model.limits,
            schemas={name: df.schema.jsonValue() for name, df in tables.items()},
            earlier_parts={
                name: _list_table_parts(base_version, name) for name in append_tables
            },
            **metadata,
        )

    def candidates(self) -> "ModelStore":
        """Return the store of candidate models, which are not served until promoted with `promote`."""
        return ModelStore(self.spark, f"{self.path}/{_CANDIDATES}")

    def promote(self, candidate: Version) -> None:
        """Commit a version from `candidates` as this store's next version, without copying its data."""
        self.commit(
            [f"{_CANDIDATES}/{part}" for part in candidate.parts], **candidate.notes
        )

    def table(self, version: Version, table_name: str) -> DataFrame:
        """Read a table from the given version."""
        schema = StructType.fromJson(version.notes["schemas"][table_name])
        paths = (
            f"{self.path}/{part}/{table_name}"
            for part in _list_table_parts(version, table_name)
        )
        return self.spark.read.schema(schema).parquet(*paths)

    def load(self, version_number: int | None = None) -> BiasModel:
        """Load the given version of the model, defaulting to the latest."""
        version = self.get(version_number)
        items = self.table(version, "items")
        users = self.table(version, "users")
        return BiasModel(
            items,
            users,
            limits=tuple(version.notes["limits"]),
            **version.notes["parameters"],
        )
