"""Helpers for building small test inputs and comparing results regardless of row order."""

import contextlib
import io
import math
import zipfile
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import coalesce, raise_error

from halfstar.operators.joins import HOT_KEY_ROWS_SETTING
from halfstar.session import create_local_dataframe
from halfstar.sources.tables import RATING_SCHEMA, SCHEMAS, table_path

# Force small tables through the large-table code paths: no broadcast joins, and salted hot keys.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_SETTING: "20",
}


def make_ratings_df(spark, rows):
    """Create a ratings DataFrame from `(user_id, item_id, rating)` or `(user_id, item_id, rating, ts)` tuples."""
    return create_local_dataframe(
        spark, [(*row, None)[:4] for row in rows], RATING_SCHEMA
    )


def make_zip(members, compression=zipfile.ZIP_DEFLATED) -> bytes:
    """Build a deterministic zip archive from `{path: text or bytes}`."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, data in members.items():
            archive.writestr(zipfile.ZipInfo(path), data, compression)
    return buffer.getvalue()


def write_files(folder: Path, files) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def to_tuples(table) -> list[tuple]:
    """Return the rows of a DataFrame or Arrow table as tuples."""
    table = table.toArrow() if hasattr(table, "toArrow") else table
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def read_stored_rows(data_dir: str, name: str) -> list[tuple]:
    return to_tuples(pq.read_table(table_path(data_dir, name)))


def _sort_key(row):
    def value_key(value):
        if value is None or value != value:
            return (0 if value is None else 2, 0)
        # The arbitrary offset keeps simple fractions off rounding boundaries, where float error could reorder them.
        return (
            1,
            (
                math.floor(value * 1e6 + 0.318)
                if isinstance(value, float) and math.isfinite(value)
                else value
            ),
        )

    return tuple(map(value_key, row))


def _values_match(left, right, tolerance) -> bool:
    if left == right or (left != left and right != right):
        return True
    both_numeric = all(isinstance(value, int | float) for value in (left, right))
    has_float = isinstance(left, float) or isinstance(right, float)
    return (
        both_numeric
        and has_float
        and math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    )


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two lists or DataFrames hold the same rows in any order, comparing doubles within the tolerance."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else to_tuples(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(*values, tolerance)
            for values in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def run_sql(sql: str, data_dir: str):
    """Run a DuckDB query over the tables in a data folder and return the result as an Arrow table."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            if name in sql:
                conn.from_arrow(pq.read_table(table_path(data_dir, name))).create(name)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(actual, sql: str, data_dir: str):
    """Assert that an Arrow table has the same column names, types and rows as the query result."""
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def physical_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def make_failing_df(df):
    """Return a DataFrame with the same columns that fails when evaluated, to simulate an interrupted job."""
    first_col = df.columns[0]
    return df.withColumn(
        first_col,
        coalesce(raise_error("stopped").cast(df.schema[first_col].dataType), first_col),
    )
