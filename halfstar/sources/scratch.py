"""Materialize intermediate results in the shared checkpoint folder, where they survive executor loss.

Both `stage` and `checkpoint` compute a DataFrame once and truncate its lineage. A staged table
is compact and supports column pruning and filter pushdown, which suits ratings. A checkpoint
has less overhead, which suits the narrow per-key tables that are always read in full.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from halfstar.sources.filesystem import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_STAGE_OPTIONS = {
    # Small row groups let a file written by a single task be read in parallel.
    "parquet.block.size": 8 * 2**20,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}
# Parquet v2 stores integers with delta encoding and bit packing.
_PACKED_OPTIONS = _STAGE_OPTIONS | {
    "parquet.writer.version": "v2",
    "compression": "zstd",
}

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch scope", default=None)
# Per-session stack of previous cleanup setting values, one per active `releasing_shuffles` context.
_pending_cleanup: dict[SparkSession, list[str]] = {}
_cleanup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="halfstar-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    key = spark.sparkContext.applicationId, shared_folder
    if key not in _application_folders:
        _application_folders[key] = Folder(spark, shared_folder).child_until_exit(
            "halfstar"
        )
    return _application_folders[key]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data written in this context on exit. Required in long-running applications."""
    with Folder(spark, _get_application_folder(spark)).temporary_child(
        "scope"
    ) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is deleted when the current scope exits, or on application exit if there is none."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{label}-{uuid.uuid4().hex}"


def _write_and_scan(
    df: DataFrame, path: str, options: Mapping[str, object] = _STAGE_OPTIONS
) -> DataFrame:
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in scratch space and return a scan of the result."""
    return _write_and_scan(df, scratch_path(df.sparkSession, "stage"))


def stage_compact(df: DataFrame) -> DataFrame:
    """Stage a DataFrame with delta encoding and zstd compression, for large tables of IDs and timestamps."""
    return _write_and_scan(df, scratch_path(df.sparkSession, "stage"), _PACKED_OPTIONS)


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `compute` and delete its intermediate scratch data."""
    path = scratch_path(spark, "stage")
    with scratch_scope(spark):
        return _write_and_scan(compute(), path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as each action in this context completes.

    Otherwise they remain until the driver runs garbage collection. Contexts may overlap across threads.
    """
    with _cleanup_lock:
        _pending_cleanup.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, _pending_cleanup[spark].pop())
            if not _pending_cleanup[spark]:
                del _pending_cleanup[spark]


@contextmanager
def successive_stages(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `stage` function for iterative algorithms that keeps disk usage bounded across iterations.

    Each call deletes its own shuffle files and the previous state. The final state is deleted on exit.
    """
    folder = Folder(spark, _get_application_folder(spark))

    def replace_state(df: DataFrame) -> DataFrame:
        with cleanup_stack.pop_all(), releasing_shuffles(spark):
            return _write_and_scan(
                df,
                f"{cleanup_stack.enter_context(folder.temporary_child('state'))}/rows",
            )

    with ExitStack() as cleanup_stack:
        yield replace_state


def checkpoint(df: DataFrame) -> DataFrame:
    """Create a reliable checkpoint of a DataFrame in the shared folder."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()
