from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from halfstar.session import run_concurrently, create_local_dataframe
from halfstar.sources.filesystem import Folder
from halfstar.sources.scratch import (
    CHECKPOINT_SETTING,
    scratch_scope,
    get_shared_folder,
    stage,
    stage_result,
)
from halfstar.streaming.tables import StreamTable
from tests.helpers import assert_same_rows, make_failing_df


def get_input_files(df):
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def test_append_and_replace_create_readable_versions(spark, out):
    table = out.table("numbers")
    table.append(spark.range(1))
    table.append(spark.range(1, 3))
    table.replace(spark.range(7, 8))
    assert table.count() == 3
    assert_same_rows(table.read(), [(7,)])
    assert_same_rows(table.read(2), [(0,), (1,), (2,)])


def test_upserts_compact_deltas_and_rewrite_base_only_after_many_changes(spark, out):
    table = out.table("numbers")
    expected = dict.fromkeys(range(200), 0)
    table.replace(
        create_local_dataframe(spark, expected.items(), "key bigint, value bigint")
    )
    part_counts = []
    for value, keys in enumerate(
        [range(8), range(6, 9), [7], [7, 500], range(100, 300)], start=1
    ):
        table.upsert(
            create_local_dataframe(
                spark, [(key, value) for key in keys], "key bigint, value bigint"
            ),
            ["key"],
        )
        expected |= dict.fromkeys(keys, value)
        assert_same_rows(table.read(), list(expected.items()))
        part_counts.append(len(table.get().parts))
    assert part_counts == [2, 3, 4, 3, 1]


def test_staged_result_is_readable_after_scratch_cleanup(spark):
    temp_files = []

    def compute():
        staged_df = stage(spark.range(3))
        temp_files.extend(get_input_files(staged_df))
        return staged_df.where("id > 0")

    assert_same_rows(stage_result(spark, compute), [(1,), (2,)])
    assert temp_files and not any(file.exists() for file in temp_files)


def test_failed_write_is_not_visible_to_readers(spark, out):
    table = out.table("numbers")
    with pytest.raises(Exception, match="stopped"):
        table.replace(make_failing_df(spark.range(5)))
    with pytest.raises(FileNotFoundError, match="no finished version"):
        table.read()


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("note", "first é")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "second")
    assert folder.read_text("note") == "first é"


def test_scratch_scope_deletes_only_files_staged_within_it(spark):
    outer_files = get_input_files(stage(spark.range(3)))
    with scratch_scope(spark):
        (scoped_files,) = run_concurrently(
            spark, lambda: get_input_files(stage(spark.range(3)))
        )
    assert all(
        file.is_relative_to(urlparse(get_shared_folder(spark)).path)
        for file in outer_files + scoped_files
    )
    assert all(file.exists() for file in outer_files)
    assert not any(file.exists() for file in scoped_files)


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(sparkContext=context, conf={CHECKPOINT_SETTING: "/shared"})
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_stream_upserts_handle_replayed_batches_and_compaction(spark, out):
    table = StreamTable(out, "latest", ["key"])
    for batch_id in [0, 1, 1, 2, 3, 4, 5, 6, 7, 7, 8]:
        table.write(
            spark.sql(f"SELECT {batch_id % 3} AS key, {batch_id} AS value"), batch_id
        )
    assert_same_rows(table.read(), [(0, 6), (1, 7), (2, 8)])
    assert (out.table("latest").count(), len(out.table("latest").get().parts)) == (9, 2)
    with pytest.raises(RuntimeError, match="ahead of the stream's checkpoint"):
        table.write(spark.sql("SELECT 0 AS key, 0 AS value"), batch_id=0)
