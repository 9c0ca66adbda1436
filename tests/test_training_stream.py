"""End-to-end tests for streaming model training. All input lines, including malformed ones, are synthetic."""

import gzip
import random

import pytest

from halfstar.models.store import ModelStore
from halfstar.queries.live import TEN_POINT_SCALE
from halfstar.queries.live_sql import STREAM_FILES_TO_MODEL
from halfstar.sources.tables import read_file_stream
from halfstar.streaming.tables import StreamTable
from halfstar.streaming.training import train_on_file_stream, train_on_line_stream
from tests.helpers import (
    LARGE_TABLE_CONF,
    assert_matches_sql,
    assert_same_rows,
    write_files,
)
from tests.odd_tables import RATING_LINES, write_rows, write_tables


def test_model_matches_batch_sql_after_out_of_order_input_and_crashes(
    spark, tmp_path, out, crash_once, configure
):
    rng = random.Random(0)
    field_values = range(25), range(12), [half / 2 for half in range(24)], ["NA", 1, 2]
    raw_lines = [
        *RATING_LINES,
        *(
            "::".join(str(rng.choice(values)) for values in field_values)
            for _ in range(700)
        ),
    ]
    rows = rng.sample(
        [(line_id, "a.dat", text) for line_id, text in enumerate(raw_lines)],
        len(raw_lines),
    )
    (input_dir := tmp_path / "inbox").mkdir()
    line_stream = read_file_stream(spark, str(input_dir), schema_of="rating_lines")

    for batch_index, failing_output in enumerate(["ratings", "model"]):
        write_rows(
            input_dir / f"{batch_index}.parquet", "rating_lines", rows[batch_index::3]
        )
        with crash_once(before_writing=failing_output):
            train_on_line_stream(line_stream, out, TEN_POINT_SCALE, lam_grid=[4])
    write_rows(input_dir / "2.parquet", "rating_lines", rows[2::3])
    configure(LARGE_TABLE_CONF)
    effects_df = train_on_line_stream(line_stream, out, TEN_POINT_SCALE)

    assert_matches_sql(
        effects_df.toArrow(),
        STREAM_FILES_TO_MODEL,
        write_tables(tmp_path, {"rating_lines": rows}),
    )
    model = ModelStore(spark, out.path("model")).load()
    rejected_df = StreamTable.open(out, "rejected").read()
    assert (model.limits, model.lam) == (
        TEN_POINT_SCALE,
        out.read("lam_curve").where("is_best").first().lam,
    )
    assert rejected_df.count() == rejected_df.select("line_id").distinct().count() > 100


def test_file_stream_upserts_ratings_in_path_and_line_order(spark, tmp_path, out):
    def write_and_train(files, scale=TEN_POINT_SCALE):
        return train_on_file_stream(
            write_files(tmp_path / "landing", files), out, scale, lam_grid=[2, 1]
        )

    write_and_train(
        {
            "b.dat": "1::10::3::5\n1::10::10::5\n2::10::7::NA\n3::20::0.5::1\n",
            "_SUCCESS": "done",
        }
    )
    write_and_train({"_late.dat": "1::10::2::5\n2::10::1::0\nnonsense", "c.dat": ""})
    effects_df = write_and_train({"a.dat": "1::10::9::4"})

    assert_same_rows(
        StreamTable.open(out, "ratings").read().select("user_id", "rating"),
        [(1, 10.0), (2, 1.0)],
    )
    rejected_df = StreamTable.open(out, "rejected").read().select("file_name", "reason")
    assert_same_rows(rejected_df, [("b.dat", "off_scale"), ("_late.dat", "bad_shape")])
    expected_statuses = [
        ("a.dat", "read"),
        ("b.dat", "read"),
        ("_late.dat", "read"),
        ("c.dat", "empty"),
    ]
    assert_same_rows(
        StreamTable.open(out, "files").read().drop("n_bytes"), expected_statuses
    )
    expected_effects = [
        ("item", 10, 2, 0.0),
        ("user", 1, 1, 2.25),
        ("user", 2, 1, -2.25),
    ]
    assert_same_rows(effects_df, [(*row, 5.5, 1.0, None) for row in expected_effects])
    assert ModelStore(spark, out.path("model")).count() == 2
    with pytest.raises(ValueError, match="new output folder"):
        write_and_train({}, scale=(0, 5))


def test_corrupt_file_is_recorded_and_does_not_block_the_stream(tmp_path, out):
    files = {
        "a.gz": gzip.compress(b"1::10::3::5\n1::10::4::5\n"),
        "b.gz": gzip.compress(b"1::10::1::9\n")[:-4],
    }
    train_on_file_stream(write_files(tmp_path / "landing", files), out, lam_grid=[1])
    assert_same_rows(
        StreamTable.open(out, "ratings").read().select("user_id", "rating"), [(1, 4.0)]
    )
    assert_same_rows(
        StreamTable.open(out, "files").read().drop("n_bytes"),
        [("a.gz", "read"), ("b.gz", "damaged")],
    )
