"""Tests for the side outputs of the batch jobs and their behavior on rerun or failure.

All input, including the malformed lines, is synthetic.
"""

from dataclasses import replace

import numpy as np
import pytest
from halfstar.models.store import ModelStore
from halfstar.operators.splits import Datasets
from halfstar.plans import ingest, maintain, prepare, promote, study
from halfstar.session import create_local_dataframe
from halfstar.settings import StudySettings
from halfstar.sources.tables import SCHEMAS, read_table
from halfstar.sources.text_files import read_text_files
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    make_ratings_df,
    read_stored_rows,
    to_tuples,
    write_files,
)
from tests.odd_tables import NAN, NEW_YEAR, RATING_LINES


@pytest.fixture
def odd(spark, odd_data):
    return lambda name: read_table(spark, odd_data, name)


@pytest.fixture
def store(spark, out):
    return ModelStore(spark, out.path("model"))


@pytest.fixture
def sets(spark):
    train = [
        (1, 10, 5.0),
        (1, 20, 4.0),
        (2, 10, 4.0),
        (2, 20, 2.0),
        (2, 30, 5.0),
        (3, 20, 1.0),
    ]
    test = [(1, 30, 5.0), (3, 10, 3.0)]
    dropped = [(4, 10, 4.0)]
    validation = [(4, 20, 2.0)]
    return Datasets(
        *(
            make_ratings_df(spark, rows)
            for rows in (train + test + dropped, validation, train, test, dropped)
        )
    )


def count_invalid_ratings(data_dir, name):
    rows = [
        row[1:] if name == "rating_feed" else row
        for row in read_stored_rows(data_dir, name)
    ]
    return len(rows) - len(brute_force.filter_valid_ratings(rows))


def test_load_rating_files_casts_types_and_quarantines_malformed_lines(tmp_path, out):
    input_dir = write_files(
        tmp_path / "in",
        {"a.dat": "1::2::3.5::4\r\n\r\n::::::", "b.dat": '"1"::2::9::NA\n1::2\n'},
    )
    assert_same_rows(
        ingest.load_rating_files(input_dir, out),
        [(1, 2, 3.5, 4), (None,) * 4, (None, 2, 9.0, None)],
    )
    assert_same_rows(
        out.read("malformed_lines"),
        [("a.dat", "", "blank"), ("b.dat", "1::2", "bad_shape")],
    )


def test_catalogue_files_are_read_as_utf8(tmp_path, out):
    input_dir = write_files(tmp_path / "in", {"a.dat": '1::"Ça" ケズ, The::Drama \n\n'})
    assert_same_rows(
        ingest.load_catalogue_files(input_dir, out),
        [(1, '"Ça" ケズ, The', "Drama "), (None, "", "")],
    )


def test_every_line_is_accepted_or_quarantined_unchanged(odd, out):
    ingest.validate_rating_lines(odd("rating_lines"), out)
    accepted = {
        row.line_id: (row.user_id, row.item_id, row.rating, row.ts)
        for row in out.read("accepted").collect()
    }
    assert accepted[2] == (7, 8, 3.5, 9)
    expected_rejected = [
        row for row in to_tuples(odd("rating_lines")) if row[0] not in accepted
    ]
    assert_same_rows(
        out.read("rejected").where("reason IS NOT NULL").drop("reason"),
        expected_rejected,
    )


def test_converted_lines_are_written_as_text(spark, odd, out):
    ingest.convert_to_tabs(odd("rating_lines"), out)
    written_df = read_text_files(
        spark, out.text("tab_separated").folder()
    ).lines.select("line")
    assert_same_rows(written_df, [(line.replace("::", "\t"),) for line in RATING_LINES])


def test_upsert_catalogue_is_idempotent(odd, out):
    maintain.init_catalogue_table(odd("movies"), out)
    first_run_df = maintain.upsert_catalogue(odd("movie_lines"), out)
    rerun_df = maintain.upsert_catalogue(odd("movie_lines"), out)
    assert {row.action for row in rerun_df.collect()} == {"unchanged"}
    assert out.table("movies").count() == 2
    assert_same_rows(out.read("movies"), first_run_df.drop("action"))
    assert_same_rows(out.read("rejected_lines").select("line"), [("x::a:::b",), ("",)])


def test_merge_feed_recovers_from_crash_and_is_idempotent(
    odd, odd_data, out, crash_once
):
    initial_rows = to_tuples(maintain.init_ratings_table(odd("ratings"), out))
    with crash_once(before_writing="ratings"):
        maintain.merge_feed(odd("rating_feed"), out)
    assert_same_rows(out.read("ratings"), initial_rows)

    merged_df = maintain.merge_feed(odd("rating_feed"), out)
    assert {
        row.action for row in maintain.merge_feed(odd("rating_feed"), out).collect()
    } == {"kept"}
    assert out.table("ratings").count() == 2
    assert_same_rows(out.read("ratings"), merged_df.drop("action"))
    assert out.read("unusable_ratings").count() == count_invalid_ratings(
        odd_data, "ratings"
    )
    assert out.read("unusable_events").count() == count_invalid_ratings(
        odd_data, "rating_feed"
    )


def test_merge_feed_writes_only_changed_rows_and_retains_earlier_rejects(spark, out):
    def make_events_df(*rows):
        return create_local_dataframe(
            spark, [(*row, NEW_YEAR) for row in rows], SCHEMAS["rating_feed"]
        )

    maintain.init_ratings_table(
        make_ratings_df(spark, [(user, 1, 3.0, 10) for user in range(1000)]), out
    )
    batches = [
        make_events_df((1, 7, 1, 5.0, 20), (2, None, 1, NAN, 20)),
        make_events_df((3, 7, 1, 1.0, 30), (4, 1, 1, 9.0, 30)),
    ]
    table = out.table("ratings")
    for batch_df in [*batches, *batches]:
        maintain.merge_feed(batch_df, out)
        assert spark.read.parquet(f"{table.path}/{table.get().parts[-1]}").count() == 1
    assert table.get().parts[0] == table.get(1).parts[0]
    expected = [
        (user, 1, 1.0, 30, 3) if user == 7 else (user, 1, 3.0, 10, None)
        for user in range(1000)
    ]
    assert_same_rows(out.read("ratings"), expected)
    assert_same_rows(
        out.read("unusable_events").select("event_id", "reason"),
        [(2, "bad_id"), (4, "off_scale")],
    )


def test_verify_datasets_detects_duplicates_modified_rows_and_unseen_ids(spark, sets):
    source_df = sets.dev.union(sets.validation)
    prepare.verify_datasets(source_df, sets)
    invalid_cases = {
        "rows of dev": replace(sets, test=sets.test.union(sets.test)),
        "rows of source": replace(
            sets, validation=make_ratings_df(spark, [(4, 20, 2.5)])
        ),
        "user_id": replace(sets, test=sets.dropped, dropped=sets.test),
    }
    for message, invalid_datasets in invalid_cases.items():
        with pytest.raises(prepare.SplitValidationError, match=message):
            prepare.verify_datasets(source_df, invalid_datasets)


def test_profile_is_also_written_as_labelled_text(spark, sets, odd, out):
    study.write_profile(sets.dev, odd("movies"), out)
    lines = [
        row.line
        for row in read_text_files(
            spark, out.text("profile_text").folder()
        ).lines.collect()
    ]
    assert lines[:6] == [
        f"column: {name}"
        for name in ("user_id", "item_id", "rating", "ts", "title", "genres")
    ]
    assert lines[6:8] == ["size rows: 9", "size columns: 6"]
    assert "top_ratings 4.0: 3" in lines


def test_validation_saves_curves_model_and_score(sets, out, store):
    (row,) = study.tune_and_validate(
        sets, out, StudySettings(lam_grid=(1.0, 9.0), c_grid=(-0.5, 0.0, 0.5))
    ).collect()
    model = store.load()
    score = out.read("validation_score").first()
    assert (out.read("lam_curve").count(), out.read("c_curve").count()) == (2, 3)
    assert (model.lam, model.c, model.n_users) == (row.lam, row.c, 4)
    assert score.rmse == pytest.approx(abs(row.rating - row.prediction))
