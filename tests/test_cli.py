from fractions import Fraction
from unittest.mock import Mock

import pytest

from halfstar.cli import COMMANDS, build_parser, main
from halfstar.models.store import ModelStore
from halfstar.operators.joins import BROADCAST_BYTES_SETTING, get_broadcast_threshold
from halfstar.plans import study
from halfstar.session import create_local_dataframe
from halfstar.settings import Draw, StudySettings
from halfstar.sources.outputs import Output
from halfstar.streaming.tables import StreamTable
from tests.helpers import assert_same_rows, write_files
from tests.odd_tables import NEW_YEAR, write_rows


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([name, "--help"])
    assert COMMANDS[name].__doc__.split()[0] in capsys.readouterr().out


def test_end_to_end_from_text_files_to_predictions(spark, tmp_path, out, capsys):
    input_dir = write_files(
        tmp_path / "texts", {"a.dat": "1::10::5::1\n2::20::1::1\nnot a rating\n"}
    )
    requests_dir = tmp_path / "requests"
    model_path = str(tmp_path / "model")
    requests_dir.mkdir()
    write_rows(
        requests_dir / "0.parquet",
        "score_requests",
        [(1, 1, 20, NEW_YEAR), (2, None, 20, NEW_YEAR)],
    )
    stream_out = Output(spark, str(tmp_path / "live"))

    main(["validate-files", input_dir, out.folder])
    main(["publish-model", out.path("accepted"), model_path, "--lam", "1", "--c", "0"])
    main(["score", model_path, str(requests_dir), out.folder])
    main(["stream-scores", model_path, str(requests_dir), stream_out.folder])

    assert ModelStore(spark, model_path).load().lam == 1
    assert_same_rows(
        out.read("predictions"),
        [(1, 1, 20, "scored", 2.5), (2, None, 20, "unknown_user", None)],
    )
    assert_same_rows(
        StreamTable.open(stream_out, "predictions").read(),
        out.read("predictions").drop("status"),
    )

    main(["convert-files", input_dir, out.folder])
    for path, expected in (
        (model_path, "effect"),
        (out.path("tab_separated"), "not a rating"),
    ):
        capsys.readouterr()
        main(["show", path])
        assert expected in capsys.readouterr().out


def test_run_study_parses_holdout_grid_and_scale_options(spark, out, monkeypatch):
    monkeypatch.setattr(study, "run_study", Mock())
    options = "--validation-share 1/8 --validation-seed 7 --test-share 0.25 --test-seed 11 --untuned-lam 2"
    options += " --lam-grid 1,2.5 --c-grid=-0.1:0.2:0.1 --scale 1:10"
    main(["run-study", "exports", out.folder, *options.split()])
    holdouts = Draw(Fraction(1, 8), 7), Draw(Fraction(1, 4), 11)
    expected = StudySettings(*holdouts, 2, (1, 2.5), (-0.1, 0, 0.1, 0.2), (1, 10))
    study.run_study.assert_called_once_with("exports", out, expected)


def test_study_table_supports_custom_column_names_and_scale(spark, tmp_path, out):
    rows = [
        (user_id, item_id, 6 + user_id * item_id % 5)
        for user_id in range(20)
        for item_id in range(10)
    ] + [(1, 1, 0), (1, 1, 11)]
    create_local_dataframe(
        spark, rows, "account int, product int, points int"
    ).write.parquet(str(tmp_path / "own"))
    options = "--user-id account --item-id product --rating points --ts= --scale 1:10 --lam-grid 1,2 --c-grid 0"
    main(["study-table", str(tmp_path / "own"), out.folder, *options.split()])
    row_counts = {
        name: out.read(name).count()
        for name in ("unusable_ratings", "lam_curve", "c_curve", "leaderboard")
    }
    assert row_counts == {
        "unusable_ratings": 2,
        "lam_curve": 2,
        "c_curve": 1,
        "leaderboard": 8,
    }
    assert ModelStore(spark, out.path("model")).load().limits == (1, 10)
    assert out.read("leaderboard").where("step = 8").first().rmse < 1.5


def test_show_prints_only_latest_rows_of_upserted_table(spark, out, capsys):
    table = StreamTable(out, "latest", ["key"])
    for batch_id, value in enumerate(["outdated", "current"]):
        table.write(spark.sql(f"SELECT 1 AS key, '{value}' AS value"), batch_id)
    main(["show", out.path("latest")])
    stdout = capsys.readouterr().out
    assert "current" in stdout and "outdated" not in stdout


def test_conf_option_overrides_session_config(spark, configure, odd_data):
    configure({BROADCAST_BYTES_SETTING: "1"})
    main(
        ["--conf", f"{BROADCAST_BYTES_SETTING}=2", "show", f"{odd_data}/movies.parquet"]
    )
    assert get_broadcast_threshold(spark) == 2


def test_validation_grid_search_and_scoring_support_custom_scale(spark, tmp_path, out):
    lines = [
        f"{user_id}::{item_id}::{6 + user_id * item_id % 5}::1"
        for user_id in range(6)
        for item_id in range(5)
    ] + ["1::1::0.5::1"]
    input_dir = write_files(tmp_path / "texts", {"a.dat": "\n".join(lines)})
    scale_args = ["--scale", "1:10"]
    main(["validate-files", input_dir, out.folder, *scale_args])
    assert (out.read("accepted").count(), out.read("rejected").first().reason) == (
        30,
        "off_scale",
    )
    main(
        [
            "search-grid",
            out.path("accepted"),
            out.path("accepted"),
            out.folder,
            *scale_args,
        ]
    )
    assert out.read("joint_scores").where("rmse < 1.5").count() == 31 * 21

    write_rows(
        tmp_path / "movies.parquet",
        "movies",
        [(1, "Rated", "Drama"), (9, "New", "Drama")],
    )
    main(
        [
            "score-unrated",
            out.path("accepted"),
            str(tmp_path / "movies.parquet"),
            out.folder,
            *scale_args,
        ]
    )
    assert_same_rows(out.read("expected_ratings"), [(9, "New", 1, 46 / 6)])
