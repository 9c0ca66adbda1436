from pathlib import Path

from halfstar.models.store import ModelStore
from halfstar.plans.study import run_study
from halfstar.queries.holdouts_sql import PREPARE_DATASETS
from halfstar.queries.study_sql import MODEL_LEADERBOARD
from tests import brute_force
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    read_stored_rows,
    write_files,
    make_zip,
)

OUTPUTS = """
    ratings catalogue damaged_archives malformed_lines unusable_ratings dev validation train test dropped
    profile profile_text top_items_raw top_items_regularized shrinkage quantile_points quantile_line
    lam_curve c_curve model leaderboard
""".split()


def format_lines(rows) -> str:
    return "".join(
        "::".join("NA" if value is None else str(value) for value in row) + "\n"
        for row in rows
    )


def test_study_resumes_after_crash_and_restarts_on_new_archives(
    spark, small_data, tmp_path, out, crash_once
):
    ratings = read_stored_rows(small_data, "ratings")
    movies = read_stored_rows(small_data, "movies")
    # The header line and the invalid zip file are synthetic test inputs.
    archives = {
        "1.zip": make_zip(
            {
                "x/ratings.dat": format_lines(ratings[:100]),
                "movies.dat": format_lines(movies),
            }
        ),
        "2.zip": make_zip({"ratings.dat": "user,item\n" + format_lines(ratings[100:])}),
        "3.zip": b"no zip",
    }
    landing_dir = write_files(tmp_path / "landing", archives)

    with crash_once(before_writing="model"):
        run_study(landing_dir, out)
    assert_matches_sql(
        run_study(landing_dir, out).toArrow(), MODEL_LEADERBOARD, small_data
    )

    assert {path.name for path in Path(out.folder).iterdir()} == {*OUTPUTS, "progress"}
    assert {out.table(name).count() for name in OUTPUTS} == {1}
    quarantine_counts = [
        out.read(name).count()
        for name in ("damaged_archives", "malformed_lines", "unusable_ratings")
    ]
    assert quarantine_counts == [
        1,
        1,
        len(ratings) - len(brute_force.filter_valid_ratings(ratings)),
    ]
    expected_dev = run_sql(
        f"SELECT * EXCLUDE role FROM ({PREPARE_DATASETS}) WHERE role <> 'validation'",
        small_data,
    )
    assert_same_rows(
        out.read("dev").drop("title", "genres"),
        expected_dev.drop_columns(["title", "genres"]),
    )
    model = ModelStore(spark, out.path("model")).load()
    final_step = out.read("leaderboard").where("step = 8").first()
    assert (model.lam, model.c) == (final_step.lam, final_step.c)

    write_files(
        tmp_path / "landing", {"4.zip": make_zip({"ratings.dat": "1::1::1::1"})}
    )
    with crash_once(before_writing="ratings"):
        run_study(landing_dir, out)
