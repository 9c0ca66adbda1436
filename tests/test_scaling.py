"""Tests for what the analyses shuffle, sort and persist when their tables exceed the broadcast limit."""

import importlib
import re
import threading
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from halfstar.models.bias import fit, fit_bias_grid
from halfstar.models.ridge import compute_als_curve
from halfstar.models.tuning import Curve, tune
from halfstar.operators import splits
from halfstar.operators.joins import (
    BROADCAST_BYTES_SETTING,
    HOT_KEY_ROWS_SETTING,
    Keyed,
    join_lookups,
)
from halfstar.plans import study
from halfstar.queries import discover_analyses
from halfstar.queries.inputs import history, probe
from halfstar.queries.study_sql import MODEL_LEADERBOARD
from halfstar.sources import scratch
from tests import brute_force
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    make_ratings_df,
    read_stored_rows,
    to_tuples,
)
from tests.odd_tables import write_tables


@pytest.fixture(scope="module")
def long_tail_data(tmp_path_factory) -> str:
    """Write synthetic ratings with a few popular items, many rare items, and one hot user."""
    rng = np.random.default_rng(5)

    def generate_ratings(n_rows, n_users):
        users = np.where(rng.random(n_rows) < 0.15, 1, rng.integers(2, n_users, n_rows))
        columns = (
            users,
            (900 ** rng.random(n_rows)).astype(int),
            rng.integers(1, 11, n_rows) / 2,
        )
        timestamps = 1_400_000_000 + rng.integers(0, 40, n_rows) * 3_000_000
        return list(
            zip(*(column.tolist() for column in (*columns, timestamps)), strict=True)
        )

    movies = [
        (item, f"Film ({1990 + item % 9})", [None, "Drama", "Comedy|War"][item % 3])
        for item in range(3, 850)
    ]
    tables = {
        "ratings": generate_ratings(3000, 300),
        "probe_ratings": generate_ratings(500, 320),
        "movies": movies,
    }
    return write_tables(tmp_path_factory.mktemp("long_tail"), tables)


@pytest.fixture
def plans(spark, configure, monkeypatch) -> list[str]:
    """Lower the thresholds so only popular items can be broadcast, and record the executed query plans."""
    configure({BROADCAST_BYTES_SETTING: "8000", HOT_KEY_ROWS_SETTING: "20"})
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    recorded_plans = []

    def patch_action(target, name):
        action = getattr(target, name)

        def record_plan_and_run(df, *args):
            recorded_plans.append(df._jdf.queryExecution().explainString(explain_mode))
            return action(df, *args)

        monkeypatch.setattr(target, name, record_plan_and_run)

    explain_mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
        "formatted"
    )
    for name in ("collect", "checkpoint", "toArrow"):
        patch_action(type(spark.range(0)), name)
    patch_action(scratch, "_write_and_scan")
    return recorded_plans


@pytest.fixture
def nobody_heavy(plans, configure):
    """Raise the hot key threshold so no user is hot. A hot user's partial sums are shuffled, though only one row per task."""
    configure({HOT_KEY_ROWS_SETTING: "200"})


def get_shuffle_columns(plans, key: str) -> list[list[str]]:
    """Return the input columns of each shuffle whose first partitioning key is `key`."""
    matches = re.findall(
        rf"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\({key}#",
        "".join(plans),
    )
    return [
        [column.partition("#")[0] for column in columns.split(", ")]
        for columns in matches
    ]


def max_shuffle_width(plans, key: str) -> int:
    return max(map(len, get_shuffle_columns(plans, key)), default=0)


def assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    query = discover_analyses()[name]
    sql = getattr(importlib.import_module(f"{query.__module__}_sql"), name.upper())
    assert_matches_sql(query(spark, data_dir).toArrow(), sql, data_dir)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_with_popular_keys_broadcast_matches_plain_join(spark, plans, how):
    lookup_df = spark.range(1, 2000).selectExpr("id AS key", "2000 DIV (id + 1) AS n")
    df = spark.range(6000).selectExpr(
        "CASE id % 3 WHEN 0 THEN id % 50 WHEN 1 THEN id END AS key", "id"
    )
    lookup = Keyed(lookup_df, "key", n_matches=6000, popularity="n")
    head_df, tail_lookup = lookup.head_and_tail
    assert (
        0 < head_df.count() < 100
        and head_df.count() + tail_lookup.frame.count() == lookup_df.count()
    )
    assert_same_rows(join_lookups(df, lookup, how=how), df.join(lookup_df, "key", how))


def test_successive_stages_retains_only_latest_state(spark):
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(cleanup_key)
    state_df = spark.range(5)
    files = []
    with scratch.successive_stages(spark) as replace_state:
        for _ in range(3):
            state_df = replace_state(state_df.repartition(2).selectExpr("id + 1 AS id"))
            files.append(Path(urlparse(state_df.inputFiles()[0]).path))
        assert [file.exists() for file in files] == [False, False, True]
        assert_same_rows(state_df, spark.range(3, 8))
    assert not files[-1].exists()
    assert spark.conf.get(cleanup_key) == original_value


def test_study_table_does_not_shuffle_per_shrinkage_effects(
    spark, long_tail_data, plans, nobody_heavy, out
):
    assert study.study_table(history(spark, long_tail_data), out).count() == 8
    assert 0 < max_shuffle_width(plans, "user_id") < 10


def test_als_does_not_shuffle_per_item_errors(spark, long_tail_data, plans):
    rows = read_stored_rows(long_tail_data, "ratings")
    second_pass_residuals = brute_force.residuals(
        rows, *brute_force.fit(rows, b_u=brute_force.fit(rows)[2])
    )
    curve = compute_als_curve(
        history(spark, long_tail_data), probe(spark, long_tail_data), passes=2
    )
    assert max(to_tuples(curve))[2] == pytest.approx(
        np.sqrt(np.mean(np.square(second_pass_residuals))), abs=1e-9
    )
    assert max_shuffle_width(plans, "item_id") < 5


def test_join_partition_count_scales_with_row_count(spark, as_if_large):
    lookup = Keyed.numeric(spark.range(10), "id", max_rows=10, n_matches=500_000_000)
    assert re.search(
        r"hashpartitioning\(id#\d+L, 500\)",
        physical_plan(join_lookups(spark.range(10), lookup)),
    )


@pytest.fixture
def stored_tickets(monkeypatch) -> set[int]:
    """Force the large-input code path and record the distinct sampling hashes that the splits store."""
    original_fn, hashes = splits._issue_tickets, set()

    def record_hashes(*args):
        df = original_fn(*args)
        hashes.update(*to_tuples(df.select(df.colRegex("`_ticket.*`"))))
        return df

    monkeypatch.setattr(splits, "_SMALL_INPUT_ROWS_PER_CORE", 0)
    monkeypatch.setattr(splits, "_issue_tickets", record_hashes)
    return hashes


def test_study_table_is_exact_with_truncated_hashes(
    spark, long_tail_data, stored_tickets, out
):
    leaderboard_df = study.study_table(history(spark, long_tail_data), out)
    assert_matches_sql(leaderboard_df.toArrow(), MODEL_LEADERBOARD, long_tail_data)
    assert 0 < len(stored_tickets) <= 2**12


def count_train_test_shuffle_plans(plans) -> int:
    """Count the plans that shuffle both the training and the test ratings by user_id."""
    return sum(
        sum("rating" in columns for columns in get_shuffle_columns([plan], "user_id"))
        > 1
        for plan in plans
    )


@pytest.mark.parametrize(
    ("test_rows", "n_scored", "score"),
    [
        ([(0, 1, 4.0)], 1, 1.0),
        ([(9, 1, 4.0)], 0, None),
        ([(0, 1, 4.0), (1, 1, None)], 2, None),
    ],
)
def test_single_pass_tuning_breaks_ties_by_smallest_value(
    spark, as_if_large, test_rows, n_scored, score
):
    lam_grid, c_grid = [5, 3, 4, 6], [0.5, -1, 0]
    train_df = make_ratings_df(
        spark, [(user, item, 3.0) for user in range(3) for item in range(3)]
    )
    tuning = tune(
        fit_bias_grid(train_df, lam_grid),
        make_ratings_df(spark, test_rows),
        lam_grid,
        c_grid,
    )
    assert tuning.lam_curve == Curve("lam", dict.fromkeys(lam_grid, score), n_scored)
    assert tuning.c_curve == Curve("c", dict.fromkeys(c_grid, score), n_scored)
    assert (tuning.lam, tuning.c) == (3, -1)


def test_study_table_shuffles_training_rows_once(spark, long_tail_data, plans, out):
    leaderboard_df = study.study_table(history(spark, long_tail_data), out)
    assert_matches_sql(leaderboard_df.toArrow(), MODEL_LEADERBOARD, long_tail_data)
    assert count_train_test_shuffle_plans(plans) == 1
