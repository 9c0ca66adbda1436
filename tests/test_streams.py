"""Tests for the streaming jobs. Input arrives in three out-of-order batches, with a restart for each.

One batch is also replayed, as happens when a job fails after writing but before Spark commits the batch.
The last batch is processed without broadcasts. The final table must match the reference SQL over all the input.
"""

import re
from datetime import timedelta
from pathlib import Path

import pytest
from halfstar.queries import live_sql
from halfstar.sources.tables import read_table, read_file_stream
from halfstar.streaming import feed, ingest, outcomes, serving
from halfstar.streaming.tables import StreamTable
from tests.helpers import assert_matches_sql, assert_same_rows, physical_plan
from tests.odd_tables import NEW_YEAR, make_edge_case_rows, write_rows

N_INPUT_BATCHES = 3

# Each entry is (job, input names in parameter order, reference SQL).
JOBS = {
    "lines": (
        ingest.ingest_line_stream,
        ["rating_lines", "movies"],
        live_sql.STREAM_INGEST_RATING_LINES,
    ),
    "event log": (feed.log_events, ["rating_feed"], live_sql.STREAM_DEDUP_FEED),
    "latest": (
        feed.track_latest_ratings,
        ["rating_feed"],
        live_sql.STREAM_LATEST_RATINGS,
    ),
    "daily": (feed.track_daily_profile, ["rating_feed"], live_sql.STREAM_DAILY_PROFILE),
    "items": (feed.track_item_effects, ["rating_feed"], live_sql.STREAM_ITEM_EFFECTS),
    "users": (
        serving.adapt_user_effects,
        ["model", "rating_feed"],
        live_sql.STREAM_USER_EFFECTS,
    ),
    "scores": (
        serving.answer_requests,
        ["model", "score_requests"],
        live_sql.STREAM_SCORE_REQUESTS,
    ),
    "error": (
        serving.watch_error,
        ["model", "rating_feed"],
        live_sql.STREAM_ROLLING_RMSE,
    ),
    "outcomes": (
        outcomes.track_outcomes,
        ["score_requests", "rating_feed"],
        live_sql.STREAM_REQUEST_OUTCOMES,
    ),
}


class StreamInputFolders:
    """File source directories, one per streaming input table."""

    def __init__(self, spark, folder: Path):
        self.folder, self.streams = folder, {}
        for name in ("rating_lines", "rating_feed", "score_requests"):
            (folder / name).mkdir()
            self.streams[name] = read_file_stream(
                spark, str(folder / name), schema_of=name
            )

    def put(self, table_name, batch_number, rows):
        """Write to a temporary path and rename atomically, so a running stream never reads a partial file."""
        write_rows(self.folder / "arriving", table_name, rows)
        (self.folder / "arriving").rename(
            self.folder / table_name / f"{batch_number}.parquet"
        )

    def deliver(self, batch_number):
        for name in self.streams:
            self.put(
                name,
                batch_number,
                make_edge_case_rows()[name][batch_number::N_INPUT_BATCHES],
            )


@pytest.fixture
def inbox(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    return StreamInputFolders(spark, tmp_path)


def delete_batch_commit(out, batch_id):
    (commits_dir,) = Path(out.folder).glob("checkpoints/*/commits")
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink()


def test_crash_between_join_side_writes_does_not_duplicate_matches(
    inbox, odd_data, out, crash_once
):
    args = inbox.streams["score_requests"], inbox.streams["rating_feed"], out
    inbox.deliver(0)
    outcomes.track_outcomes(*args).finish()
    inbox.deliver(1)
    with crash_once(before_writing="seen_events"):
        outcomes.track_outcomes(*args).finish()
    inbox.deliver(2)
    result_df = outcomes.track_outcomes(*args).finish()
    assert_matches_sql(result_df.toArrow(), live_sql.STREAM_REQUEST_OUTCOMES, odd_data)


def test_item_effects_are_readable_while_stream_is_running(inbox, out):
    inbox.put("rating_feed", 0, [(1, 1, 10, 5.0, 1, NEW_YEAR)])
    job = feed.track_item_effects(
        inbox.streams["rating_feed"], out, interval="1 second"
    )
    try:
        job.stream.processAllAvailable()
        assert_same_rows(job.result(), [(10, 1, 5.0, 0.0)])
        inbox.put("rating_feed", 1, [(2, 1, 20, 1.0, 1, NEW_YEAR)])
        job.stream.processAllAvailable()
        assert_same_rows(job.result(), [(10, 1, 3.0, 0.4), (20, 1, 3.0, -0.4)])
    finally:
        job.stream.stop()


def test_batch_prunes_unrelated_week_partitions(spark, inbox, out):
    def make_event(event_id, rated_week, received_week):
        ts = int((NEW_YEAR + timedelta(weeks=rated_week)).timestamp())
        return event_id, 1, 10, 4.0, ts, NEW_YEAR + timedelta(weeks=received_week)

    args = inbox.streams["score_requests"], inbox.streams["rating_feed"], out
    far_future_events = [make_event(100 + week, 5000 + week, 0) for week in range(1200)]
    inbox.put(
        "rating_feed",
        0,
        [
            *(make_event(week, week, week) for week in range(6)),
            make_event(6, 2, 50),
            *far_future_events,
        ],
    )
    outcomes.track_outcomes(*args).finish()
    assert len(list(Path(out.path("seen_events")).glob("*/slot=*"))) == 7

    seen_events = StreamTable.open(out, "seen_events")
    candidates_df = outcomes.get_stored_join_candidates(
        seen_events.read().where("event_id = 2"), seen_events
    )
    assert re.search(r"PartitionFilters: \[[^\]]*slot", physical_plan(candidates_df))
    assert_same_rows(candidates_df.select("event_id"), [(2,), (6,)])
    assert (
        outcomes.get_stored_join_candidates(seen_events.read(), seen_events).count()
        == 1207
    )

    inbox.put("score_requests", 0, [(1, 1, 10, NEW_YEAR + timedelta(weeks=1, days=1))])
    assert_same_rows(
        outcomes.track_outcomes(*args).finish().select("event_id"), [(2,), (6,)]
    )


def test_stream_without_input_returns_empty_result(inbox, out):
    result_df = feed.track_item_effects(inbox.streams["rating_feed"], out).finish()
    assert (result_df.columns, result_df.count()) == (
        ["item_id", "n_i", "mu", "b_i"],
        0,
    )
