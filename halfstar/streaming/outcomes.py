"""Streaming job that joins prediction requests to the ratings that followed them.

Either side can arrive arbitrarily late, so neither can ever be evicted. Both are stored in tables
instead of join state: they cost only storage, and a hot user-item key can be split across many tasks.

Time is bucketed into weeks, the maximum wait. An event falls in one bucket and a request spans two.
Both tables are partitioned by `slot`, normally the week, so a batch reads only the weeks it needs.
Events with extreme clock skew would each create their own partition, so they share one outlier
partition, sorted by week.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, sequence, unix_seconds, when

from halfstar.functions.ratings import USER_ITEM_KEY, SECONDS_PER_DAY, has_ids
from halfstar.operators.joins import Keyed, skew_join, join_lookups
from halfstar.sources.outputs import Output
from halfstar.sources.scratch import stage
from halfstar.streaming.feed import get_unique_valid_events
from halfstar.streaming.runner import RunningJob, for_each_batch
from halfstar.streaming.tables import StreamTable

MAX_WAIT_SECONDS = 7 * SECONDS_PER_DAY
OUTCOME_SCHEMA = "request_id bigint, event_id bigint, user_id bigint, item_id bigint, rating double, wait_seconds bigint"

OUTLIER_SLOT = -(2**62)

_JOIN_KEYS = (*USER_ITEM_KEY, "week")
_OUTLIER_WEEKS = 8
_MAX_WEEKS_IN_FILTER = 1000


def _week_index(seconds_expr: str) -> Column:
    return expr(f"({seconds_expr}) DIV {MAX_WAIT_SECONDS}")


def _with_slots(requests: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    valid_requests = requests.where(has_ids()).select(
        "request_id", *USER_ITEM_KEY, unix_seconds("requested_at").alias("asked")
    )
    valid_events = get_unique_valid_events(
        feed.where(col("ts").isNotNull()), *USER_ITEM_KEY, "rating", "ts", "received_at"
    )
    request_weeks = sequence(
        _week_index("asked"), _week_index(f"asked + {MAX_WAIT_SECONDS}")
    )
    is_within_tolerance = (
        F.abs(_week_index("ts") - _week_index("unix_seconds(received_at)"))
        <= _OUTLIER_WEEKS
    )
    slot = when(is_within_tolerance, _week_index("ts")).otherwise(OUTLIER_SLOT)
    return (
        valid_requests.withColumn("week", explode(request_weeks)).withColumn(
            "slot", col("week")
        ),
        valid_events.withColumns({"week": _week_index("ts"), "slot": slot}).drop(
            "received_at"
        ),
    )


def _join_requests_to_events(requests: DataFrame, events: DataFrame) -> DataFrame:
    wait_seconds = col("ts") - col("asked")
    matches = skew_join(requests, events, _JOIN_KEYS).where(
        wait_seconds.between(0, MAX_WAIT_SECONDS)
    )
    return matches.select(
        "request_id",
        "event_id",
        *USER_ITEM_KEY,
        "rating",
        wait_seconds.alias("wait_seconds"),
    )


def get_stored_join_candidates(
    new_rows: DataFrame, history_table: StreamTable
) -> DataFrame:
    """Return the rows of `history_table` that share a join key (user, item and week) with `new_rows`."""
    week_counts = new_rows.groupBy("week").count().orderBy(desc("count"), "week")
    top_weeks = [row.week for row in week_counts.take(_MAX_WEEKS_IN_FILTER)]
    remaining_range = None, None
    if len(top_weeks) == _MAX_WEEKS_IN_FILTER:
        remaining_range = (
            new_rows.where(~col("week").isin(top_weeks))
            .agg(F.min("week"), F.max("week"))
            .first()
        )

    def in_batch_weeks(column: str) -> Column:
        return col(column).isin(top_weeks) | col(column).between(*remaining_range)

    stored_rows = history_table.read().where(
        (in_batch_weeks("slot") | (col("slot") == OUTLIER_SLOT))
        & in_batch_weeks("week")
    )
    return join_lookups(
        stored_rows,
        Keyed(new_rows.select(*_JOIN_KEYS).distinct(), *_JOIN_KEYS),
        how="left_semi",
    )


def track_outcomes(
    requests: DataFrame, feed: DataFrame, out: Output, interval: str | None = None
) -> RunningJob:
    """Append each request-event match to `outcomes` in the micro-batch where the later of the two arrives.

    `seen_requests` and `seen_events` are written after `outcomes`, so a retried batch sees the same
    prior state.
    """
    outcomes = StreamTable(out, "outcomes")
    seen_requests, seen_events = (
        StreamTable(out, name, partition_by=["slot"], sort_by=["week"])
        for name in ("seen_requests", "seen_events")
    )
    request_stream, event_stream = _with_slots(requests, feed)

    def join_batch(batch: DataFrame, batch_id: int) -> None:
        batch = stage(batch)
        new_requests = batch.where(col("request_id").isNotNull()).select(
            *request_stream.columns
        )
        new_events = batch.where(col("event_id").isNotNull()).select(
            *event_stream.columns
        )
        if seen_events.exists():
            events = new_events.unionByName(
                stage(get_stored_join_candidates(new_requests, seen_events))
            )
            stored_requests = stage(
                get_stored_join_candidates(new_events, seen_requests)
            )
            matches = _join_requests_to_events(new_requests, events).unionByName(
                _join_requests_to_events(stored_requests, new_events)
            )
        else:
            matches = _join_requests_to_events(new_requests, new_events)
        outcomes.write(matches, batch_id)
        seen_requests.write(new_requests, batch_id)
        seen_events.write(new_events, batch_id)

    combined_stream = request_stream.unionByName(event_stream, allowMissingColumns=True)
    return RunningJob(
        for_each_batch(combined_stream, join_batch, out, "outcomes", interval),
        outcomes.reader(OUTCOME_SCHEMA),
    )
