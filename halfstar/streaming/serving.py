"""Streaming jobs that apply a saved model.

Each output is pinned to the model version it started with, even if a newer one is published before a
restart. To switch to a newer model, start a new output.

The model is joined per micro-batch, where it can be filtered to the batch's IDs and hot keys can be
detected. A plain stream-static join would shuffle the large model table for every batch and send all
of a hot item's events to one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    explode,
    sqrt,
    try_divide,
    unix_seconds,
    zeroifnull,
)

from halfstar.functions.formula import double, squared_error
from halfstar.functions.ratings import USER_ITEM_KEY, utc_date
from halfstar.models.bias import BiasModel
from halfstar.models.store import ModelStore
from halfstar.operators.joins import join_lookups
from halfstar.sources.outputs import Output, VersionLog
from halfstar.sources.scratch import stage
from halfstar.streaming.feed import get_unique_valid_events
from halfstar.streaming.runner import RunningJob, for_each_batch
from halfstar.streaming.tables import StreamTable

PERIOD_DAYS = 7


def _load_pinned_model(store: ModelStore, out: Output) -> BiasModel:
    """Load the model version this output started with, even if newer versions have been published since."""
    pin_log = VersionLog(out.spark, out.path("frozen_model"))
    if not pin_log.count():
        pin_log.commit(version=store.get().number)
    return store.load(pin_log.latest_notes()["version"])


def answer_requests(
    store: ModelStore, requests: DataFrame, out: Output, interval: str | None = None
) -> RunningJob:
    """Score every request and append it to `predictions`. The prediction is null if either ID is unknown."""
    model = _load_pinned_model(store, out)
    predictions = StreamTable(out, "predictions")

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        scored = model.part_for(batch).predict(batch)
        predictions.write(
            scored.select("request_id", *USER_ITEM_KEY, "prediction"), batch_id
        )

    read_result = predictions.reader(
        "request_id bigint, user_id bigint, item_id bigint, prediction double"
    )
    return RunningJob(
        for_each_batch(requests, score_batch, out, "predictions", interval), read_result
    )


def adapt_user_effects(
    store: ModelStore, feed: DataFrame, out: Output, interval: str | None = None
) -> RunningJob:
    """Incrementally update `user_effects` for every new or existing user who rates an item known to the model.

    mu and the item effects stay frozen, so each event only adds to its user's sum of residuals.
    """
    model = _load_pinned_model(store, out)
    user_effects = StreamTable(out, "user_effects", ["user_id"])
    residual = col("rating") - double(model.mu) - col("b_i")
    fitted_residual_sum = zeroifnull(col("b_u") * (col("n_u") + model.lam))
    n_u = zeroifnull("n_u") + col("n_events")
    updated_columns = {
        "n_u": n_u,
        "b_u": (fitted_residual_sum + col("event_sum")) / (n_u + model.lam),
    }

    def update_effects(batch: DataFrame, batch_id: int) -> None:
        events = stage(batch)
        batch_model = model.part_for(events)
        known_item_events = join_lookups(events, batch_model.item_table(), how="inner")
        increments = known_item_events.groupBy("user_id").agg(
            count("*").alias("n_events"), F.sum(residual).alias("event_sum")
        )
        user_effects.write(
            join_lookups(
                user_effects.plus(increments), batch_model.user_table()
            ).withColumns(updated_columns),
            batch_id,
        )

    event_stream = get_unique_valid_events(
        feed, *USER_ITEM_KEY, "rating", scale=model.limits
    )
    query = for_each_batch(event_stream, update_effects, out, "user_effects", interval)
    return RunningJob(
        query,
        user_effects.reader("user_id bigint, n_events bigint, n_u bigint, b_u double"),
    )


def watch_error(
    store: ModelStore, feed: DataFrame, out: Output, interval: str | None = None
) -> RunningJob:
    """Upsert the model's coverage and RMSE into `rolling_error` for the seven-day window ending on each `end_date`.

    Days are the UTC dates of `received_at`. Events are pre-aggregated per day before being exploded
    into their sliding windows.
    """
    model = _load_pinned_model(store, out)
    rolling_error = StreamTable(out, "rolling_error", ["end_date"])
    prediction = col("prediction")
    aggregations = {
        "n_scored": count(prediction),
        "n_cold": count_if(prediction.isNull()),
        "squares": F.sum(squared_error(prediction)),
    }
    day = utc_date(unix_seconds("received_at")).alias("day")
    end_date = explode(
        array(*(date_add("day", offset) for offset in range(PERIOD_DAYS)))
    )
    rmse = sqrt(try_divide("squares", "n_scored"))

    def update_metrics(batch: DataFrame, batch_id: int) -> None:
        events = stage(batch)
        scored = model.part_for(events).predict(events)
        daily_totals = scored.groupBy(day).agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        )
        increments = (
            daily_totals.withColumn("end_date", end_date)
            .groupBy("end_date")
            .agg(*(F.sum(name).alias(name) for name in aggregations))
        )
        rolling_error.write(
            rolling_error.plus(increments).withColumn("rmse", rmse), batch_id
        )

    event_stream = get_unique_valid_events(
        feed, *USER_ITEM_KEY, "rating", "received_at", scale=model.limits
    )
    query = for_each_batch(event_stream, update_metrics, out, "rolling_error", interval)
    return RunningJob(
        query,
        rolling_error.reader(
            "end_date date, n_scored bigint, n_cold bigint, rmse double"
        ),
    )
