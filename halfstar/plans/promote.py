"""Job that retrains the deployed model and promotes the candidate only if it has a lower RMSE."""

from datetime import timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_seconds

from halfstar.functions.formula import SIGNIFICANT_DECIMALS, rmse
from halfstar.functions.ratings import USER_ITEM_KEY, utc_date
from halfstar.models.bias import BiasModel, fit
from halfstar.models.store import ModelStore
from halfstar.operators.frames import filter_invalid_ratings, filter_valid_ratings
from halfstar.operators.joins import sharing_hot_keys
from halfstar.plans.publish import APPLIED_EVENTS, UNUSABLE_EVENTS
from halfstar.session import create_local_dataframe
from halfstar.sources.outputs import Output
from halfstar.sources.scratch import scratch_scope, stage

TRIAL_DAYS = 7
TRIALS = "trials"

_TRIAL_SCHEMA = "model string, n_train bigint, n_trial bigint, n_cold bigint, rmse double, is_live boolean"


def _evaluate_on_trial(model: BiasModel, trial_df: DataFrame) -> Row:
    """Return row count, cold-start count and RMSE. Missing effects count as 0, so both models score the same events."""
    is_cold = col("b_i").isNull() | col("b_u").isNull()
    rmse_col = rmse(model.prediction(missing_as_zero=True)).alias("rmse")
    return model.attach(trial_df).agg(count("*"), count_if(is_cold), rmse_col).first()


def _has_lower_error(error: float | None, baseline: float | None) -> bool:
    return None not in (error, baseline) and round(error, SIGNIFICANT_DECIMALS) < round(
        baseline, SIGNIFICANT_DECIMALS
    )


def retrain_and_promote(
    store: ModelStore, history: DataFrame, feed: DataFrame, days: int = TRIAL_DAYS
) -> DataFrame:
    """Evaluate a retrained model against the deployed one on the feed's last `days` days, and return both scores.

    The candidate reuses the deployed model's hyperparameters and is fitted on the history plus the events
    received before the trial window. It is saved under `candidates` in the model folder, which scoring
    jobs never read, and the scores are appended to `trials` in the model folder. Promotion is the final
    step, so an interrupted run leaves the deployed model in service, as does a tie or an empty trial set.
    """
    deployed_version = store.get().number
    deployed_model = store.load(deployed_version)
    candidate_store = store.candidates()
    scale = deployed_model.limits
    day = utc_date(unix_seconds("received_at")).alias("day")
    with scratch_scope(store.spark):
        events = stage(
            filter_valid_ratings(feed, scale)
            .select("event_id", *USER_ITEM_KEY, "rating", day)
            .distinct()
        )
        last_day = events.agg(F.max("day")).first()[0]
        in_trial = col("day") > last_day - timedelta(days) if last_day else lit(False)
        train_events = events.where(~in_trial).drop("day")
        trial_events = events.where(in_trial)

        train_df = (
            filter_valid_ratings(history, scale)
            .select(*USER_ITEM_KEY, "rating")
            .unionByName(train_events.drop("event_id"))
        )
        tables = {
            APPLIED_EVENTS: train_events,
            UNUSABLE_EVENTS: filter_invalid_ratings(feed, scale),
        }
        candidate_store.save(
            fit(train_df, deployed_model.lam, deployed_model.c, scale), tables
        )
        models = {"deployed": deployed_model, "candidate": candidate_store.load()}
        with sharing_hot_keys(trial_events):
            scores = {
                name: _evaluate_on_trial(model, trial_events)
                for name, model in models.items()
            }

    winner = (
        "candidate"
        if _has_lower_error(scores["candidate"].rmse, scores["deployed"].rmse)
        else "deployed"
    )
    results = [
        (name, model.n_rows, *scores[name], name == winner)
        for name, model in models.items()
    ]
    report = create_local_dataframe(store.spark, results, _TRIAL_SCHEMA)
    version_columns = {
        "deployed_version": lit(deployed_version),
        "candidate_version": lit(candidate_store.count()),
    }
    Output(store.spark, store.path).table(TRIALS).append(
        report.withColumns(version_columns)
    )
    if winner == "candidate":
        store.promote(candidate_store.get())
    return report
