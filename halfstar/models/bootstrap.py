"""Confidence interval for RMSE using the Poisson bootstrap.

Sampling n rows with replacement picks each row approximately Poisson(1) times, independently of the
others. Each task can therefore resample its own rows, and only two sums per resample are combined.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    percentile,
    pmod,
    sqrt,
    try_divide,
    xxhash64,
    zeroifnull,
)

from halfstar.functions.formula import double, squared_error
from halfstar.session import estimate_num_partitions, register_pickle_by_value
from halfstar.settings import SEED
from halfstar.sources.scratch import checkpoint

register_pickle_by_value(__name__)

_VALUES_PER_BUCKET = 8192


def bootstrap_rmse_interval(
    predictions: DataFrame,
    n_resamples: int = 200,
    level: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Return `(n_scored, rmse, rmse_low, rmse_high)` for rows with `rating` and `prediction` columns.

    Equal errors are pre-aggregated and then bucketed by hash, which avoids skew and makes
    the interval independent of the input partitioning.
    """

    def resample_bucket(key: tuple[int], pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("rounded")
        weights = np.random.default_rng([seed, *key]).poisson(
            pdf["n"], (n_resamples, len(pdf))
        )
        total = weights @ (pdf["total"] / pdf["n"]).to_numpy()
        return pd.DataFrame(
            {"resample": range(n_resamples), "n": weights.sum(axis=1), "total": total}
        )

    error = squared_error(col("prediction"))
    rounded_error = error.cast("float").alias("rounded")
    error_totals = checkpoint(
        predictions.groupBy(rounded_error).agg(
            count("*").alias("n"), F.sum(error).alias("total")
        )
    )
    pooled_rmse = sqrt(try_divide(F.sum("total"), F.sum("n")))
    n_distinct_errors, n_scored, observed_rmse = error_totals.agg(
        count("*"), zeroifnull(F.sum("n")), pooled_rmse
    ).first()

    bucket = pmod(xxhash64("rounded"), lit(n_distinct_errors // _VALUES_PER_BUCKET + 1))
    partial_sums = (
        error_totals.withColumn("bucket", bucket)
        .repartition(
            estimate_num_partitions(
                predictions.sparkSession, n_distinct_errors, _VALUES_PER_BUCKET
            ),
            "bucket",
        )
        .groupBy("bucket")
        .applyInPandas(resample_bucket, "resample int, n bigint, total double")
    )
    resample_scores = partial_sums.groupBy("resample").agg(pooled_rmse.alias("score"))
    return resample_scores.agg(
        lit(n_scored).cast("bigint").alias("n_scored"),
        double(observed_rmse).alias("rmse"),
        percentile("score", (1 - level) / 2).alias("rmse_low"),
        percentile("score", (1 + level) / 2).alias("rmse_high"),
    )
