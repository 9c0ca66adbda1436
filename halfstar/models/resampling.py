"""Resampling evaluations that fit many models to overlapping subsets of one table of valid ratings.

Each fold, seed or year is a `scenario`. All scenarios are fitted in the same scans. A row is
exploded by scenario only inside the stage that both fits and scores its user.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    expr,
    getbit,
    lit,
    pmod,
    posexplode,
    shiftleft,
    when,
)

from halfstar.functions.formula import bias_score, clamp, double, rmse
from halfstar.functions.ratings import USER_ITEM_KEY, rating_year
from halfstar.functions.vectors import array_from_sql
from halfstar.models.bias import fit_users, item_effect, user_effect_column
from halfstar.models.tuning import Curve, compute_shrinkage_curve
from halfstar.operators.frames import union_all
from halfstar.operators.joins import (
    Keyed,
    KeyGroup,
    sharing_hot_keys,
    estimate_table_bytes,
    estimate_num_tasks,
)
from halfstar.operators.splits import flag_holdouts
from halfstar.session import create_local_dataframe
from halfstar.settings import (
    DEFAULT_INTERACTION_WEIGHT,
    DEFAULT_SHRINKAGE,
    SHRINKAGE_GRID,
    TEST_HOLDOUT,
    Draw,
)
from halfstar.sources.scratch import stage

# Per-row overhead: keys, a row count, offsets and headers.
_NUM_NON_SUM_FIELDS = 8
# An item's sums are much larger than its key, so popular items may use most of the broadcast limit.
_POPULAR_SHARE = 3 / 4

_ScenarioPredicate = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class _ResamplingDesign:
    """The train/test split of each scenario, defined by predicates on `cohort` and `scenario`."""

    cohort: Column
    scenarios: Sequence[int]
    trains: _ScenarioPredicate
    tests: _ScenarioPredicate

    def expand(self, df: DataFrame, predicate: _ScenarioPredicate) -> DataFrame:
        """Explode each row into one row per `scenario` matching the predicate, with that scenario's `index`."""
        scenarios = array_from_sql(map(str, self.scenarios)).cast("array<int>")
        expanded = df.select("*", posexplode(scenarios).alias("index", "scenario"))
        return expanded.where(predicate(col("cohort"), col("scenario")))

    def training_sums(self, column: str) -> Column:
        """Return an aggregate expression that sums the column over each scenario's training rows."""
        train_values = (
            when(self.trains(col("cohort"), lit(scenario)), col(column))
            for scenario in self.scenarios
        )
        return array(*(F.sum(value.otherwise(0)) for value in train_values))

    def needed(self, column: str) -> Column:
        """Zero out the array entries of scenarios that do not use the row, since zeros compress well."""
        cohort = col("cohort")
        in_scenario = (
            self.trains(cohort, lit(scenario)) | self.tests(cohort, lit(scenario))
            for scenario in self.scenarios
        )
        entries = [
            when(condition, col(column)[index]).otherwise(0)
            for index, condition in enumerate(in_scenario)
        ]
        return array(*entries) if entries else col(column)


def _aggregate_item_totals(
    ratings: DataFrame, design: _ResamplingDesign, n_rows: int
) -> Keyed:
    """Aggregate per-scenario `counts` and `totals` into one row per item, so the ratings are joined only once."""
    n_sums = 2 * len(design.scenarios)
    cohort_totals = ratings.groupBy("item_id", "cohort").agg(
        count("*").alias("n"), F.sum("rating").alias("total")
    )
    items = stage(
        cohort_totals.repartition(
            estimate_num_tasks(ratings.sparkSession, n_rows, n_sums), "item_id"
        )
        .groupBy("item_id")
        .agg(
            F.sum("n").alias("n_rows"),
            design.training_sums("n").cast("array<bigint>").alias("counts"),
            design.training_sums("total").cast("array<double>").alias("totals"),
        )
    )
    max_bytes = estimate_table_bytes(items.count(), n_sums + _NUM_NON_SUM_FIELDS)
    return Keyed(
        items,
        "item_id",
        max_bytes=max_bytes,
        n_matches=n_rows,
        popularity="n_rows",
        popular_share=_POPULAR_SHARE,
    )


def _fit_and_attach(
    ratings: DataFrame, design: _ResamplingDesign, lams: Sequence[float], how: str
) -> tuple[DataFrame, DataFrame]:
    """Return each scenario's test rows joined to its fitted values, and a `(scenario, n_train)` table."""
    spark = ratings.sparkSession
    cohort_ratings = ratings.select(
        *USER_ITEM_KEY, "rating", design.cohort.alias("cohort")
    )
    n_rows = cohort_ratings.count()
    items = _aggregate_item_totals(cohort_ratings, design, n_rows)
    indices = range(len(design.scenarios))
    sums = (
        array_from_sql(f"sum({name}[{index}])" for index in indices)
        for name in ("counts", "totals")
    )
    counts, totals = items.frame.agg(count("*"), *sums).first()[1:]
    means = array(
        *(
            double(total / n if n else None)
            for n, total in zip(counts, totals, strict=True)
        )
    )
    mu = means.cast("array<double>")[col("index")]
    n_i = expr("nullif(counts[index], 0)")
    fitted_columns = {"mu": mu, "n_i": n_i, "s_i": expr("totals[index]") - n_i * mu}

    def fit_and_attach_group(group: KeyGroup) -> DataFrame:
        group_df = group.rows_of(
            cohort_ratings,
            items,
            counts=design.needed("counts"),
            totals=design.needed("totals"),
        )
        # An outer join would add this filter to the training side only, preventing shuffle reuse between the sides.
        group_df = group_df.where("user_id IS NOT NULL")
        train, test = (
            design.expand(group_df, predicate)
            .withColumns(fitted_columns)
            .select("user_id", "rating", "scenario", *fitted_columns)
            for predicate in (design.trains, design.tests)
        )
        users = fit_users(train, lams, "scenario").withColumnsRenamed(
            {"user_id": "_user", "scenario": "_scenario"}
        )
        # A plain equality would make the scenario a join key, and Spark would shuffle both sides by it.
        join_condition = expr("user_id = _user AND scenario - _scenario = 0")
        return group.join(
            test.where("n_i IS NOT NULL") if how == "inner" else test,
            users,
            join_condition,
            how,
        )

    n_partitions = estimate_num_tasks(
        spark, n_rows, len(indices) * (len(lams) + _NUM_NON_SUM_FIELDS)
    )
    with sharing_hot_keys(cohort_ratings):
        test_with_effects = union_all(
            map(
                fit_and_attach_group,
                KeyGroup.all_of(cohort_ratings, "user_id", n_partitions),
            )
        ).drop("_user", "_scenario")
    return test_with_effects, create_local_dataframe(
        spark,
        zip(design.scenarios, counts, strict=True),
        "scenario int, n_train bigint",
    )


def _score_scenarios(
    ratings: DataFrame, design: _ResamplingDesign, lam: float, c: float
) -> DataFrame:
    """Score every scenario with the full formula and return `(scenario, n_train, n_scored, n_cold, rmse)`."""
    test_with_effects, train_sizes = _fit_and_attach(ratings, design, [lam], how="left")
    prediction = clamp(
        bias_score(col("mu"), item_effect(lam), col(user_effect_column(0)), c)
    )
    scores = test_with_effects.groupBy("scenario").agg(
        count(prediction).alias("n_scored"),
        count_if(prediction.isNull()).alias("n_cold"),
        rmse(prediction, skip_unscored=True).alias("rmse"),
    )
    all_scenarios = create_local_dataframe(
        ratings.sparkSession, zip(design.scenarios), "scenario int"
    )
    joined = all_scenarios.join(train_sizes, "scenario", "left").join(
        scores, "scenario", "left"
    )
    return joined.fillna(0, ["n_train", "n_scored", "n_cold"])


def cross_validate(
    ratings: DataFrame, folds: int = 5, lams: Sequence[float] = SHRINKAGE_GRID
) -> Curve:
    """Compute the pooled held-out RMSE at each shrinkage. All ratings of a user-item pair share a fold."""
    fold = pmod(col("user_id") % folds + col("item_id") % folds, lit(folds)).cast("int")
    design = _ResamplingDesign(
        fold, range(folds), trains=operator.ne, tests=operator.eq
    )
    test_with_effects, _ = _fit_and_attach(ratings, design, lams, how="inner")
    return compute_shrinkage_curve(test_with_effects, lams, lams)


def repeat_holdout(
    ratings: DataFrame,
    repeats: int = 5,
    base_holdout: Draw = TEST_HOLDOUT,
    lam: float = DEFAULT_SHRINKAGE,
    c: float = DEFAULT_INTERACTION_WEIGHT,
) -> DataFrame:
    """Repeat a holdout split with consecutive seeds and return `(seed, n_train, n_test, n_dropped, rmse)`."""
    if not 0 < repeats < 64:
        raise ValueError(f"repeats must lie from 1 to 63, got {repeats}")
    holdouts = {
        f"drawn_{index}": replace(base_holdout, seed=base_holdout.seed + index)
        for index in range(repeats)
    }
    holdout_bitmask = sum(
        shiftleft(col(name).cast("bigint"), index)
        for index, name in enumerate(holdouts)
    )
    design = _ResamplingDesign(
        holdout_bitmask,
        range(repeats),
        trains=lambda cohort, scenario: getbit(cohort, scenario) == 0,
        tests=lambda cohort, scenario: getbit(cohort, scenario) == 1,
    )
    scores = _score_scenarios(flag_holdouts(ratings, **holdouts), design, lam, c)
    column_renames = {"scenario": "seed", "n_scored": "n_test", "n_cold": "n_dropped"}
    return scores.withColumn(
        "scenario", col("scenario") + base_holdout.seed
    ).withColumnsRenamed(column_renames)


def backtest(
    ratings: DataFrame,
    lam: float = DEFAULT_SHRINKAGE,
    c: float = DEFAULT_INTERACTION_WEIGHT,
) -> DataFrame:
    """Predict each year from all earlier years and return `(test_year, n_train, n_scored, n_cold, rmse)`."""
    dated_ratings = ratings.where(rating_year().isNotNull())
    years = sorted(dated_ratings.agg(collect_set(rating_year())).first()[0])
    design = _ResamplingDesign(
        rating_year(), years[1:], trains=operator.lt, tests=operator.eq
    )
    return _score_scenarios(dated_ratings, design, lam, c).withColumnRenamed(
        "scenario", "test_year"
    )
