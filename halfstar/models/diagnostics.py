"""Plot-ready diagnostic tables for ratings and fitted effects. All functions expect valid ratings."""

from fractions import Fraction
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from halfstar.functions.formula import (
    RANKING_TOLERANCE,
    clamp,
    double,
    square,
    quantize_for_ranking,
)
from halfstar.functions.ratings import rating_year
from halfstar.functions.text import release_year
from halfstar.functions.vectors import array_from_sql
from halfstar.models.bias import BiasModel, ItemTotals, item_effect
from halfstar.operators.catalogue import top_items_with_titles
from halfstar.operators.frames import union_labelled
from halfstar.operators.joins import join_lookups
from halfstar.operators.ordering import exact_quantiles
from halfstar.operators.sampling import sample_rating_values
from halfstar.session import create_local_dataframe
from halfstar.settings import (
    NO_SHRINKAGE,
    RATING_SCALE,
    SAMPLE_SIZE,
    SEED,
    DEFAULT_SHRINKAGE,
    TOP_K,
)
from halfstar.sources.scratch import stage

_PERCENTS = range(1, 100)
_normal_quantile = NormalDist().inv_cdf


def best_items(
    totals: ItemTotals, movies: DataFrame, lam: float, k: int = TOP_K
) -> DataFrame:
    """Return `(place, item_id, title, b_i, n)` for the top `k` items by effect at shrinkage `lam`."""
    effects = totals.effects(lam).select("item_id", "b_i", col("n_i").alias("n"))
    return top_items_with_titles(effects, movies, k, quantize_for_ranking(col("b_i")))


def shrinkage_table(totals: ItemTotals, lam: float = DEFAULT_SHRINKAGE) -> DataFrame:
    """Return each item's raw effect, regularized effect and sample size."""
    return totals.centered().frame.select(
        "item_id",
        col("n_i").alias("n"),
        sqrt("n_i").alias("sqrt_n"),
        item_effect(NO_SHRINKAGE).alias("original"),
        item_effect(lam).alias("regularized"),
    )


def normal_quantile_points(
    ratings: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Return Q-Q plot points: a sorted sample of ratings paired with theoretical normal quantiles."""
    sample = sample_rating_values(ratings, size, seed)
    # Standard plotting positions: Blom's for very small samples, otherwise Hazen's.
    offset = 3 / 8 if len(sample) <= 10 else 1 / 2
    points = [
        (
            rank,
            _normal_quantile((rank - offset) / (len(sample) + 1 - 2 * offset)),
            rating,
        )
        for rank, rating in enumerate(sample, start=1)
    ]
    return create_local_dataframe(
        ratings.sparkSession,
        points,
        "place int, theoretical double, sample_rating double",
    )


def normal_quantile_line(ratings: DataFrame) -> DataFrame:
    """Return the normal Q-Q reference line through the exact first and third quartiles of the ratings."""
    n, quartiles = exact_quantiles(
        ratings, col("rating"), [Fraction(1, 4), Fraction(3, 4)], RATING_SCALE
    )
    quartiles_df = create_local_dataframe(
        ratings.sparkSession,
        [(n, *(quartiles or [None, None]))],
        "n bigint, q1 double, q3 double",
    )
    q1, q3 = col("q1"), col("q3")
    return quartiles_df.withColumns(
        {"slope": (q3 - q1) / (2 * _normal_quantile(0.75)), "intercept": (q1 + q3) / 2}
    )


def residual_percentiles(model: BiasModel, ratings: DataFrame) -> DataFrame:
    """Return the exact residual percentiles paired with those of the standard normal distribution."""
    min_rating, max_rating = RATING_SCALE
    residual_bound = 2 * (max_rating - min_rating)
    probabilities = [Fraction(pct, 100) for pct in _PERCENTS]
    # Materialize the residuals: the quantile search scans them several times and would otherwise repeat the joins.
    residuals_df = stage(model.residuals(ratings).select("residual"))
    _, quantiles = exact_quantiles(
        residuals_df, col("residual"), probabilities, (-residual_bound, residual_bound)
    )
    points = [
        (pct, _normal_quantile(pct / 100), value)
        for pct, value in zip(_PERCENTS, quantiles, strict=False)
    ]
    return create_local_dataframe(
        ratings.sparkSession, points, "pct int, theoretical double, residual double"
    )


def estimate_effect_percentiles(model: BiasModel, accuracy: int = 2000) -> DataFrame:
    """Approximate the item and user effect percentiles, with a relative rank error of at most 1 / `accuracy`."""
    probabilities = array_from_sql(f"{pct / 100}D" for pct in _PERCENTS)
    per_kind = (
        model.effects()
        .groupBy("kind")
        .agg(
            count("*").alias("n_keys"),
            percentile_approx("effect", probabilities, accuracy).alias("effects"),
        )
    )
    points = per_kind.select(
        "kind", "n_keys", posexplode("effects").alias("index", "effect")
    )
    return points.select(
        "kind", (col("index") + _PERCENTS.start).alias("pct"), "n_keys", "effect"
    )


def explained_variance(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the between-group fraction of rating variance for each of five candidate variables."""
    has_variance = F.min("rating") < F.max("rating")
    mu, total_sum_of_squares = ratings.agg(
        avg("rating"), when(has_variance, var_pop("rating") * count("*"))
    ).first()

    def aggregate_by(df: DataFrame, key: Column) -> DataFrame:
        return df.groupBy(key).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))

    centered_df = ratings.withColumns(
        {"n": lit(1), "total": col("rating") - double(mu)}
    )
    item_totals = stage(aggregate_by(centered_df, col("item_id")))
    items_with_metadata = item_totals.join(movies, "item_id", "left")
    totals_by_variable = {
        "item": item_totals,
        "user": aggregate_by(centered_df, col("user_id")),
        "genres": aggregate_by(items_with_metadata, col("genres")),
        "release_year": aggregate_by(items_with_metadata, release_year(col("title"))),
        "rating_year": aggregate_by(centered_df, rating_year()),
    }
    explained_ratio = clamp(
        F.sum(square(col("total")) / col("n")) / double(total_sum_of_squares),
        (0.0, 1.0),
    )
    metrics = count("*").alias("n_groups"), explained_ratio.alias("explained")
    metrics_df = union_labelled(
        "variable", {name: df.agg(*metrics) for name, df in totals_by_variable.items()}
    )
    return metrics_df.select("variable", "n_groups", "explained")


def _variance_components(df: DataFrame, key: str, value: Column) -> DataFrame:
    """Estimate one-way ANOVA variance components for unbalanced groups by the method of moments."""
    group_stats = df.groupBy(key).agg(
        count("*").cast("double").alias("n"),
        F.sum(value).alias("total"),
        var_pop(value).alias("variance"),
    )
    n, total = col("n"), col("total")
    n_groups, n_rows = count("*"), F.sum(n)
    noise_variance = try_divide(F.sum(n * col("variance")), n_rows - n_groups)
    between_sum_of_squares = F.sum(square(total) / n) - square(F.sum(total)) / n_rows
    effect_variance = try_divide(
        between_sum_of_squares - (n_groups - 1) * noise_variance,
        n_rows - F.sum(square(n)) / n_rows,
    )
    return group_stats.agg(
        n_groups.alias("n_keys"),
        noise_variance.alias("noise_variance"),
        effect_variance.alias("effect_variance"),
        when(
            effect_variance > RANKING_TOLERANCE, noise_variance / effect_variance
        ).alias("lam"),
    )


def estimate_implied_shrinkage(
    ratings: DataFrame, lam: float = DEFAULT_SHRINKAGE
) -> DataFrame:
    """Estimate the item and user shrinkage directly from the ratings, without a grid search.

    Under a random-effects model, the optimal shrinkage is the within-key variance of the ratings
    divided by the variance of the effects. It is null if the effects have no variance. The user
    estimate is computed after subtracting the item effects at `lam`.
    """
    totals = ItemTotals.of(ratings)
    centered_rating = col("rating") - double(totals.mu)
    joined_df = join_lookups(ratings, totals.centered(), how="inner")
    components_by_kind = {
        "item": _variance_components(ratings, "item_id", centered_rating),
        "user": _variance_components(
            joined_df, "user_id", centered_rating - item_effect(lam)
        ),
    }
    return union_labelled("kind", components_by_kind).select(
        "kind", *components_by_kind["item"].columns
    )
