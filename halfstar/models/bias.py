"""The regularized bias model, fitted in one pass: item effects first, then user effects.

    mu  = mean(rating)
    b_i = sum(rating - mu)       / (n_i + lam)
    b_u = sum(rating - mu - b_i) / (n_u + lam)
    prediction = clamp(mu + b_i + b_u + c * b_i * b_u)

`lam` shrinks the effects of keys with few ratings towards zero. All functions expect valid ratings.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, raise_error, when, zeroifnull

from halfstar.functions.formula import bias_score, clamp, coverage, double
from halfstar.functions.ratings import USER_ITEM_KEY, is_valid_rating
from halfstar.operators.frames import union_all, union_labelled
from halfstar.operators.joins import (
    Keyed,
    KeyGroup,
    get_broadcast_threshold,
    join_lookups,
    sharing_hot_keys,
    estimate_table_bytes,
    estimate_num_tasks,
)
from halfstar.settings import (
    DEFAULT_INTERACTION_WEIGHT,
    RATING_SCALE,
    DEFAULT_SHRINKAGE,
    RatingScale,
)
from halfstar.sources.scratch import checkpoint, stage

# With more effect columns than this, a user's row is larger than the ratings it is computed from.
_MAX_STORED_SHRINKAGES = 3


def item_effect(lam: Column | float) -> Column:
    """Compute b_i from an item's row count `n_i` and its sum of centered ratings `s_i`."""
    return col("s_i") / (col("n_i") + lam)


def user_effect_column(index: int) -> str:
    """Return the name of the b_u column that `fit_users` creates for the shrinkage at `index`."""
    return f"b_u_{index}"


def _check_shrinkages(lams: Sequence[float]) -> None:
    if not lams or min(lams) < 0:
        raise ValueError(f"need at least one shrinkage and no negative one, got {lams}")


def fit_users(df: DataFrame, lams: Sequence[float], *keys: str) -> DataFrame:
    """Compute `n_u` and one b_u per shrinkage from training rows with `mu`, `n_i` and `s_i` columns.

    b_u depends on the shrinkage through every b_i, so each shrinkage needs its own sum. Computing
    them in one aggregation lets them share a single scan, join and shuffle.
    """
    _check_shrinkages(lams)
    effect_exprs = (
        expr(
            f"sum(rating - mu - s_i / (n_i + {lam}D)) / (count(*) + {lam}D) AS {user_effect_column(index)}"
        )
        for index, lam in enumerate(lams)
    )
    return df.groupBy("user_id", *keys).agg(count("*").alias("n_u"), *effect_exprs)


@dataclass(frozen=True)
class ItemTotals:
    """Per-item row count `n_i` and rating `total`: sufficient statistics for mu and b_i at any shrinkage."""

    frame: DataFrame
    n_items: int
    n_rows: int
    mu: float | None
    scale: RatingScale

    @classmethod
    def of(
        cls,
        train: DataFrame,
        previous_totals: DataFrame | None = None,
        scale: RatingScale = RATING_SCALE,
    ) -> "ItemTotals":
        """Aggregate training rows, merging in `previous_totals` if given. An invalid row raises an error."""
        invalid_row_error = raise_error(
            "cannot fit a row without ids or without a rating on the scale"
        )
        rating = when(is_valid_rating(scale), col("rating")).otherwise(
            invalid_row_error
        )
        df = train.select("item_id", lit(1).alias("n_i"), rating.alias("total"))
        if previous_totals is not None:
            df = df.unionByName(previous_totals.select(*df.columns))
        totals = df.groupBy("item_id").agg(
            F.sum("n_i").alias("n_i"), F.sum("total").alias("total")
        )
        return cls.stored(checkpoint(totals), scale)

    @classmethod
    def stored(cls, df: DataFrame, scale: RatingScale = RATING_SCALE) -> "ItemTotals":
        """Build an instance from totals that are already aggregated and materialized."""
        n_items, n_rows, total = df.agg(
            count("*"), F.sum("n_i"), F.sum("total")
        ).first()
        return cls(df, n_items, n_rows or 0, total / n_rows if n_rows else None, scale)

    def plus(self, new_ratings: DataFrame) -> "ItemTotals":
        """Return the totals updated with new ratings, without rescanning the previous ones."""
        return ItemTotals.of(new_ratings, self.frame, self.scale)

    def _with_centered_sum(self) -> DataFrame:
        return self.frame.withColumn("s_i", col("total") - col("n_i") * double(self.mu))

    def centered(self) -> Keyed:
        """Return `(item_id, n_i, s_i)` as a lookup table."""
        centered_sums = self._with_centered_sum().drop("total")
        return Keyed.numeric(
            centered_sums,
            "item_id",
            max_rows=self.n_items,
            n_matches=self.n_rows,
            popularity="n_i",
        )

    def effects(self, lam: float) -> DataFrame:
        """Return `(item_id, n_i, total, b_i)` for the given shrinkage."""
        return self._with_centered_sum().withColumn("b_i", item_effect(lam)).drop("s_i")

    def user_effects(self, train: DataFrame, lams: Sequence[float]) -> DataFrame:
        """Run `fit_users` on the training rows that these totals were computed from."""
        joined_df = join_lookups(
            train.select(*USER_ITEM_KEY, "rating"), self.centered(), how="inner"
        )
        return fit_users(joined_df.withColumn("mu", double(self.mu)), lams)


def union_effects(items: DataFrame, users: DataFrame) -> DataFrame:
    """Union item and user effects into one `(kind, id, n, effect)` table."""
    effects_by_kind = {
        "item": items.select("item_id", "n_i", "b_i"),
        "user": users.select("user_id", "n_u", "b_u"),
    }
    combined_df = union_labelled(
        "kind",
        {kind: df.toDF("id", "n", "effect") for kind, df in effects_by_kind.items()},
    )
    return combined_df.select("kind", "id", "n", "effect")


@dataclass(frozen=True)
class BiasModel:
    """A fitted model. `items` is `(item_id, n_i, total, b_i)` and `users` is `(user_id, n_u, b_u)`."""

    items: DataFrame
    users: DataFrame
    n_rows: int
    n_items: int
    n_users: int
    mu: float | None
    lam: float
    c: float = DEFAULT_INTERACTION_WEIGHT
    limits: RatingScale = RATING_SCALE

    def item_table(self) -> Keyed:
        """Return the item effects as a lookup table."""
        effects = self.items.drop("total")
        return Keyed.numeric(
            effects,
            "item_id",
            max_rows=self.n_items,
            n_matches=self.n_rows,
            popularity="n_i",
        )

    def user_table(self) -> Keyed:
        """Return the user effects as a lookup table."""
        return Keyed.numeric(
            self.users, "user_id", max_rows=self.n_users, n_matches=self.n_rows
        )

    def part_for(self, batch: DataFrame) -> "BiasModel":
        """Filter the effects to the keys in a small batch, so a large model is scanned rather than shuffled."""
        if self.item_table().fits_broadcast and self.user_table().fits_broadcast:
            return self
        batch_size = batch.count()
        items, users = (
            join_lookups(
                effects,
                Keyed.numeric(batch.select(key).distinct(), key, max_rows=batch_size),
                how="left_semi",
            )
            for effects, key in ((self.items, "item_id"), (self.users, "user_id"))
        )
        return replace(
            self,
            items=items,
            users=users,
            n_items=min(batch_size, self.n_items),
            n_users=min(batch_size, self.n_users),
        )

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Add `mu`, `n_i`, `b_i`, `n_u` and `b_u`. Unseen ids get nulls; `how="inner"` drops those rows."""
        return join_lookups(
            df, self.item_table(), self.user_table(), how=how
        ).withColumn("mu", double(self.mu))

    def prediction(self, missing_as_zero: bool = False) -> Column:
        """Return the clamped prediction for the output of `attach`. A missing effect gives null unless `missing_as_zero`."""
        b_i, b_u = map(zeroifnull if missing_as_zero else col, ("b_i", "b_u"))
        return clamp(bias_score(double(self.mu), b_i, b_u, self.c), self.limits)

    def predict(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join the effects, then add `prediction` and a `status` that is 'scored' or says which id is unknown."""
        status = coverage(
            col("b_u").isNotNull(), col("b_i").isNotNull(), both_known="scored"
        )
        return self.attach(df, how).withColumns(
            {"status": status, "prediction": self.prediction()}
        )

    def residuals(self, ratings: DataFrame) -> DataFrame:
        """Return `(user_id, item_id, residual)` for scorable ratings, where residual = rating - mu - b_i - b_u."""
        residual = col("rating") - col("mu") - col("b_i") - col("b_u")
        return self.attach(ratings, how="inner").select(
            *USER_ITEM_KEY, residual.alias("residual")
        )

    def effects(self) -> DataFrame:
        """Return all effects as `(kind, id, n, effect)`."""
        return union_effects(self.items, self.users)


@dataclass(frozen=True)
class BiasGrid:
    """Bias models for several shrinkages, fitted together on `train`.

    With many shrinkages and a large table, `users` is not materialized. User effects are then
    aggregated in the tasks that use them.
    """

    totals: ItemTotals
    train: DataFrame
    lams: tuple[float, ...]
    users: DataFrame | None = None
    n_users: int | None = None

    def _user_column(self, lam: float) -> str:
        return user_effect_column(self.lams.index(lam))

    def attach(self, test: DataFrame, lams: Sequence[float]) -> DataFrame:
        """Return the scorable test rows, joined with the columns that `score` needs for these shrinkages."""
        lams = list(dict.fromkeys(lams))
        user_columns = "user_id", "n_u", *map(self._user_column, lams)
        if self.users is None:
            return self._fit_and_attach(test, lams, user_columns)
        user_lookup = Keyed.numeric(
            self.users.select(*user_columns),
            "user_id",
            max_rows=self.n_users,
            n_matches=self.totals.n_rows,
        )
        return join_lookups(
            test, self.totals.centered(), user_lookup, how="inner"
        ).withColumn("mu", double(self.totals.mu))

    def _fit_and_attach(
        self, test: DataFrame, lams: Sequence[float], user_columns: Sequence[str]
    ) -> DataFrame:
        item_lookup = self.totals.centered()
        mu = double(self.totals.mu)
        train = self.train.select(*USER_ITEM_KEY, "rating")

        def join_group_effects(group: KeyGroup) -> DataFrame:
            group_train, group_test = (
                group.rows_of(df, item_lookup).where("n_i IS NOT NULL")
                for df in (train, test)
            )
            return group.join(
                group_test,
                fit_users(group_train.withColumn("mu", mu), lams).toDF(*user_columns),
                "user_id",
            )

        user_item_pairs = train.select(*USER_ITEM_KEY).union(
            test.select(*USER_ITEM_KEY)
        )
        num_partitions = estimate_num_tasks(
            test.sparkSession, self.totals.n_rows, len(lams)
        )
        with sharing_hot_keys(user_item_pairs):
            joined_df = union_all(
                map(
                    join_group_effects,
                    KeyGroup.all_of(user_item_pairs, "user_id", num_partitions),
                )
            )
        return joined_df.select(
            *test.columns, "n_i", "s_i", *user_columns[1:]
        ).withColumn("mu", mu)

    def score(self, lam: float, c: Column | float | None = None) -> Column:
        """Return the unclamped prediction for the output of `attach`."""
        return bias_score(col("mu"), item_effect(lam), col(self._user_column(lam)), c)

    def prediction(self, lam: float, c: Column | float | None = None) -> Column:
        """Return `score` clamped to the rating scale."""
        return clamp(self.score(lam, c), self.totals.scale)

    def model(self, lam: float, c: float = DEFAULT_INTERACTION_WEIGHT) -> BiasModel:
        """Return the model for one of the grid's shrinkages, reusing materialized effects if available."""
        effect_column = self._user_column(lam)
        if self.users is None:
            return fit_bias_grid(self.train, [lam], self.totals).model(lam, c)
        users = self.users.select("user_id", "n_u", col(effect_column).alias("b_u"))
        totals = self.totals
        counts = totals.n_rows, totals.n_items, self.n_users
        return BiasModel(
            totals.effects(lam), users, *counts, totals.mu, lam, c, totals.scale
        )


def fit_bias_grid(
    train: DataFrame, lams: Sequence[float], totals: ItemTotals | None = None
) -> BiasGrid:
    """Fit all shrinkages together. Precomputed `totals` of `train` save a scan and also set the rating scale."""
    lams = tuple(dict.fromkeys(map(float, lams)))
    _check_shrinkages(lams)
    totals = totals or ItemTotals.of(train)
    if len(lams) > _MAX_STORED_SHRINKAGES and estimate_table_bytes(
        totals.n_rows, 1
    ) > get_broadcast_threshold(train.sparkSession):
        return BiasGrid(totals, train, lams)
    users = stage(totals.user_effects(train, lams))
    return BiasGrid(totals, train, lams, users, users.count())


def fit(
    train: DataFrame,
    lam: float = DEFAULT_SHRINKAGE,
    c: float = DEFAULT_INTERACTION_WEIGHT,
    scale: RatingScale = RATING_SCALE,
) -> BiasModel:
    """Fit a single bias model whose predictions are clamped to `scale`."""
    return fit_bias_grid(train, [lam], ItemTotals.of(train, scale=scale)).model(
        float(lam), c
    )
