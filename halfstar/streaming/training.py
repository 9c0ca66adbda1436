"""Incremental pipeline from raw rating lines, on any rating scale, to a tuned and saved bias model.

Each run reads the input that arrived since the previous run. It appends invalid lines to `rejected`,
with a reason, and upserts the latest rating per user and item into `ratings`. It then tunes the shrinkage
by cross-validation, writes `lam_curve`, and saves the fitted model as the next version of `model`. Training
is skipped if no rating changed, and an interrupted run is resumed by the next one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from halfstar.functions.formula import double
from halfstar.functions.ratings import USER_ITEM_KEY
from halfstar.models.bias import fit
from halfstar.models.resampling import cross_validate
from halfstar.models.store import ModelStore
from halfstar.operators.joins import Keyed, sharing_hot_keys
from halfstar.settings import RATING_SCALE, SHRINKAGE_GRID, RatingScale
from halfstar.sources.lines import validate_ratings
from halfstar.sources.listing import Listing
from halfstar.sources.outputs import Output, VersionLog
from halfstar.sources.scratch import scratch_scope, stage
from halfstar.sources.tables import RATING_SCHEMA
from halfstar.sources.text_files import is_metadata_path, read_text_listing
from halfstar.streaming.files import for_each_file_batch
from halfstar.streaming.runner import for_each_batch
from halfstar.streaming.tables import StreamTable


class _TrainingState:
    """The tables of one output folder. Keeps the latest rating per user and item by `ts` (nulls lowest), then `order`."""

    def __init__(
        self,
        out: Output,
        scale: RatingScale,
        lam_grid: Sequence[float],
        order: Sequence[str],
    ) -> None:
        if not (lam_grid and scale[0] < scale[1]):
            raise ValueError(
                f"need a grid with values and a scale from low to high, got {lam_grid} and {scale}"
            )
        config_log = VersionLog(out.spark, out.path("terms"))
        config = {"scale": [*scale], "order": [*order]}
        if not config_log.count():
            config_log.commit(**config)
        if config_log.latest_notes() != config:
            raise ValueError(
                f"the lines in {out.folder} were read with {config_log.latest_notes()}; use a new output folder"
            )
        self._out = out
        self._scale = scale
        self._lam_grid = [*map(float, lam_grid)]
        self._order = order
        self._ratings = StreamTable(out, "ratings", USER_ITEM_KEY)
        self._rejected = StreamTable(out, "rejected")

    def take(self, lines: DataFrame, batch_id: int) -> None:
        """Validate a micro-batch, append the rejected lines, and upsert only new or changed ratings."""
        validated_df = stage(validate_ratings(lines, self._scale))
        reason = col("reason")
        self._rejected.write(
            validated_df.where(reason.isNotNull()).select(*lines.columns, reason),
            batch_id,
        )

        rating_struct = struct("ts", *self._order, "rating")
        latest_df = stage(
            validated_df.where(reason.isNull())
            .groupBy(*USER_ITEM_KEY)
            .agg(F.max(rating_struct).alias("new"))
        )
        if self._ratings.exists():
            existing_df = self._ratings.read(
                only=Keyed(latest_df.select(*USER_ITEM_KEY), *USER_ITEM_KEY)
            ).select(*USER_ITEM_KEY, rating_struct.alias("old"))
            latest_df = stage(
                latest_df.join(existing_df, [*USER_ITEM_KEY], "left").where(
                    "old IS NULL OR new > old"
                )
            )
        if not latest_df.isEmpty():
            self._ratings.write(latest_df.select(*USER_ITEM_KEY, "new.*"), batch_id)

    def train(self) -> DataFrame:
        """Retrain the model if it is stale, and return its effects with `mu`, `lam` and `cv_rmse`."""
        out = self._out
        store = ModelStore(self._out.spark, self._out.path("model"))
        trained_on = {
            "ratings_version": out.table("ratings").count(),
            "lam_grid": self._lam_grid,
        }
        if store.latest_notes().get("trained_on") != trained_on:
            with scratch_scope(out.spark):
                ratings = stage(self._ratings.reader(RATING_SCHEMA)())
                with sharing_hot_keys(ratings):
                    cv_curve = cross_validate(ratings, lams=self._lam_grid)
                    model = fit(ratings, cv_curve.best, scale=self._scale)
                out.write(lam_curve=cv_curve.frame(out.spark))
                store.save(
                    model, cv_rmse=cv_curve.scores[cv_curve.best], trained_on=trained_on
                )
        model = store.load()
        model_stats = {
            "mu": model.mu,
            "lam": model.lam,
            "cv_rmse": store.latest_notes()["cv_rmse"],
        }
        return model.effects().withColumns(
            {name: double(value) for name, value in model_stats.items()}
        )


def train_on_line_stream(
    lines: DataFrame,
    out: Output,
    scale: RatingScale = RATING_SCALE,
    lam_grid: Sequence[float] = SHRINKAGE_GRID,
) -> DataFrame:
    """Train on a stream with `line` and `line_id` columns. Ties on `ts` are broken by the highest `line_id`."""
    state = _TrainingState(out, scale, lam_grid, order=["line_id"])
    for_each_batch(lines, state.take, out, "lines", interval=None).awaitTermination()
    return state.train()


def train_on_file_stream(
    folder: str,
    out: Output,
    scale: RatingScale = RATING_SCALE,
    lam_grid: Sequence[float] = SHRINKAGE_GRID,
) -> DataFrame:
    """Train on new '::'-delimited files anywhere under a folder, skipping metadata files, and log each in `files`.

    Ties on `ts` are broken by the greatest file path, then by the last line in the file.
    """
    state = _TrainingState(out, scale, lam_grid, order=["file_name", "position"])
    file_log = StreamTable(out, "files")

    def process_file_batch(files: Listing, batch_id: int) -> None:
        text = read_text_listing(files)
        state.take(text.lines, batch_id)
        file_log.write(text.files, batch_id)

    for_each_file_batch(
        folder, ~is_metadata_path(), process_file_batch, out, "files"
    ).awaitTermination()
    return state.train()
