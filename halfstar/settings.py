"""Default parameters of the rating study."""

from dataclasses import dataclass
from fractions import Fraction

# The (minimum, maximum) rating.
RatingScale = tuple[float, float]


def grid_in_tenths(first: int, last: int) -> tuple[float, ...]:
    """Return the grid first/10, ..., last/10. Integer steps avoid accumulating floating-point error."""
    return tuple(tenths / 10 for tenths in range(first, last + 1))


@dataclass(frozen=True)
class Draw:
    """A seeded holdout split, where `share` is the fraction of rows to hold out.

    `share` is an exact Fraction because split sizes are rounded up, and in floating point
    ceil(100 * 0.07) is 8.
    """

    share: Fraction
    seed: int

    def __post_init__(self) -> None:
        if not isinstance(self.share, Fraction) or not 0 < self.share <= 1:
            raise ValueError(
                f"share must be a Fraction above 0 and at most 1, got {self.share!r}"
            )


# Study parameters: rating scale, holdout splits, hyperparameters, search grids and report sizes.
RATING_SCALE = (0.0, 5.0)
VALIDATION_HOLDOUT = Draw(Fraction(1, 10), seed=1)
TEST_HOLDOUT = Draw(Fraction(1, 5), seed=2020)
NO_SHRINKAGE = 0.0
DEFAULT_SHRINKAGE = 4.0
DEFAULT_INTERACTION_WEIGHT = -0.3
SHRINKAGE_GRID = grid_in_tenths(30, 60)
INTERACTION_GRID = grid_in_tenths(-10, 10)
WIDE_SHRINKAGE_GRID = (0.5, 1.0, 2.0, 4.0, 8.0, 16.0)
POPULARITY_THRESHOLD = 2000
MIN_RATINGS = 20
SAMPLE_SIZE = 1000
TOP_K = 10

# Random seed for sampling, resampling and vector initialization.
SEED = 7


@dataclass(frozen=True)
class StudySettings:
    """The settings that, together with the input ratings, fully determine a study's results."""

    validation_draw: Draw = VALIDATION_HOLDOUT
    test_draw: Draw = TEST_HOLDOUT
    untuned_lam: float = DEFAULT_SHRINKAGE
    lam_grid: tuple[float, ...] = SHRINKAGE_GRID
    c_grid: tuple[float, ...] = INTERACTION_GRID
    scale: RatingScale = RATING_SCALE

    def __post_init__(self) -> None:
        if not (self.lam_grid and self.c_grid and self.scale[0] < self.scale[1]):
            raise ValueError(
                f"need two grids with values and a scale from low to high, got {self}"
            )


@dataclass(frozen=True)
class RatingColumns:
    """Column name mapping for a caller's ratings table. An empty `ts` means it has no timestamp column."""

    user_id: str = "user_id"
    item_id: str = "item_id"
    rating: str = "rating"
    ts: str = "ts"


DEFAULT_STUDY = StudySettings()
