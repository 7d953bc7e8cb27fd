"""Hyperparameters for gradient-boosted trees."""

from dataclasses import dataclass

from riskloom.conventions import SEED


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. Trees grow best-first, limited by ``leaves`` and ``max_depth`` where those are set.

    A leaf needs at least ``min_leaf`` rows and a Hessian sum of ``min_child_weight``; a split must reduce the loss by
    more than ``min_gain``. Features are sampled per tree, and rows are resampled every ``redraw_period`` trees. With
    ``balanced``, positive rows (defaults) are weighted by the ratio of negatives to positives. A fit stops early after
    ``patience`` trees without an improvement in held-out AUC.
    """

    leaves: int | None = 31
    max_depth: int | None = None
    learning_rate: float = 0.05
    feature_share: float = 0.9
    row_share: float = 0.8
    redraw_period: int = 5
    min_leaf: int = 20
    min_child_weight: float = 1e-3
    min_gain: float = 0.0
    l2: float = 0.0
    balanced: bool = False
    max_rounds: int = 200
    patience: int = 50
    bins: int = 32
    seed: int = SEED

    def __post_init__(self) -> None:
        if not (self.leaves or self.max_depth):
            raise ValueError(
                "set leaves or max_depth, or the histograms would grow with the data"
            )
        if min(self.redraw_period, self.min_leaf, self.max_rounds, self.patience) < 1:
            raise ValueError(
                "redraw_period, min_leaf, max_rounds and patience must be at least 1"
            )
        if not (
            0 < self.row_share <= 1
            and 0 < self.feature_share <= 1
            and self.min_gain >= 0
        ):
            raise ValueError(
                "shares must be above 0 and at most 1, and min_gain must not be negative"
            )
