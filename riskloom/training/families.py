"""The five built-in model families, with their fit functions, default hyperparameters and search spaces."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame

from riskloom.training.boosting.fitting import boosted_aucs, fit_boosters
from riskloom.training.boosting.params import BoostingParams
from riskloom.training.dataset import FitSpec, FitResult, TrainingSet
from riskloom.training.forest import ForestParams, fit_forests, score_forests
from riskloom.training.logistic import LogisticParams, fit_logistic
from riskloom.training.network import NetworkParams, fit_networks
from riskloom.training.spaces import (
    Choice,
    FloatRange,
    SizeListRange,
    SearchSpace,
    IntRange,
)


@dataclass(frozen=True)
class ModelFamily:
    """A model type with its fit function, default hyperparameters and search space.

    ``in_folds`` and ``in_search`` override the default limits during cross-validation and hyperparameter search.
    A search batches ``trials_per_scan`` trials together; use more when a scan's startup overhead dominates its cost.
    ``score_held_out`` is for families whose models may be too large to keep in memory just to compute an AUC.
    ``stream_aucs`` is for families whose fits compute their own held-out AUC and finish at very different times.
    """

    name: str
    fit: Callable[[TrainingSet, Sequence[FitSpec]], list[FitResult]]
    defaults: Any
    space: SearchSpace
    in_folds: Mapping[str, Any] = field(default_factory=dict)
    in_search: Mapping[str, Any] = field(default_factory=dict)
    trials_per_scan: int = 5
    score_held_out: Callable[[TrainingSet, Sequence[FitSpec]], DataFrame] | None = None
    stream_aucs: (
        Callable[[TrainingSet, Sequence[FitSpec]], Iterator[dict[int, float | None]]]
        | None
    ) = None

    def params(self, *overrides: Mapping[str, Any] | None) -> Any:
        """Return the default parameters with ``overrides`` applied in order."""
        return replace(
            self.defaults,
            **{k: v for override in overrides for k, v in (override or {}).items()},
        )


_BOOSTING_CV_LIMITS = {"max_rounds": 300, "patience": 30}
_BOOSTING_SEARCH_LIMITS = {"max_rounds": 1000, "patience": 50}

_FAMILIES = (
    ModelFamily(
        "logistic",
        fit_logistic,
        LogisticParams(),
        space={"c": FloatRange(1e-4, 100, log=True), "penalty": Choice(("l1", "l2"))},
        in_search={"max_iterations": 1000},
        trials_per_scan=10,
    ),
    ModelFamily(
        "forest",
        fit_forests,
        ForestParams(),
        space={
            "trees": IntRange(50, 500),
            "max_depth": IntRange(3, 20),
            "min_split": IntRange(2, 20),
            "min_leaf": IntRange(1, 10),
            "max_features": Choice(("sqrt", "log2", "all")),
        },
        trials_per_scan=1,
        score_held_out=score_forests,
    ),
    ModelFamily(
        "boost_leaf",
        fit_boosters,
        BoostingParams(),
        space={
            "leaves": IntRange(20, 100),
            "learning_rate": FloatRange(0.01, 0.3, log=True),
            "feature_share": FloatRange(0.5, 1),
            "row_share": FloatRange(0.5, 1),
            "redraw_period": IntRange(1, 10),
            "min_leaf": IntRange(10, 100),
        },
        in_folds=_BOOSTING_CV_LIMITS,
        in_search=_BOOSTING_SEARCH_LIMITS,
        trials_per_scan=10,
        stream_aucs=boosted_aucs,
    ),
    ModelFamily(
        "boost_weighted",
        fit_boosters,
        BoostingParams(
            leaves=None,
            max_depth=6,
            feature_share=0.8,
            redraw_period=1,
            min_leaf=1,
            min_child_weight=1,
            l2=1.0,
            balanced=True,
        ),
        space={
            "max_depth": IntRange(3, 10),
            "learning_rate": FloatRange(0.01, 0.3, log=True),
            "row_share": FloatRange(0.5, 1),
            "feature_share": FloatRange(0.5, 1),
            "min_child_weight": IntRange(1, 10),
            "min_gain": FloatRange(0, 5),
        },
        in_folds=_BOOSTING_CV_LIMITS,
        in_search=_BOOSTING_SEARCH_LIMITS,
        trials_per_scan=10,
        stream_aucs=boosted_aucs,
    ),
    ModelFamily(
        "mlp",
        fit_networks,
        NetworkParams(),
        space={
            "layers": SizeListRange(count=IntRange(1, 3), size=IntRange(32, 256)),
            "activation": Choice(("relu", "tanh")),
            "l2": FloatRange(1e-5, 1e-2, log=True),
            "learning_rate": FloatRange(1e-4, 1e-2, log=True),
        },
        in_search={"max_epochs": 500},
    ),
)


def get_family(name: str) -> ModelFamily:
    """Look up a model family by name. Raises ``ValueError`` if the name is unknown."""
    for family in _FAMILIES:
        if family.name == name:
            return family
    raise ValueError(
        f"unknown model family {name!r}; use one of {[family.name for family in _FAMILIES]}"
    )
