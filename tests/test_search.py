import json
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.conventions import MODEL_FAMILIES
from riskloom.runtime import map_concurrently
from riskloom.sources.tables import read_table
from riskloom.training.families import get_family
from riskloom.training.spaces import Choice, SizeListRange, decode_point
from riskloom.training.validation import fit_and_evaluate
from tests.support import records

SHORT_FIT_SETTINGS = {
    "boost_leaf": {"max_rounds": 6},
    "boost_weighted": {"max_rounds": 6},
    "mlp": {"max_epochs": 3},
}


@given(
    st.sampled_from(MODEL_FAMILIES), st.lists(st.floats(0, 1), min_size=7, max_size=7)
)
def test_every_point_decodes_to_valid_hyperparameters_within_bounds(name, point):
    family = get_family(name)
    hyperparams = decode_point(family.space, point)
    family.params(family.in_search, hyperparams)
    for key, parameter in family.space.items():
        if isinstance(parameter, Choice):
            assert hyperparams[key] in parameter.names
        elif isinstance(parameter, SizeListRange):
            assert 1 <= len(hyperparams[key]) <= 3 and all(
                32 <= size <= 256 for size in hyperparams[key]
            )
        else:
            assert parameter.low <= hyperparams[key] <= parameter.high


def test_decodes_bounds_and_midpoint_of_every_search_space():
    learning_rates = (0.01, 0.003**0.5, 0.3)
    fractions = (0.5, 0.75, 1)
    boosting = {
        "learning_rate": learning_rates,
        "feature_share": fractions,
        "row_share": fractions,
    }
    spaces = {
        "logistic": {"c": (0.0001, 0.1, 100), "penalty": ("l1", "l2", "l2")},
        "forest": {
            "trees": (50, 275, 500),
            "max_depth": (3, 12, 20),
            "min_split": (2, 11, 20),
            "min_leaf": (1, 6, 10),
            "max_features": ("sqrt", "log2", "all"),
        },
        "boost_leaf": boosting
        | {
            "leaves": (20, 60, 100),
            "redraw_period": (1, 6, 10),
            "min_leaf": (10, 55, 100),
        },
        "boost_weighted": boosting
        | {
            "max_depth": (3, 7, 10),
            "min_child_weight": (1, 6, 10),
            "min_gain": (0, 2.5, 5),
        },
        "mlp": {
            "layers": ([32], [144, 144], [256, 256, 256]),
            "activation": ("relu", "tanh", "tanh"),
            "l2": (0.00001, 10**-3.5, 0.01),
            "learning_rate": (0.0001, 0.001, 0.01),
        },
    }
    for name, space in spaces.items():
        for index, coordinate in enumerate((0, 0.5, 1)):
            expected = {
                key: pytest.approx(values[index]) for key, values in space.items()
            }
            assert decode_point(get_family(name).space, [coordinate] * 7) == expected
