"""Test data reuse and checkpointing across hyperparameter search trials."""

import pytest

from riskloom.training import validation
from riskloom.training.dataset import FitSpec
from riskloom.training.families import get_family


def test_trial_aucs_are_computed_without_checkpointing_scores(data, monkeypatch):
    family = get_family("logistic")
    fit_specs = [FitSpec(family.params({"c": c, "penalty": "l1"})) for c in (1e-9, 1.0)]
    _, expected = validation.fit_and_evaluate(data, family, fit_specs)
    monkeypatch.setattr(
        validation, "checkpoint", lambda df: pytest.fail("the scores were stored")
    )
    assert list(validation.iter_completed_aucs(data, family, fit_specs)) == [
        dict(enumerate(expected))
    ]
