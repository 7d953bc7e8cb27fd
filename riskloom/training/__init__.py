"""Distributed training, cross-validation and hyperparameter search for the five model families."""
