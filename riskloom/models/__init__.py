"""Fitted models, model serialisation and batch scoring."""
