"""Exact frequent-phrase counting and collocation ranking for text corpora."""
