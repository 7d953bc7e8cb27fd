"""Exact self-join of documents on the Jaccard similarity of their word shingles. See :mod:`.join` for entry points."""
