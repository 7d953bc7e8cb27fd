"""WARC utilities: building records, recompressing and indexing archives for random access, and indexed reads."""
