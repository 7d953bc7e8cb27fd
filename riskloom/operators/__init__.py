"""DataFrame operators: storage-agnostic transformations that take and return DataFrames."""
