"""Readers and writers for input tables, incoming CSV files, job outputs and the model store."""
