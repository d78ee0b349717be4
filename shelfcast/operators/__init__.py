"""Relational building blocks; each takes and returns DataFrames and never collects rows."""
