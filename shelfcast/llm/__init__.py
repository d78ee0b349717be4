"""Preparation of text for language-model training: one module per operator, each on plain DataFrames."""
