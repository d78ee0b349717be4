"""Structured Streaming jobs that keep ledger tables current as exports arrive."""
