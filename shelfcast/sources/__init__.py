"""Readers and writers at the file boundary."""
