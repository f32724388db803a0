"""Shared utilities: session configuration, scratch directory, file I/O and literal DataFrames."""
