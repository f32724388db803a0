"""Pipelines that chain operators and models, from input tables or files to persisted results."""
