"""Structured Streaming jobs.

Each job takes a streaming DataFrame, an output location and a ``StreamConfig``, and returns
the started query. A job restarted with the same config resumes from its checkpoint.
"""
