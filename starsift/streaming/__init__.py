"""Structured Streaming versions of the jobs, which incrementally update tables in a ``Store``.

Each takes a streaming DataFrame and returns the started query. Without an ``interval``, the query
processes the available data and stops. Restarting it on the same store resumes from its checkpoint.
"""
