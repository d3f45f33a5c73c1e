"""Batch jobs: each takes its inputs as DataFrames, writes its outputs and returns its result."""
