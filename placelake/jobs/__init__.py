"""Batch jobs that take input DataFrames and write lake tables."""
