"""Batch jobs that update stored tables. Each takes input DataFrames and a target warehouse."""
