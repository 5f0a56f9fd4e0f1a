"""Structured Streaming jobs.

Each job takes a source and a warehouse and returns its named stream writers without starting them. ``runner``
starts them, either to consume a live source or to replay a stored table.
"""
