"""Analytical queries on encounters, tracks and feeds, implemented as DataFrame transformations."""
