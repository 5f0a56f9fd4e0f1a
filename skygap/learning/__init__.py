"""Spark ML models and statistical tables fitted to encounters and tracks."""
