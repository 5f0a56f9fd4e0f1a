"""Readers for snapshot files, airport lists, Parquet inputs and the relational database."""
