"""Storage for job outputs: working directories, Parquet tables and the warehouse layout."""
