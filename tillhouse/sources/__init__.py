"""Data sources: the landing folder, Parquet tables and their catalog entries."""
