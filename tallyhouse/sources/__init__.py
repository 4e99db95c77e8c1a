"""Data sources: Parquet tables, folders of text files and synthetic data generators."""
