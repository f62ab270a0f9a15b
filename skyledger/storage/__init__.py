"""Parquet storage for jobs: the shared scratch directory and tables with atomic updates."""
