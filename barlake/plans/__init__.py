"""Batch jobs: each takes (spark, data_dir) with the landed tables and returns a DataFrame."""
