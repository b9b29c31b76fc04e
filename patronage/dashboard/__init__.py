"""Datasets for the six dashboard pages. Each dataset is built from a single Gold table."""
