"""CLI wrappers for the jobs. Each takes input and output paths and returns any result to display.

Bulk tables are read as Parquet. The airplane catalog, airplane images and airline profiles are
read as JSON lines. Every output path is a store.
"""
