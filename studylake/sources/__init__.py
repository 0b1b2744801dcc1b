"""Readers for CSV exports, registry API pages, databases and folders of Parquet tables."""
