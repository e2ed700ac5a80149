"""Readers and writers: Parquet tables, CSV files, HTML pages, workbooks and versioned output directories."""
