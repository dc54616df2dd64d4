"""Readers for the raw inputs: Parquet tables, CSV, ZIP archives, workbooks, feed pages and web pages."""
