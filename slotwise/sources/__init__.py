"""Readers and writers: Parquet tables, positional CSV, raw text lines and JSON."""
