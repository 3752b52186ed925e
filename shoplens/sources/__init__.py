"""Readers and writers: raw CSV, Parquet tables, serving exports and reports."""
