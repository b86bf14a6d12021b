"""Readers and writers: Parquet tables, CSV files, reports and a keyed table for upserts."""
