"""Readers and writers: Parquet tables, the raw pipe-delimited feed, CSV report files and framed messages."""
