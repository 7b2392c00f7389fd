"""Readers for log files, Parquet tables and relational databases."""
