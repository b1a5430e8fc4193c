"""Readers for the Parquet tables and the raw CSV exports."""
