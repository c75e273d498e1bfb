"""Readers and writers: Parquet tables, flight CSV files, passenger CSV."""
