"""Readers and writers: Parquet inputs, CSV files, catalog tables and relational databases."""
