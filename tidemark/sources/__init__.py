"""Readers and writers for tables, raw CSV files, training logs and stored results."""
