"""Transformations for DataFrames and ordered series."""
