"""Predefined queries over a folder of tables.

Every query is a function of ``(spark, folder)`` that returns a DataFrame. Queries expressible in plain SQL
have a DuckDB equivalent in the matching ``*_sql`` module, and the tests compare the two.
Queries that write output use a new folder under ``spark.checkpoint.dir``.
"""
