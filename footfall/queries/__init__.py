"""Predefined queries over a directory containing the standard tables.

Each query takes ``(spark, folder)`` and returns a DataFrame. If a query can be expressed in SQL, the
equivalent DuckDB statement is defined next to it as a constant and the tests compare their results.
"""
