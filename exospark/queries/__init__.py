"""Predefined queries over a study stored as Parquet tables.

Each query takes a SparkSession and the folder containing the tables, and returns a DataFrame. Output files are written
to a new folder in the session's shared storage. The ``*_sql`` modules compute the same results in DuckDB SQL, as an
independent reference implementation for the tests.
"""
