"""Shared helpers for the operators: Spark SQL expressions and vectorized array operations that run inside tasks.

Expression helpers take and return SQL strings, so they can be composed in ``selectExpr``, ``where`` and ``expr``.
"""
