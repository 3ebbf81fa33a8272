"""Spark SQL expression builders.

Each takes and returns SQL strings, for use in ``selectExpr``, ``where`` or ``spark.sql``.
"""
