"""Scalar expression builders that use only built-in Spark functions.

Each builder takes and returns Spark SQL strings, so the same rule works in ``selectExpr``, ``where``, ``F.expr`` and
``spark.sql``, and applying a rule to all 27 columns takes a few JVM calls instead of thousands.
"""
