"""Scalar expression builders that use only Spark built-in functions.

They take and return Spark SQL strings for use with ``selectExpr``, ``where`` and ``F.expr``. A
predicate over 25 columns therefore needs one JVM call rather than a thousand, and generated
documents can show the exact SQL that a rule executes.
"""
