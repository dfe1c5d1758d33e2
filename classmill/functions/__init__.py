"""Spark SQL expression builders.

Each builder takes and returns SQL strings, so an expression with hundreds of terms is sent to the
JVM in one call and can be used in ``selectExpr``, in ``where`` or inside a SQL lambda.
"""
