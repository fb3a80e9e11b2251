"""Scalar SQL expression builders.

Every function takes and returns Spark SQL expression strings, for use in ``selectExpr``, ``where`` or ``expr``.
They use only built-in functions, so evaluation stays in the JVM, and none depends on the session time zone.
"""
