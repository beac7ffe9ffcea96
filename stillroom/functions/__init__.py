"""Column expressions that use only Spark's built-in functions.

Each function takes SQL expressions (usually column names) and returns one for use in ``selectExpr``, ``where`` or
``expr``. Spark parses a whole expression in one call, whereas each ``Column`` operator costs a JVM round trip.
"""
