"""Builders for scalar and aggregate Spark SQL expression strings.

Each function takes SQL expressions (usually column names) and returns one, for use in ``selectExpr``,
``where`` or ``pyspark.sql.functions.expr``. Strings keep the formulas readable and need one JVM call per
column rather than one per operator, which matters for a projection of two hundred features.
"""
