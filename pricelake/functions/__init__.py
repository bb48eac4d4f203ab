"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.  The one
exception is :func:`pricelake.functions.html.resolve_url`, an Arrow-batched
pandas UDF around the standard library's URL joining.
"""
