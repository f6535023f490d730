"""Column-expression helpers: text repair, calendar keys and aggregate idioms.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it runs inside whole-stage code generation with no Python per row.
"""
