"""Column expressions that use only Spark built-in functions, so none starts a Python worker.

Most accept column names or SQL expressions and build the formula as a SQL string,
which takes one JVM call instead of one per operator.
"""
