"""Column expressions for the parsing, validation and formatting rules.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so the rules run inside whole-stage code generation on the JVM
and work the same in batch and streaming plans.
"""
