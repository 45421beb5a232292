"""Spark SQL expression builders. All expressions use built-in functions and run in the JVM."""
