"""End-to-end queries. Each takes ``(spark, data)`` and returns a DataFrame."""
