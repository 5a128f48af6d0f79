"""Whole jobs. Each public job takes ``(spark, root)``, where ``root`` is the folder holding the
input tables as ``<name>.parquet``, and returns its result as a DataFrame."""
