"""Whole jobs over a folder of tables. Each public job takes ``(spark, tables_dir)``."""
