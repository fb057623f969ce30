"""Spark-native preparation, validation and evaluation of labelled census-style tables.

The package is organised by what a data team runs:

* ``sources``   -- reading the raw tables with fixed schemas, writing zones and reports;
* ``functions`` -- column expressions (label normalisation, sentinels, UTC calendar parts);
* ``operators`` -- DataFrame-to-DataFrame building blocks (contracts, profiling, cleaning,
  splitting, feature transforms, models, metrics, gates, drift);
* ``plans``     -- whole jobs over a folder of tables, each a function of
  ``(spark, tables_dir)`` returning a DataFrame;
* ``streaming`` -- Structured Streaming versions of ingest and monitoring jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
