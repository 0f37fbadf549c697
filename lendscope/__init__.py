"""lendscope: Spark-native analytics over mortgage-disclosure loan registers.

The package is a set of DataFrame-in, DataFrame-out functions:

* ``lendscope.sources``   typed reads, ingestion with quarantine, JSON export
* ``lendscope.functions`` column expressions (lenient numbers, rounding, dates)
* ``lendscope.operators`` reusable relational building blocks (enrichment join,
  decile bins, shares, top-k, outlier rules, duplicate keys, current register)
* ``lendscope.plans``     the reports and checks, each a function of
  ``(spark, base_dir)`` that reads the tables and returns a DataFrame
* ``lendscope.streaming`` Structured Streaming versions of the arrival-driven jobs
"""

__version__ = "0.1.0"
