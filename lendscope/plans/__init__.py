"""Reports and checks: each function takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is a folder holding ``loan_records``, ``institutions`` and
``filing_batches`` as Parquet. The DataFrame-level function behind each one
is exposed as well, so the same logic runs on any DataFrame with the
disclosure columns.
"""
