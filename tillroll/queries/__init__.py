"""Predefined queries with the signature ``(spark, data_dir) -> DataFrame``.

``data_dir`` contains the Parquet tables described in :mod:`tillroll.sources.tables`. Monetary
values are exact decimals until the final cast to double. Each ``*_SQL`` constant is the DuckDB
equivalent of the query above it; the tests compare their results.
"""
