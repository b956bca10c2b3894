"""Featureloom: a feature store for clickstream events, built on PySpark.

``plans`` contains the logic as ``DataFrame -> DataFrame`` transformations. ``jobs`` and ``streaming`` run
them against the tables in ``sources``, and ``queries`` exposes each result as a named query that can be
run over a directory of Parquet tables.
"""

__version__ = "0.1.0"
