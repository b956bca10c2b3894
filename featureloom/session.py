"""Spark session setup for this library. To use an existing session, pass it to :func:`configure_session`."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The jobs generate more distinct classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Limit Arrow batches by row count only. A byte limit forces a size check after every row.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("featureloom").config(
        map={**_DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return configure_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Allow duplicate JSON keys in variants, keeping the last value. Spark otherwise treats them as invalid."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Override session configuration within a ``with`` block and restore the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
