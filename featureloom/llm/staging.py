"""Staging for intermediate tables that use disk space only while they are needed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from featureloom.session import configured
from featureloom.sources.files import Location
from featureloom.sources.scratch import staged

# Without this setting, shuffle files remain until the JVM garbage-collects the plan that wrote them.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stage(df: DataFrame, staging_dir: Location | None = None) -> DataFrame:
    """Write ``df`` to shared scratch storage, clean up its shuffle files and read it back.

    The table exists as long as ``staging_dir`` does, by default until the application ends.
    """
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return staged(df, staging_dir)
