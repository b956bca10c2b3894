"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from featureloom.sources.files import Location


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="featureloom-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> Location:
    """Create an empty directory that is kept until the application exits."""
    return Location(spark, _get_scratch_root(spark)).temporary_child(label)


def temporary_dir(spark: SparkSession, label: str) -> AbstractContextManager[Location]:
    """Return a context manager for a new, empty directory that is deleted on exit."""
    return Location(spark, _get_scratch_root(spark)).borrowed_child(label)


def staged(df: DataFrame, parent_dir: Location | None = None) -> DataFrame:
    """Truncate the lineage of ``df`` by writing it to scratch storage and reading it back.

    The result survives executor loss and gives Spark accurate size statistics for join planning. It
    stays readable as long as ``parent_dir`` exists, by default until the application exits.
    """
    staging_dir = (
        parent_dir / f"stage-{uuid.uuid4().hex}"
        if parent_dir
        else create_scratch_dir(df.sparkSession, "stage")
    )
    df.write.mode("append").parquet(staging_dir.path)
    return df.sparkSession.read.schema(df.schema).parquet(staging_dir.path)
