"""Replay a stored table as a stream to process a backlog or test a change.

Rows are always rewritten in arrival order, so the source table's file layout never affects the
processing order.
"""

from __future__ import annotations

import math
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featureloom.sources.files import Location
from featureloom.sources.scratch import create_scratch_dir

# Session config key for the approximate maximum number of rows per micro-batch.
MAX_BATCH_ROWS_KEY = "spark.featureloom.maxBatchRows"

_DEFAULT_MAX_BATCH_ROWS = 50_000_000
_ROWS_PER_FILE = 250_000
# Split even small tables into multiple batches so that test runs exercise state across batches.
_MIN_BATCHES, _MIN_FILES_PER_BATCH = 3, 4


def read_file_stream(
    source_dir: Location, schema: StructType, files_per_batch: int = 200
) -> DataFrame:
    """Stream Parquet files as they arrive in ``source_dir``, oldest first."""
    return (
        source_dir.spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir.path)
    )


def write_in_order(df: DataFrame, target_dir: Location, *sort_columns: str) -> int:
    """Write ``df`` to an empty ``target_dir`` for streaming in ``sort_columns`` order; return the files per batch."""
    row_count = df.count()
    max_batch_rows = int(
        df.sparkSession.conf.get(MAX_BATCH_ROWS_KEY, str(_DEFAULT_MAX_BATCH_ROWS))
    )
    num_batches = max(_MIN_BATCHES, math.ceil(row_count / max_batch_rows))
    num_partitions = num_batches * max(
        _MIN_FILES_PER_BATCH, math.ceil(row_count / num_batches / _ROWS_PER_FILE)
    )
    # Break ties with a row hash so that rows with the same timestamp can still be split across files.
    df.repartitionByRange(
        num_partitions, *sort_columns, F.xxhash64(*df.columns)
    ).write.mode("append").parquet(target_dir.path)

    # The file source orders by modification time, but only the file names reflect the range partition order.
    part_files = target_dir.names("part-")
    now_ms = int(time.time() * 1000)
    for offset_ms, name in enumerate(reversed(part_files)):
        (target_dir / name).set_modified(now_ms - offset_ms)
    return max(1, math.ceil(len(part_files) / num_batches))


def append_in_order(df: DataFrame, target_dir: Location, *sort_columns: str) -> None:
    """Append ``df`` to ``target_dir``, publishing files in order because a stream may be reading it."""
    with target_dir.borrowed_child("_incoming") as staging_dir:
        write_in_order(df, staging_dir, *sort_columns)
        for name in staging_dir.names("part-"):
            (target_dir / name).publish(staging_dir / name)


def replay_as_stream(df: DataFrame, *sort_columns: str) -> DataFrame:
    """Replay ``df`` as a stream of evenly sized, bounded micro-batches ordered by ``sort_columns``."""
    replay_dir = create_scratch_dir(df.sparkSession, "replay")
    return read_file_stream(
        replay_dir, df.schema, write_in_order(df, replay_dir, *sort_columns)
    )
