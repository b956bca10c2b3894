"""Heavy-hitter detection on a stream, using a frequent-items sketch with a fixed number of counters.

Each task builds a partial sketch of its own rows and only the sketches are shuffled, so no stage keeps a
count for every entity. A two-level merge combines them into a single sketch, which is the job's state.
With ``k`` counters, an estimate never undercounts and overcounts by at most ``3 / k`` of all events,
regardless of arrival order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom import schemas
from featureloom.operators.rows import union_by_name
from featureloom.sources.files import Location
from featureloom.sources.table import BatchId, TableSpec, Table
from featureloom.streaming.runner import StreamRun

_MERGE_PARTITIONS = 32


def track_hot_entities(
    events_df: DataFrame,
    target: Location,
    run: StreamRun,
    share: float = 0.005,
    counters: int = 6000,
) -> DataFrame:
    """Maintain the sketch at ``target`` and return the entities estimated to have at least ``share`` of all events."""
    error_bound = 3 / counters
    if error_bound > share / 2:
        raise ValueError(
            f"{counters} counters are too few to detect a share of {share}"
        )
    max_hot_entities = math.ceil(1 / (share - error_bound))
    partial_aggs = [
        F.expr(f"approx_top_k_accumulate(entity_id, {counters}) AS state"),
        F.expr("count(*) AS total_events"),
    ]
    merge_aggs = [
        F.expr(f"approx_top_k_combine(state, {counters}) AS state"),
        F.expr("sum(total_events) AS total_events"),
    ]
    sketch_table = Table(
        target, TableSpec(schemas.build_schema(events_df.agg(*partial_aggs).schema))
    )

    def update_sketch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if not batch_df.isEmpty():
            partial_sketches_df = (
                batch_df.withColumn(
                    "merger", F.spark_partition_id() % _MERGE_PARTITIONS
                )
                .groupBy("merger")
                .agg(*partial_aggs)
            )
            sketch_table.overwrite(
                union_by_name(sketch_table.stored(), partial_sketches_df).agg(
                    *merge_aggs
                ),
                batch_id,
            )

    run.for_each_batch(events_df.filter("entity_id IS NOT NULL"), update_sketch)
    top_k = F.expr(f"approx_top_k_estimate(state, {max_hot_entities})")
    estimates_df = sketch_table.stored().select(
        F.inline(top_k).alias("entity_id", "estimated_events"), "total_events"
    )
    return estimates_df.filter(
        F.col("estimated_events") / F.col("total_events") >= share
    )
