"""End-to-end workflows that start from empty stores."""

from __future__ import annotations

from dataclasses import astuple, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType

from featureloom import schemas
from featureloom.jobs import training, workflows
from featureloom.operators.rows import create_literal_df
from featureloom.queries.workspace import log, create_scratch_stores
from featureloom.sources.datasets import load
from featureloom.sources.topics import FileTopic


def publish_consume_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and ingest application events, materialize features and return the snapshot history."""
    stores = create_scratch_stores(spark, data_dir)
    events_df = load(spark, data_dir, "app_events")
    log.info(
        "%s",
        workflows.run_pipeline(events_df, FileTopic(stores.root / "topic"), stores),
    )
    return stores.history.stored().select(*schemas.SNAPSHOT_SCHEMA.names)


def rebuild_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all stores using only the topic and return the exported training set."""
    stores = create_scratch_stores(spark, data_dir)
    log.info("%s", workflows.rebuild(load(spark, data_dir, "event_messages"), stores))
    return training.read_latest(stores.training_set)


def bootstrap_stores(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Bootstrap the stores from application events ``runs`` times and return the counts for each run."""
    stores = create_scratch_stores(spark, data_dir)
    events_df = load(spark, data_dir, "app_events")
    rows = [
        (run_index + 1, *astuple(workflows.bootstrap(events_df, stores)))
        for run_index in range(runs)
    ]
    count_fields = {
        field.name: schemas.COUNT for field in fields(workflows.BootstrapResult)
    }
    return create_literal_df(
        spark, rows, schemas.build_schema(run_number=IntegerType(), **count_fields)
    )
