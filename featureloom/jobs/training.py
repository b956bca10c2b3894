"""Export training sets."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from featureloom import schemas
from featureloom.plans import training
from featureloom.sources.exports import read_csv, write_csv, write_parquet
from featureloom.sources.files import Location


@dataclass(frozen=True)
class Export:
    """Path and statistics of an exported training set, computed from the written files."""

    path: str
    rows: int
    positive_labels: int
    label_rate: float
    as_of_ts: datetime | None


def read_latest(target: Location) -> DataFrame:
    """Read the training set written by :func:`export_latest`."""
    return read_csv(target, schemas.TRAINING_ROW_SCHEMA)


def export_latest(history: DataFrame, events: DataFrame, target: Location) -> Export:
    """Overwrite ``target`` with the latest snapshots and their labels as CSV, sorted by entity."""
    write_csv(
        training.build_latest_training_set(history, events).orderBy("entity_id"), target
    )
    return Export(
        target.path, *training.summarize_training_set(read_latest(target)).collect()[0]
    )


def export_point_in_time(
    requests: DataFrame, history: DataFrame, events: DataFrame, target: Location
) -> Export:
    """Overwrite ``target`` with the point-in-time correct training set for ``requests`` as Parquet."""
    training_set = write_parquet(
        training.build_request_training_set(requests, history, events), target
    )
    return Export(
        target.path,
        *training.summarize_training_set(training_set, "purchased_next_24h").collect()[
            0
        ],
    )
