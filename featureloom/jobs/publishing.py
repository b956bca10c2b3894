"""Producer jobs that archive application events and publish them to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame

from featureloom.jobs.parallel import run_concurrently
from featureloom.operators.rows import cached
from featureloom.plans import app_events
from featureloom.sources.exports import read_jsonl_with_raw_lines, write_jsonl
from featureloom.sources.files import Location
from featureloom.sources.topics import Topic


def write_archive(events: DataFrame, archive: Location) -> None:
    """Overwrite ``archive`` with the application ``events`` as JSON Lines, one nested event per line."""
    write_jsonl(app_events.to_documents(events).drop("emit_seq"), archive)


def read_archive(archive: Location) -> DataFrame:
    """Read and flatten the archived events, keeping invalid rows and duplicates."""
    return app_events.flatten_documents(
        read_jsonl_with_raw_lines(archive, app_events.DOCUMENT_SCHEMA)
    )


def publish(events: DataFrame, topic: Topic, archive: Location) -> int:
    """Archive application ``events``, publish them keyed by entity, and return the event count."""
    with cached(app_events.to_documents(events)) as documents:
        count = documents.count()
        run_concurrently(
            events.sparkSession,
            lambda: write_jsonl(documents.drop("emit_seq"), archive),
            lambda: topic.publish(app_events.to_messages(documents)),
        )
    return count
