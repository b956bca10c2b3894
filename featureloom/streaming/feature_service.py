"""Long-running feature service that maintains offline and online rolling features and serves lookup requests.

Events and requests are read from a single inbox stream in arrival order. Because they share a timeline, each
request is answered immediately from exactly the events that preceded it, regardless of micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featureloom import schemas
from featureloom.operators.rows import union_by_name
from featureloom.plans.arrival_time import compute_arrival_time_features
from featureloom.plans.features import INPUT_COLUMNS, filter_attributable
from featureloom.schemas import COUNT, LOOKUP_REQUEST_SCHEMA, TEXT, TIME
from featureloom.sources.files import Location
from featureloom.sources.scratch import staged, temporary_dir
from featureloom.sources.table import BatchId, DatePartitioning, TableSpec, Table
from featureloom.streaming.rolling_features import (
    MIN_EVICTION_ROWS,
    ROLLING_FEATURES_SCHEMA,
    RollingState,
)
from featureloom.streaming.runner import StreamRun

# Only requests have a ``request_id``. Nulls sort first, so events precede requests with the same timestamp.
INBOX_SCHEMA = schemas.build_schema(
    StructType([schemas.EVENT_SCHEMA[name] for name in INPUT_COLUMNS]),
    request_id=COUNT,
    arrived_at=TIME,
)
INBOX_ORDER = ("arrived_at", "request_id")

_RESPONSE_SCHEMA = schemas.build_schema(
    LOOKUP_REQUEST_SCHEMA, schemas.build_schema(source=TEXT), ROLLING_FEATURES_SCHEMA
)


def build_inbox_rows(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Union attributable ``events`` and ``requests`` as :data:`INBOX_SCHEMA` rows, dropping any with no arrival time."""
    combined_df = union_by_name(
        filter_attributable(events).withColumnRenamed("ingested_at", "arrived_at"),
        requests.withColumnRenamed("request_ts", "arrived_at"),
    )
    return combined_df.filter("arrived_at IS NOT NULL").select(*INBOX_SCHEMA.names)


class FeatureService:
    """Maintains rolling features and lookup responses in tables under ``root``.

    Attributes:
        offline: Features of the entities updated by each micro-batch, tagged with its ``batch_number``.
        online: The latest features for each entity.
        answers: One response per request, with the features as of the request time.
    """

    def __init__(
        self, root: Location, min_eviction_rows: int = MIN_EVICTION_ROWS
    ) -> None:
        offline_schema = schemas.build_schema(
            ROLLING_FEATURES_SCHEMA, batch_number=COUNT
        )
        self.offline = Table(
            root / "offline",
            TableSpec(offline_schema, parts=DatePartitioning("as_of_date", "as_of_ts")),
        )
        self.online = Table(
            root / "online",
            TableSpec(ROLLING_FEATURES_SCHEMA, ["entity_id"], cluster=["entity_id"]),
        )
        self.answers = Table(root / "answers", TableSpec(_RESPONSE_SCHEMA))
        self._state = RollingState(
            root / "state", "ingested_at", min_eviction_rows=min_eviction_rows
        )

    def serve(self, inbox: DataFrame, run: StreamRun) -> DataFrame:
        """Process a stream of :data:`INBOX_SCHEMA` rows ordered by :data:`INBOX_ORDER` and return all responses so far."""
        run.for_each_batch(inbox, self._take)
        return self.answers.stored()

    def _take(self, batch_df: DataFrame, batch: BatchId) -> None:
        new_events = batch_df.filter("request_id IS NULL").withColumnRenamed(
            "arrived_at", "ingested_at"
        )
        new_requests = batch_df.filter("request_id IS NOT NULL").selectExpr(
            "request_id", "entity_id", "arrived_at AS request_ts"
        )
        with temporary_dir(self.answers.location.spark, "service") as scratch_dir:
            # Filters are not pushed down to a micro-batch's source, so every use of ``batch_df`` is a full scan.
            requests = staged(new_requests, scratch_dir)
            event_counts = staged(new_events.groupBy("entity_id").count(), scratch_dir)
            self._state.add(
                new_events, batch, event_counts.agg(F.sum("count")).collect()[0][0] or 0
            )
            events = self._state.of_entities(event_counts, scratch_dir, requests)
            updated_features = self._state.features(events)
            written_df = self.offline.append(
                updated_features.withColumn("batch_number", F.lit(batch.number)), batch
            )
            self.online.upsert(written_df, batch)
            requested_entity_events = events.filter("is_asked").drop(
                "is_asked", "as_of_ts"
            )
            self.answers.append(
                compute_arrival_time_features(
                    requests, requested_entity_events, scratch_dir
                ),
                batch,
            )
