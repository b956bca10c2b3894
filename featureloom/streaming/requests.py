"""Streaming jobs that serve lookup requests and label them with subsequent purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom import schemas
from featureloom.operators.rows import union_by_name
from featureloom.operators.skew import salted_lookup_join
from featureloom.plans import serving
from featureloom.plans.features import filter_attributable, is_event_type
from featureloom.plans.training import with_forward_labels
from featureloom.schemas import COUNT, NUMBER, PURCHASE, TEXT, TIME
from featureloom.sources.files import Location
from featureloom.sources.scratch import create_scratch_dir, staged, temporary_dir
from featureloom.sources.table import BatchId, DatePartitioning, TableSpec, Table
from featureloom.streaming.rolling_features import ENTITY_PARTITIONING
from featureloom.streaming.runner import StreamRun

_RESPONSES_SPEC = TableSpec(
    schemas.build_schema(
        schemas.LOOKUP_REQUEST_SCHEMA,
        schemas.build_schema(source=TEXT),
        schemas.SNAPSHOT_SCHEMA,
    )
)
_SERVED_VALUES_SPEC = TableSpec(
    schemas.build_schema(schemas.SNAPSHOT_SCHEMA, source=TEXT),
    ["entity_id"],
    parts=ENTITY_PARTITIONING,
)
_SEEN_PARTITIONING = DatePartitioning("event_date", "event_ts")
# Requests and purchases share one state table; request rows have a non-null ``request_id``.
_SEEN_SPEC = TableSpec(
    schemas.build_schema(
        entity_id=TEXT, event_ts=TIME, request_id=COUNT, event_type=TEXT, price=NUMBER
    ),
    parts=_SEEN_PARTITIONING,
    cluster=["event_ts"],
)
_LABELS_SPEC = TableSpec(
    schemas.build_schema(
        schemas.LOOKUP_REQUEST_SCHEMA,
        purchases=COUNT,
        purchase_value=NUMBER,
        first_purchase_ts=TIME,
    ),
    key=["request_id"],
)


class ServedValues(Table):
    """A write-once lookup table of the features served for each entity, bucketed by entity."""

    def __init__(self, location: Location, served_df: DataFrame) -> None:
        super().__init__(location, _SERVED_VALUES_SPEC)
        self.overwrite(served_df)
        self._rows = self.current()

    def answer(self, requests_df: DataFrame, staging_dir: Location) -> DataFrame:
        """Look up features, reading only the requested entities' buckets. ``staging_dir`` must outlive the result."""
        entities_df = staged(serving.get_requested_entities(requests_df), staging_dir)
        features_df = self._rows.filter(ENTITY_PARTITIONING.holding(entities_df)).join(
            entities_df, "entity_id", "semi"
        )
        return serving.answer(requests_df, features_df)


def serve_requests(
    requests_df: DataFrame, served_df: DataFrame, target: Location, run: StreamRun
) -> DataFrame:
    """Write each request with its response to ``target`` exactly once, and return all responses.

    ``served_df`` comes from ``serving.resolve_served_features``. It is materialised once and used for the whole run.
    """
    responses_table = Table(target / "answers", _RESPONSES_SPEC)
    served_values = ServedValues(create_scratch_dir(target.spark, "served"), served_df)

    def serve_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with temporary_dir(target.spark, "lookups") as staging_dir:
            responses_table.append(
                served_values.answer(batch_df, staging_dir), batch_id
            )

    run.for_each_batch(requests_df, serve_batch)
    return responses_table.stored()


def _recompute_labels(
    batch_df: DataFrame, state_df: DataFrame, staging_dir: Location
) -> DataFrame:
    """Compute labels for the requests in ``batch_df`` and for existing requests that its purchases may affect.

    These requests fall on the batch's event dates or the day before, and their purchases up to a day later.
    """
    batch_days = batch_df.agg(
        F.collect_set(F.unix_date(F.col("event_ts").cast("date")))
    ).collect()[0][0]

    def build_date_filter(*day_offsets: int) -> Column:
        return F.unix_date(_SEEN_PARTITIONING.column).isin(
            sorted({day + offset for day in batch_days for offset in day_offsets})
        )

    entities_df = staged(batch_df.select("entity_id").distinct(), staging_dir)
    entity_state_df = staged(
        salted_lookup_join(
            state_df.filter(build_date_filter(-1, 0, 1)),
            entities_df,
            ["entity_id"],
            "semi",
        ),
        staging_dir,
    )
    request_rows_df = entity_state_df.filter(
        F.isnotnull("request_id") & build_date_filter(-1, 0)
    )
    affected_requests_df = request_rows_df.selectExpr(
        "request_id", "entity_id", "event_ts AS request_ts"
    )
    labelled_df = with_forward_labels(
        affected_requests_df, entity_state_df, "request_ts"
    )
    return labelled_df.withColumnRenamed("purchase_value_next_24h", "purchase_value")


def label_requests(
    requests_df: DataFrame, events_df: DataFrame, target: Location, run: StreamRun
) -> DataFrame:
    """Label each streamed request with its entity's purchases in the ``events_df`` stream over the next 24 hours.

    Labels are written immediately and upserted as purchases arrive, however late or out of order. A
    stream-stream join would require a watermark, and would pair every request of a hot entity
    with every one of its purchases.
    """
    state_table = Table(target / "state", _SEEN_SPEC)
    labels_table = Table(target / "labels", _LABELS_SPEC)
    combined_df = union_by_name(
        requests_df.withColumnRenamed("request_ts", "event_ts"),
        events_df.filter(is_event_type(PURCHASE)),
    )

    def update_labels(batch_df: DataFrame, batch_id: BatchId) -> None:
        state_table.append(batch_df, batch_id)
        with temporary_dir(target.spark, "labels") as staging_dir:
            labels_table.upsert(
                _recompute_labels(batch_df, state_table.stored(), staging_dir), batch_id
            )

    run.for_each_batch(
        filter_attributable(combined_df).select(*_SEEN_SPEC.schema.names), update_labels
    )
    return labels_table.current()
