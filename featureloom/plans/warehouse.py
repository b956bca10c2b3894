"""Export to a cloud topic and warehouse: message envelopes, row formats and table DDL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featureloom import schemas
from featureloom.functions.json_values import serialize_json
from featureloom.functions.times import format_iso
from featureloom.operators.rows import union_by_name
from featureloom.plans import app_events
from featureloom.plans.features import entity_features
from featureloom.plans.quality import REQUIRED_COLUMNS
from featureloom.settings import DEFAULT_SETTINGS, Settings

# Values of the warehouse ``source`` column, which records each row's lineage.
EVENT_SOURCE = "pubsub_dry_run"
SNAPSHOT_SOURCE = "feature_materialization_dry_run"

REQUIRED_EVENT_COLUMNS = (*REQUIRED_COLUMNS, "attributes_json")

_WAREHOUSE_TYPES = {
    schemas.TEXT: "STRING",
    schemas.COUNT: "INT64",
    schemas.NUMBER: "FLOAT64",
    schemas.TIME: "TIMESTAMP",
}


def _sorted_struct(fields: Mapping[str, Column]) -> Column:
    return F.struct(*(fields[name].alias(name) for name in sorted(fields)))


def to_envelopes(events: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Wrap each application event in a message envelope for the cloud topic, keeping ``emit_seq``.

    ``attributes`` lets subscribers filter without decoding. ``data_base64`` is the base64-encoded
    JSON of ``payload``, with keys sorted at every level so that serialization is deterministic.
    """
    details = {
        name: F.col(f"metadata.{name}")
        for name in [*schemas.EVENT_DETAILS_SCHEMA.names, "attributes"]
    }
    metadata = _sorted_struct(
        details | {"attributes_json": serialize_json(F.col("metadata.attributes"))}
    )
    header = {name: F.col(name) for name in schemas.EVENT_HEADER_SCHEMA.names}
    documents = app_events.to_documents(events).withColumn(
        "payload", _sorted_struct(header | {"metadata": metadata})
    )
    # Strip the MIME line breaks that Spark inserts into base64 output.
    encoded = F.replace(
        F.base64(serialize_json(F.col("payload")).cast("binary")), F.lit("\r\n")
    )
    return documents.select(
        "emit_seq",
        F.lit(settings.topic_path).alias("topic_path"),
        F.col("entity_id").alias("ordering_key"),
        F.col("event_id").alias("message_id"),
        F.struct(
            "entity_id", "event_type", "schema_version", "metadata.category"
        ).alias("attributes"),
        "payload",
        encoded.alias("data_base64"),
    )


def flatten_envelopes(envelopes: DataFrame) -> DataFrame:
    """Flatten :func:`to_envelopes` output into top-level columns, serializing the payload as JSON."""
    attribute_names = envelopes.schema["attributes"].dataType.names
    return envelopes.select(
        "emit_seq",
        "topic_path",
        "ordering_key",
        "message_id",
        *(
            F.col(f"attributes.{name}").alias(f"attr_{name}")
            for name in attribute_names
        ),
        serialize_json(F.col("payload")).alias("payload"),
        "data_base64",
    )


def _to_warehouse_rows(df: DataFrame, source: str) -> DataFrame:
    timestamp_cols = [
        field.name for field in df.schema if field.dataType == schemas.TIME
    ]
    return df.withColumns(
        {name: format_iso(F.col(name)) for name in timestamp_cols}
        | {"source": F.lit(source)}
    )


def to_event_rows(events: DataFrame) -> DataFrame:
    """Convert application events to warehouse rows with ISO-8601 timestamps, keeping ``emit_seq``."""
    return _to_warehouse_rows(app_events.flatten(events), EVENT_SOURCE)


def to_snapshot_rows(events: DataFrame) -> DataFrame:
    """Compute warehouse snapshot rows directly from application events, without deduplication."""
    return _to_warehouse_rows(
        entity_features(app_events.flatten_without_attributes(events)), SNAPSHOT_SOURCE
    )


def build_table_ddl(
    table: str,
    schema: StructType,
    timestamp_col: str,
    cluster_cols: Sequence[str],
    settings: Settings = DEFAULT_SETTINGS,
) -> str:
    """Build the warehouse DDL for ``schema``, partitioned by the date of ``timestamp_col``."""
    qualified_name = ".".join(
        [settings.cloud_project, settings.warehouse_dataset, table]
    )
    table_schema = schemas.build_schema(schema, source=schemas.TEXT)
    column_defs = ",\n".join(
        f"  {field.name} {_WAREHOUSE_TYPES[field.dataType]}" for field in table_schema
    )
    layout_clauses = (
        f"PARTITION BY DATE({timestamp_col})\nCLUSTER BY {', '.join(cluster_cols)}"
    )
    return f"CREATE TABLE IF NOT EXISTS `{qualified_name}` (\n{column_defs}\n)\n{layout_clauses};\n"


def with_null_columns(events: DataFrame) -> DataFrame:
    """Add ``null_columns``, listing the required warehouse columns that are null in each row."""
    null_column_names = (
        F.when(F.isnull(name), name) for name in REQUIRED_EVENT_COLUMNS
    )
    return events.withColumn(
        "null_columns", F.array_compact(F.array(*null_column_names))
    )


def build_event_load_report(loaded: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Summarize loaded and quarantined rows per ``event_date``, reporting null dates as ``unknown``."""
    combined = union_by_name(
        loaded.selectExpr("event_date", "entity_id", "event_ts", "true AS is_loaded"),
        quarantined.selectExpr("event_date", "false AS is_loaded"),
    )
    return combined.groupBy(
        F.expr("coalesce(string(event_date), 'unknown') AS event_date")
    ).agg(
        F.count_if("is_loaded").alias("loaded"),
        F.count_if(~F.col("is_loaded")).alias("quarantined"),
        F.count_distinct("entity_id").alias("entities"),
        F.min("event_ts").alias("min_event_ts"),
        F.max("event_ts").alias("max_event_ts"),
    )


def build_snapshot_load_report(loaded: DataFrame) -> DataFrame:
    """Summarize the warehouse snapshot table per ``as_of_date``."""
    return loaded.groupBy("as_of_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("entity_id").alias("entities"),
        F.count_distinct("feature_version").alias("versions"),
        F.count_if(F.isnull("dominant_category")).alias("null_categories"),
        F.max("as_of_ts").alias("max_as_of_ts"),
        F.max("last_active_ts").alias("max_last_active_ts"),
    )
