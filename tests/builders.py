"""Factory functions for building test data."""

from __future__ import annotations

import itertools
import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featureloom import schemas
from featureloom.operators.rows import create_literal_df
from featureloom.sources.datasets import TABLE_SCHEMAS

NOON = datetime(2026, 4, 24, 12)
ABSENT = object()

_id_counter = itertools.count(1)


def noon_plus(**offset: float) -> datetime:
    """Return a timestamp relative to noon on the test day, such as ``noon_plus(minutes=-5)``."""
    return NOON + timedelta(**offset)


def make_event(
    event_type: str | None = "click", event_ts: datetime | None = NOON, **overrides
) -> dict:
    return {
        "event_id": f"e{next(_id_counter):06d}",
        "entity_id": "ann",
        "event_type": event_type,
        "event_ts": event_ts,
        "schema_version": "1.0.0",
        "session_id": "s1",
        "page": "/item",
        "product_id": "sku-1",
        "category": "audio",
        "price": None,
        "attributes_json": "{}",
        "ingested_at": event_ts or NOON,
    } | overrides


def app_event(flat: dict) -> dict:
    metadata = {name: flat[name] for name in schemas.EVENT_DETAILS_SCHEMA.names}
    return flat | {
        "emit_seq": next(_id_counter),
        "metadata": metadata | {"attributes": flat["attributes_json"]},
    }


def _drop_absent_fields(fields: dict) -> dict:
    return {name: value for name, value in fields.items() if value is not ABSENT}


def payload(**overrides) -> str:
    """Build a valid JSON message payload, then apply ``overrides`` to its top-level or metadata fields."""
    flat = make_event() | {"attributes": {}} | overrides
    metadata = _drop_absent_fields(
        {
            name: flat[name]
            for name in [*schemas.EVENT_DETAILS_SCHEMA.names, "attributes"]
        }
    )
    header = {name: flat[name] for name in schemas.EVENT_HEADER_SCHEMA.names}
    fields = header | {"metadata": overrides.get("metadata", metadata)}
    return json.dumps(_drop_absent_fields(fields), default=datetime.isoformat)


def make_message(value: str | None, **overrides) -> dict:
    offset = next(_id_counter)
    return {
        "partition_id": 0,
        "message_offset": offset,
        "broker_ts": noon_plus(milliseconds=offset),
        "message_key": "ann",
        "message_value": value,
    } | overrides


def make_snapshot(
    entity_id: str = "ann", as_of_ts: datetime = NOON, **overrides
) -> dict:
    return {
        "write_seq": next(_id_counter),
        "entity_id": entity_id,
        "as_of_ts": as_of_ts,
        "feature_version": "v1",
        "clicks_1h": 2,
        "sessions_24h": 1,
        "purchase_value_24h": 10.0,
        "last_active_ts": as_of_ts,
        "click_to_impression_ratio_24h": 1.0,
        "dominant_category": "audio",
        "dominant_category_share": 1.0,
    } | overrides


def make_online_entry(
    key_entity_id: str = "ann", value: str | None = None, **overrides
) -> dict:
    """Build an online store entry containing ``value``, or else the default snapshot with ``overrides`` applied."""
    fields = _drop_absent_fields(
        make_snapshot(key_entity_id) | {"write_seq": ABSENT} | overrides
    )
    store_value = (
        json.dumps(fields, default=datetime.isoformat) if value is None else value
    )
    return {"store_key": f"features:{key_entity_id}", "store_value": store_value}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the input table ``table_name``."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Tables that are not provided are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def make_df_from_ddl(
    spark: SparkSession, schema_ddl: str, rows: list[tuple]
) -> DataFrame:
    return create_literal_df(spark, rows, StructType.fromDDL(schema_ddl))
