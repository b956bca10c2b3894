"""Load input tables from a data directory with one ``<name>.parquet`` file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featureloom import schemas
from featureloom.operators.rows import create_literal_df
from featureloom.schemas import COUNT, NUMBER, TEXT, TIME
from featureloom.session import configure_session
from featureloom.sources.files import Location

TABLE_SCHEMAS = {
    "app_events": schemas.APP_EVENT_SCHEMA,
    "event_messages": schemas.MESSAGE_SCHEMA,
    "raw_events": schemas.INGESTED_EVENT_SCHEMA,
    "feature_snapshots": schemas.STORED_SNAPSHOT_SCHEMA,
    "online_features": schemas.ONLINE_ENTRY_SCHEMA,
    "lookup_requests": schemas.LOOKUP_REQUEST_SCHEMA,
    "events": schemas.build_schema(
        event_id=COUNT, ts=TIME, user_id=COUNT, event_type=TEXT, value=NUMBER
    ),
}


def get_table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    """Return a table's location, whether or not the table exists. The data directory must exist."""
    base_dir = Location(spark, str(data_dir))
    if not base_dir.exists():
        raise FileNotFoundError(data_dir)
    return base_dir / f"{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or return an empty DataFrame if the table is missing.

    Every named query calls this first, so it also applies the session configuration that the plans require.
    """
    table_location = get_table_location(configure_session(spark), data_dir, name)
    if not table_location.exists():
        return create_literal_df(spark, [], TABLE_SCHEMAS[name])
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_location.path)


def load_strictly(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`load`, but raise if the table is missing, is not Parquet or lacks required columns."""
    missing_columns = set(TABLE_SCHEMAS[name].names) - set(
        spark.read.parquet(get_table_location(spark, data_dir, name).path).columns
    )
    if missing_columns:
        raise ValueError(f"{name} lacks the columns {sorted(missing_columns)}")
    return load(spark, data_dir, name)
