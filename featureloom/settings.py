"""Settings that affect query and job results."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Deployment configuration shared by plans and jobs.

    Attributes:
        key_prefix: Prefix added to the entity ID to form an online store key.
        supported_versions: Comma-separated event schema versions that consumers support.
        warning_lag_seconds: Lag threshold for a feature freshness warning.
        error_lag_seconds: Lag threshold at which features are considered stale.
        publish_interval_seconds: Expected publish interval of the stream that updates the stores.
        cloud_project: Project that owns the exported topic and warehouse tables.
        cloud_topic: Destination topic for message envelopes.
        warehouse_dataset: Dataset that contains the warehouse tables.
        warehouse_event_table: Name of the warehouse event table.
        warehouse_snapshot_table: Name of the warehouse snapshot table.
    """

    key_prefix: str = "features:"
    supported_versions: str = "1.0.0"
    warning_lag_seconds: int = 300
    error_lag_seconds: int = 1800
    publish_interval_seconds: int = 60
    cloud_project: str = "local"
    cloud_topic: str = "feature-events"
    warehouse_dataset: str = "feature_store"
    warehouse_event_table: str = "raw_events"
    warehouse_snapshot_table: str = "feature_snapshots"

    @property
    def versions(self) -> list[str]:
        """The supported versions, trimmed, deduplicated and sorted, without blank entries."""
        return sorted(set(map(str.strip, self.supported_versions.split(","))) - {""})

    @property
    def topic_path(self) -> str:
        """The fully qualified name of the cloud topic."""
        return f"projects/{self.cloud_project}/topics/{self.cloud_topic}"


DEFAULT_SETTINGS = Settings()
