"""Ingest topic records into the event store and repair stored events."""

from __future__ import annotations

from dataclasses import astuple, dataclass
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom import schemas
from featureloom.jobs.parallel import run_concurrently
from featureloom.operators.rows import cached, get_latest_per_key, union_by_name
from featureloom.plans import attributes, messages, versions
from featureloom.settings import DEFAULT_SETTINGS, Settings
from featureloom.sources.exports import write_parquet
from featureloom.sources.files import Location
from featureloom.sources.scratch import staged
from featureloom.sources.stores import PROVENANCE_SCHEMA, EventStore, Stores
from featureloom.sources.table import BatchId, PartitionValues, format_partition_value


class PartitionHaltedError(RuntimeError):
    """Raised when strict ingestion encounters an invalid message."""


@dataclass(frozen=True)
class IngestCounts:
    """Record counts by routing outcome. A redelivered record is counted once per delivery."""

    accepted: int = 0
    unsupported: int = 0
    invalid: int = 0

    @property
    def total(self) -> int:
        """Total number of records delivered."""
        return sum(astuple(self))

    def __add__(self, other: IngestCounts) -> IngestCounts:
        return IngestCounts(*map(sum, zip(astuple(self), astuple(other))))


def route_records(
    decoded: DataFrame,
    stores: Stores,
    gate: Settings | None = None,
    batch: BatchId | None = None,
    touched: PartitionValues | None = None,
) -> IngestCounts:
    """Upsert the valid ``decoded`` records into the event store and quarantine the rest.

    All schema versions are accepted unless ``gate`` specifies the supported ones. Unsupported records are
    quarantined intact, separately from invalid records, until :func:`upgrade_versions` replays them. The
    input is read several times, so it should be cached. See ``Table.append`` for ``touched``.
    """
    is_valid = F.isnull("reason")
    is_supported = messages.is_supported_version(gate) if gate else F.lit(True)
    counts = decoded.agg(
        *map(F.count_if, [is_valid & is_supported, is_valid & ~is_supported, ~is_valid])
    ).collect()[0]
    unsupported = decoded.filter(is_valid & ~is_supported).withColumn(
        "reason", F.lit("unsupported_version")
    )
    writes = [
        lambda: stores.events.put(
            decoded.filter(is_valid & is_supported), batch, touched
        ),
        lambda: stores.unsupported.hold(unsupported, batch),
        lambda: stores.invalid.hold(decoded.filter(~is_valid), batch),
    ]
    run_concurrently(decoded.sparkSession, *compress(writes, counts))
    return IngestCounts(*counts)


def ingest(
    records: DataFrame, stores: Stores, gate: Settings | None = None
) -> IngestCounts:
    """Decode a batch of topic ``records`` and pass them to :func:`route_records`."""
    with cached(messages.decode(records)) as decoded:
        return route_records(decoded, stores, gate)


def ingest_strictly(
    records: DataFrame, store: EventStore, *, fail_on_halt: bool = False
) -> DataFrame:
    """Store each partition's events up to its first invalid record and report progress per partition.

    Raises:
        PartitionHaltedError: If ``fail_on_halt`` is set and a partition halted. Accepted events are stored first.
    """
    with cached(messages.decode(records).drop("message_value")) as decoded:
        flagged = messages.with_halt_offsets(decoded)
        store.put(flagged.filter("NOT blocked"))
        report = staged(messages.build_halt_report(flagged))
    if fail_on_halt:
        halted_partitions = (
            report.filter("status = 'halted'")
            .select("partition_id", "halted_at")
            .collect()
        )
        if halted_partitions:
            raise PartitionHaltedError(
                f"first invalid offset by partition: {dict(sorted(halted_partitions))}"
            )
    return report


def _get_affected_dates(changes: DataFrame) -> dict[str, bool]:
    """Map each old and new date in ``changes`` to whether all its events arrived after their stored rows."""
    timestamps = F.expr(
        "explode(if(action = 'inserted', array(event_ts), array(event_ts, old_event_ts)))"
    )
    by_date = changes.withColumn("time", timestamps).groupBy(F.col("time").cast("date"))
    date_rows = by_date.agg(F.expr("every(is_newer IS NOT FALSE)")).collect()
    return {format_partition_value(day): all_newer for day, all_newer in date_rows}


def merge_backlog(records: DataFrame, stores: Stores) -> DataFrame:
    """Merge ``records`` into the event store in one batch and return the upsert action for each event id."""
    was_compact = stores.events.is_compact()
    with cached(messages.decode(records)) as decoded:
        incoming = messages.deduplicate_by_arrival(
            messages.select_valid_events(decoded)
        )
        changes = staged(
            messages.classify_upserts(
                incoming, stores.events.current(), mark_newer=True
            )
        )
        # The change report already covers every affected stored row, so the store can skip scanning for them.
        affected_dates = _get_affected_dates(changes)
        route_records(decoded, stores, touched=set(affected_dates))
    stores.events.compact(
        settled_can_win=not (was_compact and all(affected_dates.values()))
    )
    return changes.drop("is_newer")


def upgrade_versions(
    stores: Stores, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upgrade stored and quarantined events with unsupported schema versions and replay them into the store.

    Returns one row per such event, with its ``origin``, ``from_version``, ``rule`` and ``outcome``.
    A record superseded by a later arrival is removed from quarantine without being replayed.
    """
    stored = stores.events.current().withColumn("origin", F.lit("store"))
    quarantined = stores.unsupported.current()
    with cached(
        messages.select_valid_events(messages.decode(quarantined))
    ) as quarantined_events:
        candidates = union_by_name(
            quarantined_events.withColumn("origin", F.lit("topic")),
            stored.filter(~messages.is_supported_version(settings)),
            stored.join(
                quarantined_events.select("event_id").distinct(), "event_id", "semi"
            ),
        )
        latest = get_latest_per_key(candidates, ["event_id"], PROVENANCE_SCHEMA.names)
        outcomes = staged(versions.upgrade_events(latest, settings))
    stores.events.revise(outcomes.filter("outcome = 'upgraded'"))
    still_unsupported = outcomes.filter("outcome = 'held'")
    stores.unsupported.overwrite(
        quarantined.join(still_unsupported, list(schemas.RECORD_KEY), "semi")
    )
    return outcomes


def repair_attributes(
    events: DataFrame, store: EventStore, rejects: Location
) -> DataFrame:
    """Write ``events`` to ``store`` with their attributes converted to JSON and return a per-event report.

    ``events`` may be read from ``store`` itself. Only literals are rewritten: valid JSON and unparseable
    values are left unchanged, and the latter are also written to ``rejects``.
    """
    repairs = staged(attributes.with_repaired_attributes(events))
    unparseable = repairs.filter("form = 'unreadable'").select(
        "event_id", "attributes_json"
    )
    repaired = repairs.withColumn(
        "attributes_json",
        F.expr("if(form = 'literal', repaired_json, attributes_json)"),
    )
    run_concurrently(
        events.sparkSession,
        lambda: write_parquet(unparseable, rejects),
        lambda: store.seed(repaired),
    )
    return attributes.build_repair_report(repairs)
