"""Topic consumption in runs that can stop after an exact number of records.

Spark commits offsets a whole micro-batch at a time, so runs track their progress in a shared ledger instead.
It lists every consumed record and stores, per partition, the offset up to which all records are consumed.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from featureloom import schemas
from featureloom.operators.rows import cached
from featureloom.operators.skew import LOWEST
from featureloom.operators.timeline import aggregate_preceding_rows
from featureloom.plans import messages
from featureloom.schemas import COUNT, RECORD_KEY, TEXT
from featureloom.sources.files import Location
from featureloom.sources.scratch import temporary_dir
from featureloom.sources.table import BatchId, TableSpec, Table
from featureloom.sources.topics import Topic
from featureloom.streaming.runner import BatchHandler, StreamRun

_LEDGER_ENTRY_SCHEMA = schemas.build_schema(
    partition_id=COUNT, message_offset=COUNT, run_number=IntegerType(), event_id=TEXT
)


def _is_at_or_before_offset(offsets: Mapping[int, int]) -> Column:
    """Return whether a record is at or before its partition's offset; false for partitions not in ``offsets``."""
    map_entries = ", ".join(
        f"{partition}L, {offset}L" for partition, offset in offsets.items()
    )
    return F.expr(
        f"(message_offset <= map({map_entries})[partition_id]) IS TRUE"
        if offsets
        else "false"
    )


def _is_in_offset_range(
    start_offsets: Mapping[int, int], end_offsets: Mapping[int, int]
) -> Column:
    """Return whether a record is after its partition's start offset, if any, and at or before its end offset."""
    if not end_offsets:
        return F.lit(False)
    # Only the simple range predicate is pushed down to the file scan, where it prunes row groups.
    min_offset = min(start_offsets.get(partition, LOWEST) for partition in end_offsets)
    max_offset = max(end_offsets.values())
    return (
        F.col("message_offset").between(min_offset, max_offset)
        & _is_at_or_before_offset(end_offsets)
        & ~_is_at_or_before_offset(start_offsets)
    )


def read_record_keys(topic: Topic) -> DataFrame:
    """Return the distinct (partition, offset) pairs currently in ``topic``."""
    return topic.records().select(*RECORD_KEY).distinct()


def _get_latest_offsets(records_df: DataFrame) -> dict[int, int]:
    return dict(
        records_df.groupBy("partition_id").agg(F.max("message_offset")).collect()
    )


class ConsumptionLedger(Table):
    """A table of consumed records, each with its run number and, if it was valid, its ``event_id``."""

    def __init__(self, checkpoint: Location) -> None:
        super().__init__(
            checkpoint / "ledger",
            TableSpec(_LEDGER_ENTRY_SCHEMA, cluster=["message_offset"]),
        )

    def position(self) -> dict[int, int]:
        """Return each partition's committed offset, up to which all records have been consumed."""
        return dict(self.notes().get("position", []))

    def reached(self) -> dict[int, int]:
        """Return each partition's highest consumed offset, scanning the ledger only if its metadata lacks them."""
        saved_offsets = self.notes().get("reached")
        if saved_offsets is None and self.exists():
            return _get_latest_offsets(self.stored())
        return dict(saved_offsets or [])

    def untaken(
        self, records_df: DataFrame, start_offsets: Mapping[int, int] | None = None
    ) -> DataFrame:
        """Return the records that no run has consumed, restricted to those after ``start_offsets`` if given.

        Records past the highest consumed offset are new and need no lookup. For the rest, only the ledger
        entries in their offset range are read.
        """
        start_offsets = start_offsets or {}
        highest_offsets = self.reached()
        records_df = records_df.filter(~_is_at_or_before_offset(start_offsets))
        if highest_offsets == start_offsets:
            return records_df
        possibly_consumed_df = records_df.filter(
            _is_at_or_before_offset(highest_offsets)
        )
        min_offset, max_offset = possibly_consumed_df.agg(
            F.min("message_offset"), F.max("message_offset")
        ).collect()[0]
        if min_offset is None:
            return records_df
        entries_df = self.stored().filter(
            F.col("message_offset").between(min_offset, max_offset)
        )
        return records_df.join(entries_df, list(RECORD_KEY), "anti")

    def outcomes(self, events_df: DataFrame) -> DataFrame:
        """Classify each entry as ``quarantined``, ``stored`` or ``replaced``, given the store's current events."""
        stored_df = events_df.select(*RECORD_KEY, F.lit("stored").alias("outcome"))
        outcome = F.expr(
            "coalesce(outcome, if(event_id IS NULL, 'quarantined', 'replaced'))"
        )
        return (
            self.stored()
            .join(stored_df, list(RECORD_KEY), "left")
            .withColumn("outcome", outcome)
        )


def _compute_end_offsets(
    topic: Topic,
    ledger: ConsumptionLedger,
    limit: int,
    record_keys_df: DataFrame | None,
) -> dict[int, int]:
    """Return per-partition end offsets that cover exactly ``limit`` unconsumed records, or all if fewer remain."""
    pending_df = ledger.untaken(
        record_keys_df or read_record_keys(topic), ledger.position()
    ).withColumn("earlier", F.lit(1))
    order_by = [F.col("message_offset"), F.col("partition_id")]
    with (
        nullcontext(pending_df) if record_keys_df else cached(pending_df)
    ) as records_df:
        return _get_latest_offsets(
            aggregate_preceding_rows(
                records_df, [], order_by, {"earlier": F.sum}
            ).filter(f"nvl(earlier, 0) < {limit}")
        )


def consume_new_records(
    topic: Topic,
    run: StreamRun,
    handler: BatchHandler,
    limit: int | None = None,
    record_keys_df: DataFrame | None = None,
) -> int:
    """Deduplicate and decode the topic's unconsumed records, pass them to ``handler`` and return their count.

    With a ``limit``, the run consumes exactly that many records, or all that remain, in offset order within
    each partition. It decodes no others and then stops, even if ``run`` is set to keep running. A record is
    added to the ledger only after it has been handled, so ``handler`` may receive it again after a crash.

    Pass a cached result of :func:`read_record_keys` as ``record_keys_df`` to avoid a topic scan in a limited run.
    """
    ledger = ConsumptionLedger(run.checkpoint)
    run_number, committed_offsets, consumed_count = (
        ledger.notes().get("run", 0) + 1,
        ledger.position(),
        0,
    )
    # A run without a limit also consumes late records that appear behind the committed offsets.
    start_offsets, highest_offsets = (
        {} if limit is None else dict(committed_offsets)
    ), ledger.reached()

    def consume_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        nonlocal consumed_count
        if consumed_count == limit:
            return
        with cached(
            messages.decode(
                messages.drop_redeliveries(ledger.untaken(batch_df, start_offsets))
            )
        ) as decoded_df:
            partition_stats = (
                decoded_df.groupBy("partition_id")
                .agg(F.count("*"), F.max("message_offset"))
                .collect()
            )
            if not partition_stats:
                return
            handler(decoded_df, batch_id)
            entries_df = decoded_df.withColumns(
                {
                    "run_number": F.lit(run_number),
                    "event_id": F.expr("if(reason IS NULL, event_id, NULL)"),
                }
            )
            for partition, record_count, last_offset in partition_stats:
                consumed_count += record_count
                committed_offsets[partition] = max(
                    last_offset, committed_offsets.get(partition, last_offset)
                )
                highest_offsets[partition] = max(
                    last_offset, highest_offsets.get(partition, last_offset)
                )
            ledger.append(
                entries_df,
                batch_id,
                {"run": run_number, "reached": sorted(highest_offsets.items())},
            )

    if limit is None:
        run.for_each_batch(topic.stream(), consume_batch)
    else:
        # Use a temporary checkpoint so that the main one does not advance past records this run leaves unread.
        in_offset_range = _is_in_offset_range(
            start_offsets, _compute_end_offsets(topic, ledger, limit, record_keys_df)
        )
        with temporary_dir(run.checkpoint.spark, "limited-run") as checkpoint:
            StreamRun(checkpoint).for_each_batch(
                topic.stream().filter(in_offset_range), consume_batch
            )
    metadata = {
        "run": run_number,
        "position": sorted(committed_offsets.items()),
        "reached": sorted(highest_offsets.items()),
    }
    ledger.append(ledger.stored().limit(0), notes=metadata)
    return consumed_count
