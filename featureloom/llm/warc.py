"""Read and write indexed WARC archives.

Writing produces ``.warc.gz`` files and a Parquet index with each record's file, offset, length, URL and
digest. Readers select index rows, which are sorted by position and coalesced into a few large
byte-range reads. Files are opened through PyArrow, so they can be on a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from featureloom.llm.corpus import deduplicate_by_key
from featureloom.llm.joins import lookup
from featureloom.llm.staging import stage
from featureloom.llm.task_files import resolve_filesystem
from featureloom.llm.warc_records import RESPONSE, REVISIT, WarcRecord
from featureloom.sources.files import Location
from featureloom.sources.scratch import temporary_dir

_METADATA_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("payload_digest", pa.string()),
    ("refers_to", pa.int64()),
]
_LOCATION_FIELDS = [
    ("file", pa.string()),
    ("offset", pa.int64()),
    ("length", pa.int64()),
]
_LOCATION_COLUMNS = [name for name, _ in _LOCATION_FIELDS]
_INDEX_SCHEMA = pa.schema([*_METADATA_FIELDS, *_LOCATION_FIELDS])
_RECORDS_SCHEMA = pa.schema([*_METADATA_FIELDS, ("payload", pa.binary())])


@dataclass
class ByteRange:
    """A single read of bytes ``[start, end)`` from ``file``, covering ``count`` consecutive requested records."""

    file: str
    start: int
    end: int
    count: int = 1


def coalesce_ranges(
    locations: Iterable[tuple[str, int, int]], max_gap: int, max_read: int
) -> list[ByteRange]:
    """Merge sorted ``(file, offset, length)`` tuples into byte ranges with no gap larger than ``max_gap`` bytes.

    A range exceeds ``max_read`` bytes only if a single record does.
    """
    ranges: list[ByteRange] = []
    requested_bytes = 0
    for file, offset, length in locations:
        last = ranges[-1] if ranges else None
        end = offset + length
        is_within_gap = last and last.file == file and offset - last.end <= max_gap
        # The same record can be requested many times, so cap the bytes returned as well as the bytes read.
        if (
            is_within_gap
            and max(end - last.start, requested_bytes + length) <= max_read
        ):
            last.end, last.count, requested_bytes = (
                max(last.end, end),
                last.count + 1,
                requested_bytes + length,
            )
        else:
            ranges.append(ByteRange(file, offset, end))
            requested_bytes = length
    return ranges


def _find_duplicate_payloads(
    pages: DataFrame, min_bytes: int, work_dir: Location
) -> DataFrame:
    """Map each duplicate ``page_id`` to ``refers_to``, the smallest id with its payload. Only digests are shuffled."""
    large_pages = pages.where(F.octet_length("payload") >= min_bytes)
    digests = stage(
        large_pages.select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest")),
        work_dir,
    )
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("copies")
    )
    duplicates = lookup(
        digests,
        stage(originals.where("copies > 1").drop("copies"), work_dir),
        ["digest"],
    )
    return stage(duplicates.where("page_id != refers_to").drop("digest"), work_dir)


@dataclass(frozen=True)
class WarcArchive:
    """A directory with WARC files under ``records`` and their index under ``index``."""

    folder: Location

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        path: str,
        *,
        min_revisit_bytes: int = 100,
        fetched_at: datetime | None = None,
    ) -> WarcArchive:
        """Archive ``pages`` (``page_id``, ``url``, ``html``) in the new directory ``path``, one file per partition.

        The payload is the UTF-8 encoded HTML, or empty if null. Among pages with identical payloads of at least
        ``min_revisit_bytes``, the smallest id gets a response record and the rest get revisit records. Rows
        with a null id are dropped, duplicate ids keep the row whose HTML sorts last, extra columns are
        ignored, and an empty input produces an empty archive.

        Each task attempt writes its own file, and only successful attempts are committed to the index, so
        partial files from lost executors are never read.
        """
        archive = cls(Location(pages.sparkSession, path))
        records_uri = (archive.folder / "records").uri
        date = (
            (fetched_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if (first_batch := next(batches, None)) is None:
                return
            (fs, directory), filename = (
                resolve_filesystem(records_uri),
                f"{uuid.uuid4().hex}.warc.gz",
            )
            fs.create_dir(directory)
            with fs.open_output_stream(
                f"{directory}/{filename}", compression=None, buffer_size=1 << 20
            ) as sink:
                for batch in chain([first_batch], batches):
                    entries = []
                    for page in batch.to_pylist():
                        record, offset = WarcRecord.of_page(**page), sink.tell()
                        location = {
                            "file": filename,
                            "offset": offset,
                            "length": sink.write(record.encode(date)),
                        }
                        entries.append(
                            {
                                column: getattr(record, column)
                                for column, _ in _METADATA_FIELDS
                            }
                            | location
                        )
                    yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)

        typed = pages.selectExpr(
            "bigint(page_id)",
            "string(url)",
            "binary(coalesce(string(html), '')) AS payload",
        )
        deduplicated = deduplicate_by_key(typed, "page_id", "payload")
        with temporary_dir(pages.sparkSession, "revisits") as work_dir:
            with_references = lookup(
                deduplicated,
                _find_duplicate_payloads(deduplicated, min_revisit_bytes, work_dir),
                ["page_id"],
                "left",
            )
            with_references.mapInArrow(
                write_partition, from_arrow_schema(_INDEX_SCHEMA)
            ).write.parquet((archive.folder / "index").path)
        return archive

    def index(self) -> DataFrame:
        """Return each record's ``page_id``, ``url``, ``record_type``, ``payload_digest``, ``refers_to`` and location."""
        return self.folder.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            (self.folder / "index").path
        )

    def read(
        self,
        selected: DataFrame | None = None,
        *,
        max_gap: int = 256 << 10,
        max_read: int = 8 << 20,
    ) -> DataFrame:
        """Read and parse the records for the ``selected`` rows of :meth:`index` (all rows by default).

        Returns ``page_id``, ``url``, ``record_type``, ``payload_digest``, ``refers_to`` and the binary
        ``payload``. A revisit gets the payload of the response it references, even if that was not selected.
        """
        selected = self.index() if selected is None else selected

        def read_records(record_type: str) -> DataFrame:
            locations = selected.where(F.col("record_type") == record_type).select(
                _LOCATION_COLUMNS
            )
            return self._fetch(locations, max_gap, max_read).select("record.*")

        revisits = stage(read_records(REVISIT).drop("payload"))
        originals = self.index().select(
            F.col("page_id").alias("refers_to"), *_LOCATION_COLUMNS
        )
        resolved = self._fetch(
            lookup(revisits, originals, ["refers_to"]), max_gap, max_read
        )
        return read_records(RESPONSE).unionByName(
            resolved.select(*revisits.columns, "record.payload")
        )

    def _fetch(self, locations: DataFrame, max_gap: int, max_read: int) -> DataFrame:
        """Add a ``record`` struct column, read from each row's file, offset and length."""
        records_uri = (self.folder / "records").uri

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, directory = resolve_filesystem(records_uri)
            for batch in batches:
                requested = list(
                    zip(
                        *(batch[name].to_pylist() for name in _LOCATION_COLUMNS),
                        strict=True,
                    )
                )
                num_read = 0
                for byte_range in coalesce_ranges(requested, max_gap, max_read):
                    with fs.open_input_file(f"{directory}/{byte_range.file}") as source:
                        data = source.read_at(
                            byte_range.end - byte_range.start, byte_range.start
                        )
                    records = []
                    for _, offset, length in requested[
                        num_read : num_read + byte_range.count
                    ]:
                        record = WarcRecord.decode(
                            data[
                                offset
                                - byte_range.start : offset
                                - byte_range.start
                                + length
                            ]
                        )
                        records.append(
                            {
                                name: getattr(record, name)
                                for name in _RECORDS_SCHEMA.names
                            }
                        )
                    yield batch.slice(num_read, byte_range.count).append_column(
                        "record", pa.array(records, pa.struct(_RECORDS_SCHEMA))
                    )
                    num_read += byte_range.count

        # An explicit partition count stops AQE from coalescing partitions based on the much smaller index size.
        # The hash acts as a salt, spreading the revisits of a heavily referenced record across several tasks.
        num_partitions = int(
            locations.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partitioned = locations.repartitionByRange(
            num_partitions, "file", "offset", F.xxhash64(*locations.columns)
        )
        schema = locations.withColumn(
            "record", F.lit(None).cast(from_arrow_schema(_RECORDS_SCHEMA))
        ).schema
        return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
            read_ranges, schema
        )
