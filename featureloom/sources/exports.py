"""Read and write CSV, JSON Lines and plain Parquet exports. Each write overwrites the previous export."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from featureloom import schemas
from featureloom.functions.evaluation import evaluate_once
from featureloom.functions.json_values import serialize_json
from featureloom.functions.times import ISO_FORMAT
from featureloom.sources.files import Location
from featureloom.sources.table import DatePartitioning, format_partition_value

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": ISO_FORMAT,
}
_SPARK_OUTPUT_PREFIXES = ("part-", "_SUCCESS", "_temporary")
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _safe_overwrite_writer(rows: DataFrame, target: Location) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise if ``target`` contains anything other than Spark output files."""
    unexpected_files = [
        name for name in target.names() if not name.startswith(_SPARK_OUTPUT_PREFIXES)
    ]
    if unexpected_files:
        raise FileExistsError(
            f"{target.path} is not an earlier export: it holds {unexpected_files[0]}"
        )
    return rows.write.mode("overwrite")


def write_csv(rows: DataFrame, target: Location) -> None:
    """Write CSV files with a header, encoding nulls as empty fields and empty strings as ``""``."""
    _safe_overwrite_writer(rows, target).options(
        **_CSV_OPTIONS, **_PRESERVE_WHITESPACE_OPTIONS
    ).csv(target.path)


def read_csv(source: Location, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv` losslessly."""
    # Spark parses ``nullValue`` as null even when quoted, so use a random sentinel to preserve ``""``.
    options = {"nullValue": uuid.uuid4().hex, "multiLine": True, "mode": "FAILFAST"}
    reader = source.spark.read.schema(schema).options(
        **_CSV_OPTIONS, **_PRESERVE_WHITESPACE_OPTIONS, **options
    )
    return reader.csv(source.path)


def write_jsonl(rows: DataFrame, target: Location) -> None:
    """Write one UTF-8 JSON object per line, preserving nulls and microsecond precision.

    Variant columns may contain escaped numbers, which the JSON writer cannot restore. DataFrames with a
    variant therefore use the text writer, which produces ``.txt`` files.
    """
    if ":variant" in rows.schema.simpleString():
        _safe_overwrite_writer(rows.select(serialize_json(F.struct("*"))), target).text(
            target.path
        )
    else:
        _safe_overwrite_writer(rows, target).option(
            "timestampNTZFormat", ISO_FORMAT
        ).json(target.path, ignoreNullFields=False)


def read_jsonl(source: Location, schema: StructType) -> DataFrame:
    """Read the fields in ``schema`` from the output of :func:`write_jsonl`."""
    reader = source.spark.read.schema(schema).option("timestampNTZFormat", ISO_FORMAT)
    return reader.json(source.path, mode="FAILFAST")


def read_jsonl_with_raw_lines(source: Location, schema: StructType) -> DataFrame:
    """Like :func:`read_jsonl`, but also include each record's raw text in a ``line`` column."""
    options = {"timestampNTZFormat": ISO_FORMAT, "mode": "FAILFAST"}
    line_col = F.col("value")
    lines_df = source.spark.read.text(source.path, lineSep="\n")
    parsed_df = lines_df.select(
        evaluate_once(F.from_json(line_col, schema, options)).alias("document"),
        line_col.alias("line"),
    )
    return parsed_df.select("document.*", "line")


def read_parquet(source: Location, schema: StructType) -> DataFrame:
    """Read the columns in ``schema`` from plain Parquet."""
    return source.spark.read.schema(schema).parquet(source.path)


def write_parquet(rows: DataFrame, target: Location) -> DataFrame:
    """Write plain Parquet and return a DataFrame that reads the written files."""
    _safe_overwrite_writer(rows, target).parquet(target.path)
    return read_parquet(target, rows.schema)


def overwrite_date_partitions(
    rows: DataFrame,
    target: Location,
    partitioning: DatePartitioning,
    sort_columns: Sequence[str],
    dates_to_clear: Iterable[date | None] = (),
) -> DataFrame:
    """Overwrite the date partitions present in ``rows`` and return the full table.

    Files cover disjoint ranges of ``sort_columns``. Put a unique column last so that a hot key in
    the leading columns can be split across files and tasks. Partitions in ``dates_to_clear``, which
    have no data in ``rows``, are truncated.
    """
    (
        partitioning.add_to(rows)
        .repartitionByRange(partitioning.column, *sort_columns)
        .sortWithinPartitions(partitioning.column, *sort_columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partitioning.column)
        .parquet(target.path)
    )
    for partition_dir in (
        target / f"{partitioning.column}={format_partition_value(day)}"
        for day in dates_to_clear
    ):
        if partition_dir.exists():
            write_parquet(rows.limit(0), partition_dir)
    schema = schemas.build_schema(rows.schema, **{partitioning.column: DateType()})
    return read_parquet(target, schema)
