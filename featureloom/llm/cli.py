"""Command-line interface: ``python -m featureloom.llm <job> --data <folder> --output <new folder>``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from featureloom.llm import queries
from featureloom.session import build_session
from featureloom.sources.files import Location

Job = Callable[[SparkSession, str], DataFrame]

JOBS = (
    queries.benchmark_contamination,
    queries.language_model_scores,
    queries.token_counts,
    queries.deduplicated_lines,
    queries.archived_pages,
    queries.quality_scores,
    queries.source_mixture,
    queries.quality_verdicts,
    queries.copied_passages,
    queries.simhash_groups,
)

# Cap Arrow batches by bytes: texts can be very long, so a row limit alone would not bound Python worker memory.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(64 << 20)}


def add_job(parser: argparse.ArgumentParser, job: Job) -> argparse.ArgumentParser:
    """Configure ``parser`` with the description and arguments for ``job``."""
    parser.description = inspect.getdoc(job)
    parser.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per input table"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )
    parser.add_argument(
        "--master", help="Spark master, if not the one given to spark-submit"
    )
    parser.set_defaults(job=job)
    return parser


def run_command(
    parser: argparse.ArgumentParser,
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
) -> None:
    """Run the selected job, write its output as Parquet and print the row count. Fails if the output path exists."""
    args = parser.parse_args(argv)
    spark = spark or build_session(args.master, _ARROW_BATCH_CONF)
    if Location(spark, args.output).exists():
        parser.error(f"{args.output} exists already")
    args.job(spark, args.data).write.parquet(args.output)
    print(
        json.dumps(
            {"output": args.output, "rows": spark.read.parquet(args.output).count()}
        )
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Apply one corpus operator to a folder of tables."""
    parser = argparse.ArgumentParser("featureloom.llm", description=main.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        add_job(
            subparsers.add_parser(
                job.__name__.replace("_", "-"), help=inspect.getdoc(job).splitlines()[0]
            ),
            job,
        )
    run_command(parser, argv, spark)
