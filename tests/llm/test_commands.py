import json

import pytest

from featureloom.llm import cli, queries
from tests.builders import read_table
from tests.comparison import assert_same_rows


def test_job_writes_output_and_refuses_to_overwrite(
    spark, small_data, tmp_path, capsys
):
    output_path = str(tmp_path / "verdicts")
    args = ["quality-verdicts", "--data", small_data, "--output", output_path]
    cli.main(args, spark)
    assert json.loads(capsys.readouterr().out) == {
        "output": output_path,
        "rows": len(read_table(small_data, "documents")),
    }
    with pytest.raises(SystemExit):
        cli.main(args, spark)
    assert_same_rows(
        spark.read.parquet(output_path), queries.quality_verdicts(spark, small_data)
    )


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__.replace("_", "-") in help_text for job in cli.JOBS)
