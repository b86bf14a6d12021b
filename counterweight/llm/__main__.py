"""Run one corpus job on a data directory and write the ``result`` table."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from counterweight.llm import jobs
from counterweight.plans.catalog import discover_jobs
from counterweight.sources.outputs import OutputFolder


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job. Spark config comes from ``spark-submit``."""
    jobs_by_name = discover_jobs(jobs)
    parser = argparse.ArgumentParser(prog="counterweight.llm", description=__doc__)
    parser.add_argument("job", choices=list(jobs_by_name))
    parser.add_argument("data_dir", help="the folder of Parquet tables")
    parser.add_argument(
        "output_dir", help="a new or empty folder, or that of an earlier run"
    )
    arguments = parser.parse_args(argv)

    spark = SparkSession.builder.appName("counterweight").getOrCreate()
    output = OutputFolder(spark, arguments.output_dir)
    output.write_table(
        "result", jobs_by_name[arguments.job](spark, arguments.data_dir)
    ).show()


if __name__ == "__main__":
    main()
