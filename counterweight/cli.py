"""Command-line interface: run the full study on CSV files, or a single job on a data directory."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from counterweight.functions.randomness import DEFAULT_SEED
from counterweight.operators.cleaning import RecodeRules, rules_from_table
from counterweight.operators.experiment import Protocol
from counterweight.operators.sampling import Split
from counterweight.operators.tuning import (
    GRID,
    PCA_WIDTHS,
    RAW,
    SCALED,
    UNPENALISED,
    Variant,
)
from counterweight.plans.catalog import jobs
from counterweight.plans.questionnaire import LAYOUT
from counterweight.plans.study import study_any_csv_files, study_csv_files
from counterweight.sources.csv_files import read_csv_text
from counterweight.sources.outputs import OutputFolder


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the subcommand. Spark config comes from ``spark-submit``."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="counterweight", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    study = subparsers.add_parser(
        "study", help="clean, balance, train and report on CSV files"
    )
    study.set_defaults(command=_run_study)
    study.add_argument("csv_dir", help="a headered CSV file, or a folder of them")
    study.add_argument(
        "output_dir", help="a new or empty folder, or that of an earlier run"
    )
    study.add_argument(
        "--rules", help="CSV or Parquet with column_name, old_value and new_value"
    )
    study.add_argument(
        "--components", nargs="*", type=int, default=PCA_WIDTHS, metavar="K"
    )
    study.add_argument("--seed", type=int, default=DEFAULT_SEED)
    study.add_argument(
        "--no-penalty", action="store_true", help="fit plain models, with no search"
    )
    study.add_argument(
        "--rank-error", type=float, default=0.0, help="of quartiles; 0 is exact"
    )
    custom = study.add_argument_group("files other than the built-in questionnaire's")
    custom.add_argument(
        "--target", help="the outcome column; types and roles are then inferred"
    )
    custom.add_argument("--key", help="a column that identifies rows, if there is one")
    custom.add_argument(
        "--unused", nargs="*", default=[], help="columns that models must not use"
    )
    custom.add_argument("--positive", default=LAYOUT.positive)
    custom.add_argument("--negative", default=LAYOUT.negative)

    run = subparsers.add_parser("run", help="run one job and write the table `result`")
    run.set_defaults(command=_run)
    run.add_argument("job", choices=list(jobs()), metavar="job")
    run.add_argument("data_dir", help="the folder of Parquet tables")
    run.add_argument(
        "output_dir", help="a new or empty folder, or that of an earlier run"
    )

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _run_study(arguments: argparse.Namespace) -> None:
    spark = _get_spark_session()
    protocol = Protocol(
        variants=[RAW, SCALED, *map(Variant.pca, arguments.components)],
        grid=UNPENALISED if arguments.no_penalty else GRID,
        split=Split(seed=arguments.seed),
    )
    rules = _read_rules(spark, arguments.rules) if arguments.rules else {}
    study_fn = study_csv_files
    kwargs = {"protocol": protocol, "rank_error": arguments.rank_error}
    if arguments.target is not None:
        study_fn = study_any_csv_files
        kwargs |= {
            name: getattr(arguments, name) for name in ("target", "unused", "key")
        }
        kwargs["classes"] = (arguments.positive, arguments.negative)
    study_fn(spark, arguments.csv_dir, arguments.output_dir, rules, **kwargs).show(
        truncate=False
    )


def _run(arguments: argparse.Namespace) -> None:
    spark = _get_spark_session()
    job = jobs()[arguments.job]
    output = OutputFolder(spark, arguments.output_dir)
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, arguments.data_dir, arguments.output_dir)
    else:
        result = job(spark, arguments.data_dir)
    output.write_table("result", result).show()


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("counterweight").getOrCreate()


def _read_rules(spark: SparkSession, path: str) -> RecodeRules:
    is_csv = path.lower().endswith(".csv")
    return rules_from_table(
        read_csv_text(spark, path) if is_csv else spark.read.parquet(path)
    )
