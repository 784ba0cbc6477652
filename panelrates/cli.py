"""Command-line interface to list queries, run a query, or run a job on a directory of CSV files."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelrates.plans import ingest, reporting, studies
from panelrates.queries.catalog import all_queries
from panelrates.session import get_or_create_session
from panelrates.sources.csv_files import read_csv_folder

JOBS = {
    "load": ingest.load_deliveries,
    "explore": reporting.exploration_report,
    "prepare": studies.prepare_model_input,
    "prediction-study": studies.rate_prediction_study,
    "fixed-effects-study": studies.fixed_effects_study,
    "penalty-study": studies.penalty_sweep_study,
    "full-analysis": reporting.full_analysis,
}
MAX_DISPLAY_ROWS = 40


def _get_docstring_summary(func: object) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="panelrates", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the queries.")

    query_parser = subparsers.add_parser(
        "query", help="Run one query on a folder of Parquet tables."
    )
    query_parser.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="a name from the list command",
    )
    query_parser.add_argument("tables", help="the folder that holds the input tables")
    query_parser.add_argument(
        "--output",
        help="a new folder for the whole result, instead of showing its first rows",
    )

    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(name, help=_get_docstring_summary(job))
        job_parser.add_argument("deliveries", help="a folder of CSV files, or one file")
        job_parser.add_argument("output", help="the folder for the job's tables")
        if "patterns" in inspect.signature(job).parameters:
            job_parser.add_argument(
                "--patterns",
                required=True,
                help="a Parquet table of pattern and continent",
            )
    return parser


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job_kwargs = (
        {"patterns": spark.read.parquet(args.patterns)} if "patterns" in args else {}
    )
    raw_df = read_csv_folder(spark, args.deliveries)
    return JOBS[args.command](raw_df, output=args.output, **job_kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:<30}{_get_docstring_summary(query)}")
    elif args.command == "query":
        result_df = all_queries()[args.name](get_or_create_session(), args.tables)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(MAX_DISPLAY_ROWS, truncate=False)
    else:
        _run_job(get_or_create_session(), args).show(MAX_DISPLAY_ROWS, truncate=False)
