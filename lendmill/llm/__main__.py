"""Run a corpus operator as a job that writes a new table, or as a report on a directory of corpus tables."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendmill import storage
from lendmill.llm import queries
from lendmill.llm.jobs import JOBS
from lendmill.session import build_session
from lendmill.sources.datasets import write_parquet

type Operation = Callable[..., DataFrame]

_QUERIES = (
    queries.toxicity,
    queries.url_filter,
    queries.exact_dedup,
    queries.near_dedup,
    queries.line_dedup,
    queries.substring_dedup,
    queries.personal_data,
    queries.sentence_pieces,
    queries.packing,
    queries.top_k_search,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job or report selected on the command line, and print the output row count."""
    parser = argparse.ArgumentParser(prog="python -m lendmill.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="COMMAND")
    for job in JOBS:
        _configure_job_parser(
            subparsers.add_parser(
                _to_kebab_case(job.__name__), help=job.__doc__, description=job.__doc__
            ),
            job,
        )
    for query in _QUERIES:
        report_parser = subparsers.add_parser(
            query.__name__, help="Report: " + query.__doc__.replace("``", "")
        )
        report_parser.add_argument(
            "--data",
            required=True,
            metavar="PATH",
            help="the folder with the corpus tables",
        )
        report_parser.add_argument(
            "--output", required=True, metavar="PATH", help="the folder to write to"
        )
        report_parser.set_defaults(run=partial(_run_report, query))
    args = parser.parse_args(argv)
    result_df = args.run(build_session(f"lendmill {args.name}"), args)
    print(f"{args.name}: {result_df.count()} rows")


def _configure_job_parser(parser: argparse.ArgumentParser, job: Operation) -> None:
    parser.add_argument(
        "--input", required=True, metavar="PATH", help="the Parquet table to read"
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="PATH",
        help="the table to create; it must not exist",
    )
    for param in _get_job_parameters(job):
        flag = f"--{_to_kebab_case(param.name)}"
        if param.default is param.empty:
            parser.add_argument(flag, required=True, metavar="PATH")
        else:
            parser.add_argument(
                flag,
                type=param.annotation,
                default=param.default,
                help="default: %(default)s",
            )
    parser.set_defaults(run=partial(_run_job, job))


def _run_job(
    job: Operation, spark: SparkSession, args: argparse.Namespace
) -> DataFrame:
    storage.require_disjoint_paths(spark, args.input, args.output)
    if storage.exists(spark, args.output):
        raise FileExistsError(f"{args.output} exists already")
    annotated_args = (
        (param.annotation, getattr(args, param.name))
        for param in _get_job_parameters(job)
    )
    job_args = [
        spark.read.parquet(value) if param_type is DataFrame else value
        for param_type, value in annotated_args
    ]
    job(spark.read.parquet(args.input), *job_args).write.parquet(args.output)
    return spark.read.parquet(args.output)


def _run_report(
    query: Operation, spark: SparkSession, args: argparse.Namespace
) -> DataFrame:
    """Run the report and overwrite the dataset of the same name under ``--output``."""
    storage.require_disjoint_paths(
        spark, args.data, storage.join_path(args.output, args.name)
    )
    return write_parquet(query(spark, args.data), args.output, args.name)


def _get_job_parameters(job: Operation) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


if __name__ == "__main__":
    main()
