"""Command-line interface with four file-based commands and one command per table-based job."""

import argparse
import inspect
import os
import re
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass
from datetime import datetime
from functools import partial
from typing import Any, get_args, get_origin

from pyspark.errors import AnalysisException, DateTimeException
from pyspark.sql import DataFrame, SparkSession

from loadlens.jobs import JOBS, Job
from loadlens.plans.desk import report_desk
from loadlens.plans.loading.log_files import ingest_log_files
from loadlens.plans.results.merge import merge_folder
from loadlens.plans.results.transform import transform_files
from loadlens.session import build_session, local_session
from loadlens.settings import REPORT_FILE
from loadlens.sinks.tables import write_table

_PARSERS: dict[type, Callable[[str], Any]] = {
    str: str,
    int: int,
    float: float,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    try:
        args.run(spark or _get_spark_session(args.master), args)
    except (
        AnalysisException,
        DateTimeException,
        FileNotFoundError,
        ValueError,
    ) as error:
        print(f"loadlens: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loadlens", description=__doc__)
    parser.add_argument(
        "--master", help="by default that of spark-submit, or this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Job, handler: Callable[..., None]
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(run=partial(handler, job))
        for param in _get_keyword_params(job):
            _add_option(command, param.name, param.annotation, param.default)
        return command

    report = add_command("report", report_desk, _report)
    report.add_argument("data_dir", help="the folder that holds points.parquet")
    report.add_argument(
        "--metrics", type=_path, nargs="+", required=True, metavar="METRIC_LIST"
    )
    report.add_argument(
        "--times", type=_path, nargs="+", required=True, metavar="TIME_FILE"
    )
    report.add_argument(
        "--out", type=_path, default=".", help="by default the current folder"
    )

    transform = add_command("transform", transform_files, _transform)
    transform.add_argument("reports", type=_path, nargs="+", metavar="REPORT")
    transform.add_argument(
        "--rules", type=_path, required=True, help="the folder of rule files"
    )
    transform.add_argument("--out", type=_path, help="by default beside each report")

    merge = add_command("merge", merge_folder, _merge)
    merge.add_argument(
        "root", type=_path, help="the folder that holds one folder per run"
    )
    merge.add_argument("--out", type=_path, help="by default the root")

    logs = add_command("logs", ingest_log_files, _logs)
    logs.add_argument("root", type=_path, help="the folder below which the logs lie")
    logs.add_argument(
        "--out", type=_path, required=True, help="for the tables and time files"
    )

    for name, job in JOBS.items():
        command = add_command(name, job, _run_job)
        command.add_argument("data_dir", help="the folder of the input tables")
        command.add_argument(
            "--out", type=_path, required=True, help="for its files and result"
        )
        no_result_help = f"do not also store the returned rows as {name}.parquet"
        command.add_argument("--no-result", action="store_true", help=no_result_help)
    return parser


def _report(job: Job, spark: SparkSession, args: argparse.Namespace) -> None:
    cells_df = job(
        spark,
        args.data_dir,
        args.metrics,
        args.times,
        args.out,
        **_get_job_options(job, args),
    )
    _show_problems(
        spark.read.parquet(f"{args.out}/rejected_lines"), "lines that were left out"
    )
    non_null_count, total_count = cells_df.selectExpr(
        "count(value)", "count(*)"
    ).first()
    print(
        f"{args.out}/{REPORT_FILE}: {non_null_count} of {total_count} cells have a value"
    )
    if not total_count:
        print("wildcards only find what was sent just before --as-of, by default now")


def _transform(job: Job, spark: SparkSession, args: argparse.Namespace) -> None:
    if _show_problems(
        job(spark, args.reports, args.rules, args.out), "refused reports"
    ):
        raise ValueError("the rules do not fit all reports")


def _merge(job: Job, spark: SparkSession, args: argparse.Namespace) -> None:
    _show_problems(
        job(spark, args.root, args.out, **_get_job_options(job, args)),
        "runs that do not fit",
    )


def _logs(job: Job, spark: SparkSession, args: argparse.Namespace) -> None:
    job(spark, args.root, args.out, **_get_job_options(job, args)).show()
    _show_problems(spark.read.parquet(f"{args.out}/bad_logs"), "logs without a period")


def _run_job(job: Job, spark: SparkSession, args: argparse.Namespace) -> None:
    output_kwargs = (
        {"out_dir": args.out} if "out_dir" in inspect.signature(job).parameters else {}
    )
    result_df = job(
        spark, args.data_dir, **output_kwargs, **_get_job_options(job, args)
    )
    if not args.no_result:
        result_df = write_table(result_df, f"{args.out}/{job.__name__}.parquet")
    result_df.show()


def _show_problems(problems_df: DataFrame, heading: str) -> bool:
    if count := problems_df.count():
        print(f"{heading}: {count}")
        problems_df.show(truncate=False)
    return count > 0


def _get_spark_session(master: str | None) -> SparkSession:
    if master or "PYSPARK_GATEWAY_PORT" in os.environ:
        return build_session(master)
    spark = local_session()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _path(text: str) -> str:
    """Keep Hadoop from reading the start of a name like ``soak#op:read#`` as a URI scheme."""
    return f"./{text}" if re.match(r"[^/:]*:(?!/)", text) else text


def _get_keyword_params(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        param for param in parameters if param.kind is inspect.Parameter.KEYWORD_ONLY
    ]


def _add_option(
    command: argparse.ArgumentParser, name: str, param_type: Any, default: Any
) -> None:
    """Add a CLI option for a keyword parameter of a parsable type, recursing into dataclasses."""
    flag = f"--{name.replace('_', '-')}"
    common_kwargs = {"default": default, "help": "default: %(default)s"}
    value_type = next(iter(get_args(param_type)), param_type)
    if is_dataclass(param_type):
        for field in fields(param_type):
            _add_option(command, field.name, field.type, getattr(default, field.name))
    elif param_type is bool:
        command.add_argument(
            flag, action=argparse.BooleanOptionalAction, **common_kwargs
        )
    elif isinstance(value_type, type) and value_type in _PARSERS:
        nargs = "+" if get_origin(param_type) is Sequence else None
        command.add_argument(
            flag, type=_PARSERS[value_type], nargs=nargs, **common_kwargs
        )


def _get_job_options(job: Job, args: argparse.Namespace) -> dict[str, Any]:
    def get_option_value(param: inspect.Parameter) -> Any:
        if is_dataclass(cls := param.annotation):
            return cls(
                **{field.name: getattr(args, field.name) for field in fields(cls)}
            )
        return getattr(args, param.name, param.default)

    return {param.name: get_option_value(param) for param in _get_keyword_params(job)}
