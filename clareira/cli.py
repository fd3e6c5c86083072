"""Command-line interface: ``python -m clareira list`` and ``python -m clareira run JOB --data DIR``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clareira.jobs import discover_jobs
from clareira.layout import TOPIC
from clareira.session import build_session, temporary_settings
from clareira.sources.csv_folders import SOURCE_SETTING
from clareira.sources.http_client import HttpClient
from clareira.sources.staging import StagingDatabase
from clareira.sources.web import FetchPolicy
from clareira.streaming.landing import TRUST_TIMES_SETTING
from clareira.workspace import STORE_SETTING, Workspace

# Printed results are sorted by whichever of these columns they contain.
_DISPLAY_SORT_COLUMNS = (
    "source_id",
    "scraped_at",
    "file_id",
    "line_no",
    "sort_no",
    "report",
    "label",
)
# Options passed to a job unchanged, and the CLI flag for each job parameter whose name differs.
_JOB_OPTIONS = (
    "answer",
    "periods",
    "totals",
    "last_day",
    "order",
    "target",
    "partitions",
)
_CLI_FLAG_BY_PARAM = {"transport": "live", "policy": "rate", "last_day": "last-day"}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="clareira", description="Jobs over published tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show the jobs and what each does")
    run = subparsers.add_parser(
        "run", help="run one job and show the start of its result"
    )
    run.add_argument("job", choices=sorted(discover_jobs()), metavar="JOB")
    run.add_argument("--data", required=True, help="folder of the input datasets")
    run.add_argument("--out", help="folder for the outputs; use it again to resume")
    run.add_argument("--namespace", help="catalog namespace of the job's tables")
    run.add_argument(
        "--table", help="the keyed table: a name, or CATALOG.NAMESPACE.NAME"
    )
    run.add_argument(
        "--topic", default=TOPIC, help="topic to publish to, or stream from"
    )
    run.add_argument(
        "--kafka", metavar="SERVERS", help="keep the topic in Kafka, not in folders"
    )
    run.add_argument(
        "--staging",
        nargs=2,
        metavar=("JDBC_URL", "TABLE"),
        help="database of the staged rows",
    )
    run.add_argument(
        "--answer", help="'s' deletes all sources' invalid rows; 'n' keeps them"
    )
    run.add_argument(
        "--source", type=int, help="source of all landed files, whatever their names"
    )
    run.add_argument(
        "--trust-times",
        action="store_const",
        const=True,
        help="skip files whose time is unchanged",
    )
    run.add_argument(
        "--periods", nargs="+", metavar="NAME", help="what files call their period"
    )
    run.add_argument(
        "--totals", nargs="+", metavar="NAME", help="what files call their total"
    )
    run.add_argument(
        "--live", action="store_true", help="request the listed sites first"
    )
    run.add_argument("--rate", type=float, help="most requests per second to one host")
    run.add_argument(
        "--last-day", type=date.fromisoformat, help="last day of changes to apply"
    )
    run.add_argument(
        "--order", nargs="+", metavar="COLUMN", help="columns to sort an export by"
    )
    run.add_argument(
        "--target", metavar="TOPIC", help="partitioned topic to copy messages into"
    )
    run.add_argument("--partitions", type=int, help="number of that topic's partitions")
    run.add_argument(
        "--where", metavar="CONDITION", help="print every row that meets this SQL"
    )
    run.add_argument("--master", help="Spark master, unless spark-submit sets it")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    return parser.parse_args(argv)


def _show_result(df: DataFrame, condition: str | None, num_rows: int) -> None:
    if condition:
        df = df.filter(condition)
        num_rows = df.count()
    sort_columns = [name for name in _DISPLAY_SORT_COLUMNS if name in df.columns]
    (df.orderBy(*sort_columns) if sort_columns else df).show(num_rows, truncate=40)


def run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job. If it writes no output itself and ``--out`` is set, save its result there."""
    job = discover_jobs()[options.job]
    workspace = Workspace(
        spark,
        options.out,
        options.namespace,
        options.table,
        options.topic,
        options.kafka,
    )
    staging = options.staging and StagingDatabase(*options.staging)
    optional_args = {name: getattr(options, name) for name in _JOB_OPTIONS}
    optional_args |= {
        "staging": staging,
        "transport": HttpClient() if options.live else None,
    }
    optional_args["policy"] = (
        FetchPolicy(requests_per_second=options.rate) if options.rate else None
    )
    job_kwargs = {
        name: value for name, value in optional_args.items() if value is not None
    }
    job_params = inspect.signature(job).parameters
    if unknown := job_kwargs.keys() - job_params.keys():
        raise SystemExit(
            f"{options.job} takes no --{_CLI_FLAG_BY_PARAM.get(min(unknown), min(unknown))}"
        )
    writes_output = "out" in job_params
    if writes_output:
        job_kwargs["out"] = workspace
    settings = {
        SOURCE_SETTING: options.source,
        STORE_SETTING: options.table,
        TRUST_TIMES_SETTING: options.trust_times,
    }
    with temporary_settings(
        spark, {k: str(v) for k, v in settings.items() if v is not None}
    ):
        result_df = job(spark, options.data, **job_kwargs)
    if options.out and not writes_output:
        result_df = workspace.save(result_df, options.job)
    _show_result(result_df, options.where, options.show)
    if options.out or writes_output:
        print(f"Outputs are in {workspace.folder}")


def main(argv: Sequence[str] | None = None) -> None:
    options = parse_arguments(argv)
    if options.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:31}{inspect.getdoc(job).splitlines()[0]}")
    else:
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("clareira").setLevel(logging.INFO)
        run_job(build_session(options.master), options)
