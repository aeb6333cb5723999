"""Command-line interface: one subcommand per job, plus commands for an existing warehouse."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from spendloom import jobs
from spendloom.models.calendar import DEFAULT_CALENDAR
from spendloom.plans.build import INPUTS, read_inputs, refresh_downstream
from spendloom.plans.daily import create_daily_job
from spendloom.plans.defaults import utc_now
from spendloom.plans.increments import LateInput
from spendloom.plans.quality import audit_warehouse
from spendloom.plans.watch import refresh_stale_tenants
from spendloom.session import build_session
from spendloom.sources.tables import MissingInput, require_input
from spendloom.storage.warehouse import Warehouse
from spendloom.streaming import customers, monitors, spend

STREAMING_JOBS = {
    job.__name__: job
    for job in (
        spend.ingest_files,
        spend.append_distinct_facts,
        spend.maintain_mart,
        customers.upsert_customers,
        customers.track_customer_history,
        monitors.monitor_quality,
        monitors.monitor_outages,
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 if ``--fail-if`` matches, 2 on a usage or input error."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spendloom").setLevel(logging.INFO)
    command = options.pop("command")
    output_options = {
        name: options.pop(name, None) for name in ("output", "rows", "fail_if")
    }
    try:
        result = command(build_session(), **options)
    except (MissingInput, LateInput) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
    return 0 if result is None else _output_result(result, **output_options)


def _stream(
    spark: SparkSession, job: str, inbox: str, warehouse_dir: str, every: str
) -> None:
    writer = STREAMING_JOBS[job](inbox, Warehouse(spark, warehouse_dir))
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()


def _sql(spark: SparkSession, warehouse_dir: str, statement: str) -> DataFrame:
    Warehouse(spark, require_input(spark, warehouse_dir)).register_views()
    return spark.sql(statement)


def _audit(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return audit_warehouse(Warehouse(spark, warehouse_dir))


def _rebuild(
    spark: SparkSession, data_dir: str, warehouse_dir: str, changed: list
) -> DataFrame:
    inputs = read_inputs(spark, data_dir)
    return refresh_downstream(
        Warehouse(spark, warehouse_dir), {n: inputs[n] for n in changed}
    )


def _watch(
    spark: SparkSession, data_dir: str, warehouse_dir: str, **options
) -> DataFrame:
    job = create_daily_job(spark, data_dir, warehouse_dir, calendar=options["calendar"])
    return refresh_stale_tenants(job, options["checked_at"])


def _output_result(
    result: DataFrame, output: str | None, rows: int, fail_if: str | None
) -> int:
    if output:
        result.write.parquet(output)
    else:
        result.show(rows, truncate=False)
    return 1 if fail_if and not result.filter(fail_if).isEmpty() else 0


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    output_parser.add_argument(
        "--rows", type=int, default=20, help="otherwise print this many rows"
    )
    output_parser.add_argument(
        "--fail-if", help="exit with 1 if a row meets this SQL condition"
    )

    parser = argparse.ArgumentParser(prog="spendloom")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name in jobs.__all__:
        job = getattr(jobs, name)
        help_text = inspect.getdoc(job)
        summary = help_text.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(
            name, parents=[output_parser], help=summary, description=help_text
        )
        command.add_argument("data_dir", help="the folder with the input tables")
        _add_job_options(command, job)
        command.set_defaults(command=job)

    stream = commands.add_parser(
        "stream", help="Run a streaming job on an inbox folder."
    )
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument("inbox")
    stream.add_argument("warehouse_dir")
    stream.add_argument(
        "--every", help="keep running, e.g. '1 minute'; else stop when caught up"
    )
    stream.set_defaults(command=_stream)

    sql = commands.add_parser(
        "sql", parents=[output_parser], help="Query tables as <layer>_<table>."
    )
    sql.add_argument("warehouse_dir")
    sql.add_argument("statement")
    sql.set_defaults(command=_sql)

    audit = commands.add_parser(
        "audit", parents=[output_parser], help="Check the stored tables."
    )
    audit.add_argument("warehouse_dir")
    audit.set_defaults(command=_audit)

    help_text = "Load changed inputs and rebuild the tables that depend on them."
    rebuild = commands.add_parser("rebuild", parents=[output_parser], help=help_text)
    rebuild.add_argument("data_dir")
    rebuild.add_argument("warehouse_dir")
    rebuild.add_argument("--changed", nargs="+", choices=INPUTS, default=INPUTS)
    rebuild.set_defaults(command=_rebuild)

    help_text = "Run the daily job for the tenants whose loaded data is stale."
    watch = commands.add_parser("watch", parents=[output_parser], help=help_text)
    watch.add_argument("data_dir")
    watch.add_argument("warehouse_dir")
    watch.add_argument(
        "--checked-at", type=datetime.fromisoformat, help="default: the present"
    )
    watch.add_argument("--calendar", type=date.fromisoformat, nargs=2)
    watch.set_defaults(command=_watch, calendar=DEFAULT_CALENDAR)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Expose each keyword-only parameter of a job as a CLI option of the same type."""
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        if arg_type is bool:
            kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            is_tuple = typing.get_origin(parameter.annotation) is tuple
            kwargs = {
                "type": getattr(arg_type, "fromisoformat", arg_type),
                "nargs": "+" if is_tuple else None,
            }
        if name in ("run_time", "checked_at"):
            kwargs |= {"default": utc_now(), "help": "default: the present"}
        else:
            kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
        parser.add_argument("--" + name.replace("_", "-"), **kwargs)
