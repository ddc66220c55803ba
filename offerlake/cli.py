"""Command-line interface with one subcommand per job, for use with cron or any scheduler."""

from __future__ import annotations

import argparse
import importlib
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from offerlake import schemas
from offerlake.analytics.catalogue import ANALYSES
from offerlake.days import ALL_DATES, DateRanges
from offerlake.operators.audit import load_summary
from offerlake.operators.dictionaries import STANDARD_MEMBERS, create_member_names_df
from offerlake.operators.landing import Landing
from offerlake.operators.runs import (
    failed_steps,
    get_latest_attempts,
    build_step_ledger,
    step_timings,
)
from offerlake.operators.suggestions import suggest_members
from offerlake.plans.compaction import compact
from offerlake.plans.dashboard import publish_dashboard
from offerlake.plans.dictionaries import seed_members
from offerlake.plans.gold import build_gold
from offerlake.plans.history import add_to_history
from offerlake.plans.load import close_files, load_files
from offerlake.plans.receive import receive_deliveries
from offerlake.plans.refresh import (
    daily_refresh,
    refresh_changed_dates,
    get_refresh_summary,
)
from offerlake.plans.release import release_blocked_dates, restore_offers
from offerlake.plans.reports import (
    get_all_findings,
    report_warnings,
    get_warehouse_warnings,
)
from offerlake.plans.restatement import edit_members
from offerlake.plans.runs import recorded_run
from offerlake.plans.silver import build_silver
from offerlake.plans.views import publish_views, get_view_definitions
from offerlake.portals import PORTALS
from offerlake.session import build_session
from offerlake.sources.folder import BATCH_BYTES
from offerlake.sources.json_folder import JsonFolder
from offerlake.sources.run_log import RunLog
from offerlake.sources.usage import get_storage_sizes, get_unused_sizes
from offerlake.sources.warehouse import Warehouse
from offerlake.streaming.refresh import refresh_from_folder

MAX_DISPLAY_ROWS = 100

Command = Callable[[SparkSession, argparse.Namespace], None]


class JobFailed(Exception):
    """Raised when a job runs to completion but part of its work failed."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if any step failed, including the quality gate."""
    args = _build_parser().parse_args(argv)
    try:
        args.command(build_session(args.master), args)
    except JobFailed as error:
        print(error)
        return 1
    return 0


def _members(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import curated dimension members, restate affected facts, and seed the standard members."""
    warehouse = _warehouse(spark, args)
    if args.file:
        reader = spark.read.schema(schemas.DIM_MEMBERS).options(
            multiLine=True, mode="FAILFAST"
        )
        file_format = "json" if args.file.endswith(".json") else "parquet"
        edit_members(warehouse, reader.load(args.file, file_format))
    seed_members(warehouse, create_member_names_df(spark, STANDARD_MEMBERS))
    _show(
        "Members",
        warehouse.members.read().groupBy("dim_name").count().orderBy("dim_name"),
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process new files through Bronze, Silver, the quality gate and Gold."""
    warehouse = _warehouse(spark, args)
    days = _parse_date_ranges(args)
    with _logged_run(warehouse, days) as log:
        landing = _read_landing(warehouse, args, log)
        _show_refresh_summary(
            warehouse,
            daily_refresh(warehouse, landing, warehouse.dimensions(), days, log),
        )


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process loaded but unbuilt data through to Gold, and resume any interrupted work."""
    warehouse = _warehouse(spark, args)
    with _logged_run(warehouse) as log:
        _show_refresh_summary(
            warehouse, refresh_changed_dates(warehouse, warehouse.dimensions(), log)
        )


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally refresh the dates that have new files since the last catch-up."""
    warehouse = _warehouse(spark, args)
    with _logged_run(warehouse) as log:
        refresh_from_folder(
            warehouse,
            args.deliveries,
            warehouse.dimensions(),
            args.archive,
            log,
            args.batch_bytes,
        )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load delivered files into Bronze."""
    warehouse = _warehouse(spark, args)
    days = _parse_date_ranges(args)
    with _logged_run(warehouse, days) as log:
        landing = _read_landing(warehouse, args, log)
        load_files(warehouse, landing, days, args.portals, log)


def _silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild Silver from Bronze."""
    warehouse = _warehouse(spark, args)
    portals = warehouse.dimensions().known("portal", args.portals)
    with _logged_run(warehouse, _parse_date_ranges(args)) as log:
        build_silver(warehouse, _parse_date_ranges(args), portals, log=log)


def _gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the quality gate and rebuild Gold from Silver."""
    warehouse = _warehouse(spark, args)
    days = _parse_date_ranges(args)
    with _logged_run(warehouse, days) as log:
        build_gold(
            warehouse, warehouse.silver(days), warehouse.dimensions(), days, log=log
        )


def _release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine offers that fail the quality gate and publish the other offers for those dates."""
    warehouse = _warehouse(spark, args)
    days = _parse_date_ranges(args)
    with _logged_run(warehouse, days) as log:
        release_blocked_dates(warehouse, warehouse.dimensions(), days, log=log)


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add accepted values to the quality gate and restore quarantined offers that now pass."""
    warehouse = _warehouse(spark, args)
    days = _parse_date_ranges(args)
    with _logged_run(warehouse, days) as log:
        restore_offers(
            warehouse, warehouse.dimensions(), map(tuple, args.accept), days, log
        )


def _suggest(spark: SparkSession, args: argparse.Namespace) -> None:
    """List unmatched names and suggest dimension members for likely misspellings."""
    warehouse = _warehouse(spark, args)
    suggestions_df = suggest_members(
        warehouse.silver(_parse_date_ranges(args)), warehouse.dimensions()
    )
    _output_result(suggestions_df.orderBy("mentions", ascending=False), args)


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the monthly demand and pay table for dashboards."""
    publish_dashboard(_warehouse(spark, args))


def _history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add delivered files to the history of each offer's title, employer and pay."""
    records_df = JsonFolder.read(
        spark, args.deliveries, _parse_date_ranges(args)
    ).records
    _output_result(
        add_to_history(records_df, args.table).read().drop("sightings"), args
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report on loads and the latest run, and save the warnings for the latest date."""
    warehouse = _warehouse(spark, args)
    days = _parse_date_ranges(args)
    latest_run_df = (
        warehouse.runs.read().orderBy("start_time", ascending=False).limit(1)
    )
    steps_df = build_step_ledger(
        warehouse.run_events().join(latest_run_df, "run_id", "left_semi")
    )
    loads_df = load_summary(warehouse.audit.read(days))
    warnings = get_warehouse_warnings(warehouse, days)
    daily_runs_df = get_latest_attempts(warehouse.daily_runs.read(days))
    sections = {
        "loads": loads_df.orderBy("file_date", "portal", ascending=False),
        "quarantined_files": warehouse.quarantine.read().orderBy(
            "arrived_at", ascending=False
        ),
        "daily_runs": daily_runs_df.orderBy("run_date", ascending=False),
        "latest_run": latest_run_df.drop("error_excerpt"),
        "steps": step_timings(steps_df).orderBy("step_no").drop("step_id", "run_id"),
        "failures": failed_steps(steps_df).select(
            "step_name", "failure_kind", "error_details"
        ),
        "warnings": report_warnings(warehouse, warnings).orderBy("warning_name"),
    }
    if args.output:
        sections["findings"] = get_all_findings(warnings)
    for name, section_df in sections.items():
        if args.output:
            section_df.write.parquet(f"{args.output}/{name}")
        else:
            _show(name.replace("_", " ").capitalize(), section_df)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files in every table."""
    tables = _warehouse(spark, args).tables.values()
    failures = [
        f"{table.path} {result.period}"
        for table in tables
        for result in compact(table)
        if result.error
    ]
    if failures:
        raise JobFailed(f"Could not compact: {', '.join(failures)}")


def _close(spark: SparkSession, args: argparse.Namespace) -> None:
    """Finalize the load status of old files and stop retaining their received records."""
    warehouse = _warehouse(spark, args)
    days = DateRanges.between(last=args.until)
    with _logged_run(warehouse, days) as log:
        close_files(warehouse, days, log)


def _sizes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show storage usage by table and layer, along with the size of superseded folders."""
    tables = _warehouse(spark, args).tables
    sizes_df = get_storage_sizes(tables).join(
        get_unused_sizes(tables), ["layer", "table_name"], "left"
    )
    _show("Storage", sizes_df.fillna(0).orderBy("size_bytes", ascending=False))


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List folders that are no longer referenced by any table."""
    for table in _warehouse(spark, args).tables.values():
        for path in table.paths(table.unused_folders()):
            print(path)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL statement against the warehouse's tables and diagnostic views."""
    warehouse = _warehouse(spark, args)
    tokens = re.findall(r"\w+", args.statement.lower())
    publish_views(
        warehouse, names=get_view_definitions(warehouse).keys() & tokens or None
    )
    _output_result(spark.sql(args.statement), args)


def _analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a market analysis on the warehouse's offers."""
    warehouse = _warehouse(spark, args)
    _output_result(
        ANALYSES[args.name](
            warehouse.silver(_parse_date_ranges(args)), warehouse.dimensions()
        ),
        args,
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query against a folder of input tables."""
    module_name, _, function_name = args.name.partition(".")
    query = getattr(
        importlib.import_module(f"offerlake.queries.{module_name}"), function_name
    )
    _output_result(query(spark, args.tables), args)


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show("Result", result_df)


@contextmanager
def _logged_run(warehouse: Warehouse, days: DateRanges = ALL_DATES) -> Iterator[RunLog]:
    with recorded_run(warehouse, days) as log:
        yield log
    if log.failed_steps:
        raise JobFailed(
            f"Failed steps of run {log.run_id}: {', '.join(log.failed_steps)}"
        )


def _read_landing(
    warehouse: Warehouse, args: argparse.Namespace, log: RunLog
) -> Landing:
    landing = receive_deliveries(
        warehouse, args.deliveries, _parse_date_ranges(args), args.archive, log
    )
    return landing.as_if_punctual() if args.punctual else landing


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, grain=args.grain)


def _parse_date_ranges(args: argparse.Namespace) -> DateRanges:
    return (
        DateRanges.of(args.date)
        if args.date
        else DateRanges.between(args.since, args.until)
    )


def _show_refresh_summary(warehouse: Warehouse, dates: Iterable[date]) -> None:
    _show(
        "Dates",
        get_refresh_summary(warehouse, DateRanges.of(dates)).orderBy("offer_date"),
    )


def _show(title: str, df: DataFrame) -> None:
    print(title)
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    (
        warehouse_args,
        date_args,
        portal_args,
        delivery_args,
        backfill_args,
        output_args,
    ) = (argparse.ArgumentParser(add_help=False) for _ in range(6))
    warehouse_args.add_argument("warehouse", help="the warehouse's root folder")
    warehouse_args.add_argument(
        "--grain",
        choices=["day", "month"],
        default="month",
        help="how a backfill is divided",
    )
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    date_args.add_argument(
        "--date", **date_kwargs, action="append", help="only this file date; repeatable"
    )
    date_args.add_argument(
        "--since", **date_kwargs, help="without --date: the first file date"
    )
    date_args.add_argument(
        "--until", **date_kwargs, help="without --date: the last file date"
    )
    portal_args.add_argument(
        "--portals", nargs="+", choices=list(PORTALS), default=list(PORTALS)
    )
    delivery_args.add_argument(
        "deliveries", help="the folder that holds the YYYYMMDD folders"
    )
    delivery_args.add_argument(
        "--archive", help="a folder to copy the files to once they are read"
    )
    backfill_args.add_argument(
        "--punctual",
        action="store_true",
        help="take old files to have arrived on their own dates",
    )
    output_args.add_argument(
        "--output", help="a new folder to write the result to, as Parquet"
    )

    parser = argparse.ArgumentParser(prog="offerlake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command: Command, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(name, help=command.__doc__, parents=parents)
        subparser.set_defaults(command=command)
        return subparser

    members_parser = add_command("members", _members, warehouse_args)
    members_parser.add_argument(
        "--file", help="the members, as Parquet or as a .json array"
    )
    add_command(
        "refresh", _refresh, warehouse_args, delivery_args, date_args, backfill_args
    )
    add_command("catch-up", _catch_up, warehouse_args, delivery_args).add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="how much to take to Gold at a time",
    )
    add_command(
        "load",
        _load,
        warehouse_args,
        delivery_args,
        date_args,
        portal_args,
        backfill_args,
    )
    add_command("build", _build, warehouse_args)
    add_command("silver", _silver, warehouse_args, date_args, portal_args)
    add_command("gold", _gold, warehouse_args, date_args)
    add_command("release", _release, warehouse_args, date_args)
    add_command("restore", _restore, warehouse_args, date_args).add_argument(
        "--accept",
        nargs=3,
        action="append",
        default=[],
        metavar=("TABLE", "COLUMN", "VALUE"),
    )
    add_command("suggest", _suggest, warehouse_args, date_args, output_args)
    add_command("dashboard", _dashboard, warehouse_args)
    history_parser = add_command("history", _history, date_args, output_args)
    history_parser.add_argument("table", help="the folder of the history table")
    history_parser.add_argument(
        "deliveries", help="the folder that holds the YYYYMMDD folders"
    )
    add_command("report", _report, warehouse_args, date_args, output_args)
    add_command("compact", _compact, warehouse_args)
    add_command("close", _close, warehouse_args).add_argument(
        "--until", **date_kwargs, required=True, help="the last file date to close"
    )
    add_command("sizes", _sizes, warehouse_args)
    add_command("unused", _unused, warehouse_args)
    add_command("sql", _sql, warehouse_args, output_args).add_argument("statement")
    add_command(
        "analyse", _analyse, warehouse_args, date_args, output_args
    ).add_argument("name", choices=list(ANALYSES))
    query_parser = add_command("query", _query, output_args)
    query_parser.add_argument(
        "name", help="module and function, such as market.top_employers"
    )
    query_parser.add_argument("tables", help="the folder of input tables")
    return parser
