"""Run warehouse jobs from a shell or a scheduler. A failed job exits with status 1."""

from __future__ import annotations

import datetime as dt
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermill.catalog import discover_queries
from ordermill.plans.arrivals import unloaded_files
from ordermill.plans.daily import run_daily_load, run_log
from ordermill.plans.erasure import erase_inactive_customers
from ordermill.plans.migrate import import_orders
from ordermill.plans.quarantine import load_files_with_quarantine
from ordermill.plans.recovery import roll_back
from ordermill.plans.release import MIN_ROWS, check_release
from ordermill.plans.reload import reload_table
from ordermill.plans.star import build_star_schema
from ordermill.reports.dashboard import dashboard_tiles
from ordermill.session import build_session
from ordermill.sources.export import export_csv
from ordermill.sources.lookup import LOOKUP_COLUMNS, TableLookups
from ordermill.streaming.ingest import FileIngest
from ordermill.warehouse import Warehouse, open_orders_table, get_or_create_orders_table

# A command returns False if its job ran but did not succeed.
Command = Callable[[SparkSession, Namespace], bool | None]


def _cmd_setup(spark: SparkSession, args: Namespace) -> None:
    """Create the orders table if it does not exist, and list the objects available to SQL."""
    table = get_or_create_orders_table(spark, args.table_dir)
    if args.from_parquet:
        import_orders(table, spark.read.parquet(args.from_parquet), args.buckets)
    if args.lookups:
        TableLookups(table).set_up()
    Warehouse(table).describe().show(truncate=False)


def _cmd_load(spark: SparkSession, args: Namespace) -> bool:
    """Run the daily load for every new or changed file drop up to the run date."""
    if args.quarantine:
        table = get_or_create_orders_table(spark, args.table_dir)
        result = load_files_with_quarantine(table, args.landing_dir, args.run_date)
        return result is None or result.failed_check is None
    runs = run_daily_load(spark, args.landing_dir, args.table_dir, args.run_date)
    return all(run.succeeded for run in runs)


def _cmd_runs(spark: SparkSession, args: Namespace) -> None:
    """Show the run log of the daily job, latest run first."""
    log = run_log(spark, open_orders_table(spark, args.table_dir).path)
    _write_or_show(log.read().orderBy("run_no", "drop_date", ascending=False), args)


def _cmd_unloaded(spark: SparkSession, args: Namespace) -> None:
    """List the landing files that the latest load did not ingest, with the reason for each."""
    _write_or_show(
        unloaded_files(open_orders_table(spark, args.table_dir)).read().orderBy("path"),
        args,
    )


def _cmd_lookup(spark: SparkSession, args: Namespace) -> None:
    """Fetch the current order lines that match a value in one of the five lookup columns."""
    value = (
        dt.date.fromisoformat(args.value) if args.column == "order_date" else args.value
    )
    _write_or_show(
        TableLookups(open_orders_table(spark, args.table_dir)).find(args.column, value),
        args,
    )


def _cmd_erase(spark: SparkSession, args: Namespace) -> None:
    """Erase inactive customers from all table versions, and print the old directories to purge."""
    for directory in erase_inactive_customers(
        open_orders_table(spark, args.table_dir), args.cutoff
    ):
        print(directory)


def _cmd_star_schema(spark: SparkSession, args: Namespace) -> None:
    """Write a star schema with customer, product and location dimensions to a new directory."""
    build_star_schema(open_orders_table(spark, args.table_dir).read(), args.star_dir)


def _cmd_reload(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the table from all landing files, skipping data that cannot be loaded."""
    reload_table(get_or_create_orders_table(spark, args.table_dir), args.landing_dir)


def _cmd_rollback(spark: SparkSession, args: Namespace) -> None:
    """Roll back all loads after the given timestamp."""
    roll_back(open_orders_table(spark, args.table_dir), args.to)


def _cmd_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the table into a single bucketed segment to avoid merging on read."""
    open_orders_table(spark, args.table_dir).compact(args.buckets)


def _cmd_watch(spark: SparkSession, args: Namespace) -> None:
    """Append the records of each new landing file to a table, exactly once."""
    FileIngest(spark, args.ingest_dir).start(
        args.landing_dir, every=args.every
    ).awaitTermination()


def _cmd_check_release(spark: SparkSession, args: Namespace) -> bool:
    """Run the whole flow on a fresh warehouse and judge the outcome."""
    report = check_release(spark, args.landing_dir, args.table_dir, args.min_rows)
    for check in report.checks:
        print(
            f"{'ok' if check.passed else 'FAILED':8}{check.check_name}: {check.observed}"
        )
    return report.passed


def _cmd_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement against raw_orders or the nine views."""
    _write_or_show(
        Warehouse(open_orders_table(spark, args.table_dir)).sql(args.statement), args
    )


def _cmd_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Compute all dashboard tiles from the current version of the table."""
    _write_or_show(
        dashboard_tiles(open_orders_table(spark, args.table_dir).read()), args
    )


def _cmd_export(spark: SparkSession, args: Namespace) -> None:
    """Export the table to a new directory as CSV files in the source feed format."""
    export_csv(open_orders_table(spark, args.table_dir).read(), args.csv_dir)


def _cmd_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on the Parquet datasets in a data directory."""
    _write_or_show(discover_queries()[args.name](spark, args.data_dir), args)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ordermill", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *positional: str, has_result: bool = False
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in positional:
            subparser.add_argument(argument)
        if has_result:
            subparser.add_argument(
                "--output", help="write the whole result to a new Parquet folder"
            )
            subparser.add_argument(
                "--show", type=int, default=50, help="rows to print otherwise"
            )
        return subparser

    setup = add_command("setup", _cmd_setup, "table_dir")
    setup.add_argument(
        "--from-parquet", help="existing order lines to fill an empty table with"
    )
    setup.add_argument(
        "--buckets", type=int, help="hash these into so many files by key"
    )
    setup.add_argument(
        "--lookups", action="store_true", help="keep copies for fast lookups"
    )
    load = add_command("load", _cmd_load, "landing_dir", "table_dir")
    load.add_argument("--run-date", type=dt.date.fromisoformat, default=dt.date.today())
    load.add_argument(
        "--quarantine", action="store_true", help="set bad records aside and go on"
    )
    add_command("runs", _cmd_runs, "table_dir", has_result=True)
    add_command("unloaded", _cmd_unloaded, "table_dir", has_result=True)
    lookup = add_command("lookup", _cmd_lookup, "table_dir", has_result=True)
    lookup.add_argument("column", choices=LOOKUP_COLUMNS)
    lookup.add_argument("value")
    erase = add_command("erase", _cmd_erase, "table_dir")
    erase.add_argument("--cutoff", type=dt.date.fromisoformat, required=True)
    add_command("star", _cmd_star_schema, "table_dir", "star_dir")
    add_command("reload", _cmd_reload, "landing_dir", "table_dir")
    rollback = add_command("rollback", _cmd_rollback, "table_dir")
    rollback.add_argument("--to", type=dt.datetime.fromisoformat, required=True)
    compact = add_command("compact", _cmd_compact, "table_dir")
    compact.add_argument(
        "--buckets", type=int, help="by default as many as suit its size"
    )
    watch = add_command("watch", _cmd_watch, "landing_dir", "ingest_dir")
    watch.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )
    release = add_command(
        "release-check", _cmd_check_release, "landing_dir", "table_dir"
    )
    release.add_argument("--min-rows", type=int, default=MIN_ROWS)
    add_command("sql", _cmd_sql, "table_dir", "statement", has_result=True)
    add_command("dashboard", _cmd_dashboard, "table_dir", has_result=True)
    add_command("export", _cmd_export, "table_dir", "csv_dir")
    query = add_command("query", _cmd_query, "data_dir", has_result=True)
    queries = discover_queries()
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name:28}{query_fn.__doc__}" for name, query_fn in queries.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ordermill").setLevel(logging.INFO)
    return 1 if args.run(build_session(args.master), args) is False else 0
