"""Command-line interface. See ``python -m starload --help``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import time
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload import catalog
from starload.operators.rows import union_by_name
from starload.plans.etl import WorkbookLoad, load_workbooks, run_audited
from starload.plans.feeds import FEEDS, Feed
from starload.plans.loading import Load, Rerun, load_rows
from starload.plans.resends import apply_resends
from starload.plans.revisions import delisted_files, withdraw_delisted
from starload.plans.transfer import export_facts, import_star
from starload.session import build_session
from starload.sources.fetch import (
    files_from_addresses,
    files_from_folder,
    files_from_store,
)
from starload.sources.manifest import read_manifest
from starload.sources.tables import read_sheet_rows, stream_table
from starload.sources.tries import FILE_ATTEMPTS, failed_tries, log_attempts
from starload.streaming.expenses import (
    DAILY_SPEND,
    REJECT_RATES,
    start_daily_spend,
    start_expense_load,
    start_reject_rates,
)
from starload.streaming.inventory import (
    SHELF_ALERTS,
    STOCK_COUNTS,
    open_alerts,
    start_inventory_workbooks,
    start_stockout_alerts,
)
from starload.warehouse.base import Warehouse
from starload.warehouse.jdbc import JdbcWarehouse
from starload.warehouse.parquet import ParquetWarehouse
from starload.warehouse.stored import STORED_TABLES, bootstrap_from_stored_tables

logger = logging.getLogger("starload")

# Stream name -> (start function, input table that defines the schema of its inbox files).
_STREAMS = {
    "expense_load": (start_expense_load, "expense_rows"),
    "reject_rates": (start_reject_rates, "expense_rows"),
    "daily_spend": (start_daily_spend, "stored_expense_facts"),
    "inventory_workbooks": (start_inventory_workbooks, "workbooks"),
    "stockout_alerts": (start_stockout_alerts, "inventory_rows"),
}
# Views computed from a stored table at read time.
_DERIVED_VIEWS = {
    **{
        view.table.name: (view.table, view.read)
        for view in (DAILY_SPEND, REJECT_RATES, STOCK_COUNTS, SHELF_ALERTS)
    },
    "stockout_alerts": (SHELF_ALERTS.table, open_alerts),
    "failed_files": (FILE_ATTEMPTS, failed_tries),
}
_DATABASE_HELP = 'a JSON file with "properties", "names" and "connections"'
_RESULT_HELP = (
    "write the result to this new Parquet folder instead of showing its first rows"
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 on failure and 2 on a usage error."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if usage_error := _get_usage_error(options):
        parser.error(usage_error)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        options.action(options)
    except Exception:
        logger.exception("%s failed", options.command)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starload", description="Load branch workbooks into a star warehouse."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    load = add_command("load", _load)
    load.add_argument(
        "--warehouse",
        required=True,
        help="a folder for Parquet tables, or a jdbc: address",
    )
    load.add_argument(
        "--feeds",
        nargs="+",
        choices=list(FEEDS),
        default=list(FEEDS),
        help="default: all",
    )
    source = load.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--rows",
        metavar="FOLDER",
        help="load expense_rows.parquet and inventory_rows.parquet",
    )
    source.add_argument(
        "--manifest",
        metavar="PATH",
        help="load the workbooks listed in a CSV or Parquet manifest",
    )
    fetch = load.add_mutually_exclusive_group()
    fetch.add_argument(
        "--folder",
        help="take the manifest's files from this folder instead of downloading them",
    )
    fetch.add_argument(
        "--store",
        metavar="PATH",
        help="take the manifest's files from this Parquet table of bodies",
    )
    fetch.add_argument(
        "--resent",
        metavar="PATH",
        help="apply this Parquet table of later answers to a dated manifest",
    )
    load.add_argument(
        "--file-log",
        metavar="FOLDER",
        help="keep a lasting log of every try at a file here",
    )
    load.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="the run to load; today for an undated manifest",
    )
    load.add_argument(
        "--rerun",
        choices=[mode.value for mode in Rerun],
        default="skip",
        help="for runs already loaded",
    )
    load.add_argument(
        "--start-from",
        metavar="FOLDER",
        help="begin absent tables with the stored_* tables here",
    )
    load.add_argument("--database", metavar="FILE", help=_DATABASE_HELP)

    withdraw = add_command("withdraw", _withdraw)
    withdraw.add_argument(
        "--warehouse",
        required=True,
        help="a folder of Parquet tables, or a jdbc: address",
    )
    withdraw.add_argument(
        "--feeds",
        nargs="+",
        choices=list(FEEDS),
        default=list(FEEDS),
        help="default: all",
    )
    withdraw.add_argument(
        "--manifest",
        required=True,
        metavar="PATH",
        help="lists all the files that are to stay",
    )
    withdraw.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="the run; today for an undated manifest",
    )
    withdraw.add_argument(
        "--dry-run", action="store_true", help="list the files and change nothing"
    )
    withdraw.add_argument("--result", metavar="FOLDER", help=_RESULT_HELP)
    withdraw.add_argument("--database", metavar="FILE", help=_DATABASE_HELP)

    import_ = add_command("import", _import)
    import_.add_argument(
        "--source", required=True, help="the jdbc: address of the database"
    )
    import_.add_argument("--warehouse", required=True, metavar="FOLDER")
    import_.add_argument("--database", metavar="FILE", help=_DATABASE_HELP)

    export = add_command("export", _export)
    export.add_argument(
        "--warehouse",
        required=True,
        help="a folder of Parquet tables, or a jdbc: address",
    )
    export.add_argument(
        "--to", required=True, metavar="FOLDER", help="gets one subfolder per feed"
    )
    export.add_argument("--database", metavar="FILE", help=_DATABASE_HELP)

    jobs = add_command("jobs", _list_jobs)
    jobs.add_argument("job", nargs="?", help="describe this job in full")

    run = add_command("run", _run_job)
    run.add_argument("job", help="a name from 'starload jobs'")
    run.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="the input tables, or a Parquet warehouse",
    )
    run.add_argument(
        "--output", metavar="FOLDER", help="where a job that writes tables keeps them"
    )
    run.add_argument("--result", metavar="FOLDER", help=_RESULT_HELP)

    stream = add_command("stream", _stream)
    stream.add_argument("stream", choices=list(_STREAMS))
    stream.add_argument(
        "--inbox", required=True, metavar="FOLDER", help="where new Parquet files land"
    )
    stream.add_argument("--warehouse", required=True, metavar="FOLDER")
    stream.add_argument(
        "--checkpoint",
        required=True,
        metavar="FOLDER",
        help="where the stream notes its progress",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes'; by default, catch up and end",
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="by default, all that have landed",
    )
    stream.add_argument(
        "--manifest", metavar="PATH", help="the dated manifest, for inventory_workbooks"
    )

    sql = add_command("sql", _query)
    sql.add_argument("statement", help="a Spark SQL query")
    sql.add_argument("--warehouse", required=True, metavar="FOLDER")
    sql.add_argument("--result", metavar="FOLDER", help=_RESULT_HELP)
    return parser


def _get_usage_error(options: argparse.Namespace) -> str | None:
    """Return an error message if the combination of options is invalid, otherwise None."""
    if options.command == "load":
        if options.rows and (
            options.folder or options.store or options.resent or options.file_log
        ):
            return "--folder, --store, --resent and --file-log go with --manifest"
        if options.database and not _is_jdbc_url(options.warehouse):
            return "--database goes with a jdbc: address"
    if options.command in ("jobs", "run") and options.job:
        job = catalog.discover_jobs().get(options.job)
        if job is None:
            return f"there is no job {options.job}; see 'starload jobs'"
        if (
            options.command == "run"
            and options.output
            and not catalog.writes_tables(job)
        ):
            return f"{options.job} writes no tables; use --result to keep its result"
    if options.command == "stream" and bool(options.manifest) != (
        options.stream == "inventory_workbooks"
    ):
        return "inventory_workbooks needs --manifest, and no other stream takes it"
    return None


def _load(options: argparse.Namespace) -> None:
    """Load workbooks or decoded rows into a warehouse. After a failure, the same command resumes."""
    warehouse = _open_warehouse(
        build_session(options.master), options.warehouse, options.database
    )
    # Open and validate every input before writing anything.
    loads = {
        FEEDS[name]: _prepare_load(warehouse, FEEDS[name], options)
        for name in options.feeds
    }
    if options.start_from:
        bootstrap_from_stored_tables(warehouse, options.start_from, *STORED_TABLES)
    run_audited(warehouse, loads).show(truncate=False)


def _withdraw(options: argparse.Namespace) -> None:
    """Remove loaded files from their runs if a corrected manifest no longer lists them."""
    warehouse = _open_warehouse(
        build_session(options.master), options.warehouse, options.database
    )
    manifest = read_manifest(warehouse.spark, options.manifest, options.run_date)
    step = delisted_files if options.dry_run else withdraw_delisted
    _write_or_show(
        union_by_name(step(warehouse, FEEDS[name], manifest) for name in options.feeds),
        options.result,
    )


def _import(options: argparse.Namespace) -> None:
    """Copy the star schema from a database into a Parquet warehouse, ready for incremental loads."""
    spark = build_session(options.master)
    import_star(
        _open_warehouse(spark, options.source, options.database),
        ParquetWarehouse(spark, options.warehouse),
    )


def _export(options: argparse.Namespace) -> None:
    """Publish all facts, with names, prices and calendar fields, as plain Parquet folders."""
    export_facts(
        _open_warehouse(
            build_session(options.master), options.warehouse, options.database
        ),
        options.to,
    )


def _list_jobs(options: argparse.Namespace) -> None:
    """List the checks, repairs, reports and other jobs; those marked * write tables."""
    jobs = catalog.discover_jobs()
    if options.job:
        print(inspect.getdoc(jobs[options.job]))
        return
    for name, job in jobs.items():
        print(
            f"{name:30} {'*' if catalog.writes_tables(job) else ' '} {catalog.get_job_description(job)}"
        )


def _run_job(options: argparse.Namespace) -> None:
    """Run one job."""
    folders = [options.data, options.output] if options.output else [options.data]
    _write_or_show(
        catalog.discover_jobs()[options.job](build_session(options.master), *folders),
        options.result,
    )


def _stream(options: argparse.Namespace) -> None:
    """Keep warehouse tables current from files that land in a folder."""
    spark = build_session(options.master)
    start_query, table = _STREAMS[options.stream]
    if options.manifest:
        start_query = partial(
            start_query, manifest=read_manifest(spark, options.manifest)
        )
    query = start_query(
        stream_table(spark, options.inbox, table, options.files_per_batch),
        warehouse=ParquetWarehouse(spark, options.warehouse),
        checkpoint=options.checkpoint,
        every=options.every,
    )
    query.awaitTermination()


def _query(options: argparse.Namespace) -> None:
    """Query the tables of a Parquet warehouse."""
    spark = build_session(options.master)
    warehouse = ParquetWarehouse(spark, options.warehouse)
    warehouse.create_views()
    for name, (table, build_view) in _DERIVED_VIEWS.items():
        if warehouse.exists(table):
            build_view(warehouse).createOrReplaceTempView(name)
    _write_or_show(spark.sql(options.statement), options.result)


def _write_or_show(df: DataFrame, folder: str | None) -> None:
    if folder:
        df.write.parquet(folder)
    else:
        df.show(truncate=40)


def _is_jdbc_url(location: str) -> bool:
    return location.startswith("jdbc:")


def _open_warehouse(
    spark: SparkSession, location: str, settings_file: str | None
) -> Warehouse:
    if not _is_jdbc_url(location):
        return ParquetWarehouse(spark, location)
    settings = (
        json.loads(Path(settings_file).read_text(encoding="utf-8"))
        if settings_file
        else {}
    )
    return JdbcWarehouse(spark, location, **settings)


def _prepare_load(
    warehouse: Warehouse, feed: Feed, options: argparse.Namespace
) -> Callable[[], Load | None]:
    spark = warehouse.spark
    rerun = Rerun(options.rerun)
    if options.rows:
        raw_df = read_sheet_rows(spark, options.rows, feed.rows_table)
        filtered_df = (
            raw_df.filter(F.col("run_date") == options.run_date)
            if options.run_date
            else raw_df
        )
        return partial(load_rows, warehouse, feed, filtered_df, rerun)
    manifest = read_manifest(spark, options.manifest, options.run_date)
    if options.resent:
        run_load = partial(
            apply_resends, warehouse, feed, manifest, spark.read.parquet(options.resent)
        )
    else:
        run_load = partial(
            load_workbooks,
            warehouse,
            feed,
            manifest,
            _build_fetcher(spark, options),
            rerun,
        )
    return lambda: _report_file_attempts(run_load(), manifest, options.file_log)


def _build_fetcher(
    spark: SparkSession, options: argparse.Namespace
) -> Callable[[DataFrame], DataFrame]:
    if options.folder:
        return partial(files_from_folder, folder=options.folder)
    if options.store:
        return partial(files_from_store, answers=spark.read.parquet(options.store))
    return files_from_addresses


def _report_file_attempts(
    result: WorkbookLoad, manifest: DataFrame, file_log: str | None
) -> Load | None:
    """Log a warning for each failed file, and persist all attempts if ``file_log`` is set."""
    report = result.report
    failures = report.filter("status <> 'ok'").select(
        "feed", "file_id", "branch_id", "run_date", "status", "detail"
    )
    for failure in failures.toLocalIterator():
        logger.warning("%s file %d of branch %d, run of %s: %s (%s)", *failure)
    if file_log:
        if "resend_id" in report.columns:
            attempt_columns = {
                "tried_on": F.col("fetched_on"),
                "try_id": F.col("resend_id"),
            }
        else:
            attempt_columns = {
                "tried_on": F.lit(date.today()),
                "try_id": F.lit(time.time_ns()),
            }
        log_attempts(
            ParquetWarehouse(report.sparkSession, file_log),
            manifest,
            report.withColumns(attempt_columns),
        )
    return result.load
