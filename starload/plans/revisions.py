"""Incremental file loads that keep each branch's facts in sync with its current files.

Deduplication spans all files of a branch and run, so a file can't be replaced in isolation: its rows may
duplicate those of another file. The warehouse therefore retains the raw rows of every loaded file, and a
new file triggers reprocessing of its branch from those rows. Raw rows are written first, then the facts, and
only then is the file recorded as loaded or withdrawn. Retrying the call after a crash repeats the same steps.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.dates import in_dates
from starload.operators.dedup import collect_distinct_days
from starload.operators.joins import lookup, pin_and_weigh
from starload.plans.feeds import Feed
from starload.plans.loading import Load, Rerun, load_rows
from starload.scratch import materialize, materialize_with_metrics
from starload.sources.sheets import (
    FAILURE_STATUSES,
    SOURCE_REPORT,
    build_file_report,
    extract_raw_rows,
)
from starload.warehouse.base import LoadError, Warehouse
from starload.warehouse.schema import BRANCH_RUN_KEY, Table

logger = logging.getLogger(__name__)

BRANCH_REVISIONS = Table(
    "branch_revisions",
    "logged_at timestamp, feed string, run_date date, branch_id bigint, facts_withdrawn bigint, facts_added bigint",
)
RESEND_REPORT = Table(
    "resend_report", f"{SOURCE_REPORT.columns}, resend_id bigint, fetched_on date"
)
# A withdrawal cancels the file's first ``n_loads`` loads, so ordering loads and withdrawals needs no timestamps.
WITHDRAWN_FILES = Table(
    "withdrawn_files",
    "logged_at timestamp, feed string, run_date date, branch_id bigint, file_id bigint, n_loads bigint",
)

# A recurring manifest reuses the same file ids in every run, so ``file_id`` alone is not unique.
_FILE_KEY = [*BRANCH_RUN_KEY, "file_id"]


def get_pending_files(
    warehouse: Warehouse, feed: Feed, manifest: DataFrame
) -> DataFrame:
    """Return the manifest entries that are not loaded. Runs with facts but no file tracking count as complete."""
    entries = manifest.filter(
        ~in_dates("run_date", _find_runs_without_files(warehouse, feed))
    )
    if not warehouse.exists(SOURCE_REPORT) and not warehouse.exists(RESEND_REPORT):
        return entries
    return entries.join(
        get_loaded_files(warehouse, feed), _FILE_KEY, "left_anti"
    ).select(*manifest.columns)


def get_loaded_files(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return the files that were loaded, initially or from a resend, and have not been withdrawn since."""
    feed_filter = F.col("feed") == feed.name
    attempts = warehouse.read(SOURCE_REPORT).unionByName(
        warehouse.read(RESEND_REPORT), allowMissingColumns=True
    )
    loads = (
        attempts.filter(feed_filter & (F.col("status") == "ok"))
        .groupBy(_FILE_KEY)
        .agg(F.count("*").alias("n_loads"))
    )
    return loads.join(
        warehouse.read(WITHDRAWN_FILES).filter(feed_filter),
        [*_FILE_KEY, "n_loads"],
        "left_anti",
    )


def delisted_files(warehouse: Warehouse, feed: Feed, manifest: DataFrame) -> DataFrame:
    """Return the loaded files that the manifest no longer lists under the same branch and ``file_id``.

    Only runs with a manifest entry for this feed are checked, so one week's manifest doesn't affect other weeks.
    """
    listed = manifest.filter(F.col("feed") == feed.name)
    loaded = get_loaded_files(warehouse, feed).filter(
        in_dates("run_date", collect_distinct_days(listed, "run_date"))
    )
    return loaded.join(listed, _FILE_KEY, "left_anti").select(
        F.lit(feed.name).alias("feed"), *_FILE_KEY, "n_loads"
    )


def withdraw_delisted(
    warehouse: Warehouse, feed: Feed, manifest: DataFrame
) -> DataFrame:
    """Remove the `delisted_files` from their runs and return them.

    Affected branches are reprocessed from their remaining files, which restores rows that were dropped as
    duplicates of withdrawn rows. Other branches and all dimension members are retained. A file that is
    relisted later is fetched by the next load.
    """
    files, metrics = materialize_with_metrics(
        delisted_files(warehouse, feed, manifest), runs=F.collect_set("run_date")
    )
    run_dates = metrics["runs"]
    if untracked_runs := _find_runs_without_files(warehouse, feed) & set(run_dates):
        raise LoadError(
            f"the {feed.name} run of {min(untracked_runs)} has no record of its files; replace it whole"
        )
    if run_dates:
        empty_raw = warehouse.read(feed.file_rows, run_dates).limit(0)
        _revise_branch_facts(
            warehouse, feed, empty_raw, files.select(_FILE_KEY), run_dates, append=False
        )
        warehouse.append(
            WITHDRAWN_FILES, files.withColumn("logged_at", F.current_timestamp())
        )
    return files


def report_file_statuses(
    feed: Feed, sheets: DataFrame, *tags: str
) -> tuple[DataFrame, list[date]]:
    """Log a warning per failure status. Return the file report and the run dates with at least one ``ok`` file."""
    status = F.col("status")
    metric_exprs = {"runs": F.collect_set(F.when(status == "ok", F.col("run_date")))}
    for failure in FAILURE_STATUSES:
        metric_exprs[failure] = F.count_if(status == failure)
        metric_exprs[f"{failure}_example"] = F.min(
            F.when(status == failure, F.concat_ws(": ", "file_id", "detail"))
        )
    report, metrics = materialize_with_metrics(
        build_file_report(sheets, *tags), **metric_exprs
    )
    for failure in filter(metrics.get, FAILURE_STATUSES):
        example = metrics[f"{failure}_example"]
        logger.warning(
            "%s: skipping %d files (%s), such as %s",
            feed.name,
            metrics[failure],
            failure,
            example,
        )
    return report, metrics["runs"]


def upsert_files(
    warehouse: Warehouse,
    feed: Feed,
    sheets: DataFrame,
    run_dates: Collection[date],
    append: bool = False,
) -> Load:
    """Upsert the successfully read files in ``sheets`` and update the facts of the affected branches.

    ``run_dates`` are the runs that the sheets belong to. With ``append``, facts are added regardless of existing ones.
    """
    raw = extract_raw_rows(sheets, feed.layout)
    if not feed.layout.closed:
        raw = raw.withColumn("extra_cells", F.to_json("extra_cells"))
    tracked_runs = warehouse.days(feed.file_rows) & set(run_dates)
    untracked_runs = _find_runs_without_files(warehouse, feed) & set(run_dates)
    if untracked_runs and append:
        if tracked_runs:
            raise LoadError(
                f"the {feed.name} run of {min(untracked_runs)} has no record of its files; add to it on its own"
            )
        return load_rows(warehouse, feed, raw, Rerun.APPEND, run_dates)
    if untracked_runs:
        _require_every_branch(
            warehouse, feed, build_file_report(sheets), untracked_runs
        )
    elif not tracked_runs:
        return _append_new_branches(warehouse, feed, raw, run_dates)
    return _revise_branch_facts(
        warehouse,
        feed,
        raw,
        build_file_report(sheets).filter("status = 'ok'").select(_FILE_KEY),
        run_dates,
        append,
    )


def _append_new_branches(
    warehouse: Warehouse, feed: Feed, raw: DataFrame, run_dates: Collection[date]
) -> Load:
    """Append rows for branches that have no data in these runs yet, without rewriting existing data."""
    write_raw_rows = partial(
        warehouse.write_days, feed.file_rows, raw, run_dates, replace=False
    )
    return load_rows(
        warehouse, feed, raw, Rerun.APPEND, run_dates, before_facts=write_raw_rows
    )


def _revise_branch_facts(
    warehouse: Warehouse,
    feed: Feed,
    raw: DataFrame,
    files: DataFrame,
    run_dates: Collection[date],
    append: bool,
) -> Load:
    branches, n_bytes = pin_and_weigh(files.select(*BRANCH_RUN_KEY).distinct())

    def read_branch_rows(table: Table) -> DataFrame:
        return lookup(
            warehouse.read(table, run_dates),
            branches,
            BRANCH_RUN_KEY,
            "left_semi",
            n_bytes,
        )

    def count_branch_facts(count_column: str) -> DataFrame:
        counts = (
            read_branch_rows(feed.facts)
            .groupBy(*BRANCH_RUN_KEY)
            .agg(F.count("*").alias(count_column))
        )
        return branches.join(counts, list(BRANCH_RUN_KEY), "left").fillna(
            {count_column: 0}
        )

    counts_before, metrics = materialize_with_metrics(
        count_branch_facts("before"), any=F.bool_or(F.col("before") > 0)
    )
    existing_rows = read_branch_rows(feed.file_rows)
    if not metrics["any"] and existing_rows.isEmpty():
        load = _append_new_branches(warehouse, feed, raw, run_dates)
    else:
        merged_rows = materialize(
            lookup(existing_rows, files, _FILE_KEY, "left_anti").unionByName(raw)
        )
        write_raw_rows = partial(
            warehouse.replace_branches, feed.file_rows, merged_rows, run_dates, branches
        )
        rows, rerun = (raw, Rerun.APPEND) if append else (merged_rows, Rerun.REPLACE)
        load = load_rows(
            warehouse, feed, rows, rerun, run_dates, branches, write_raw_rows
        )
    n_retained = F.col("before") if append else F.lit(0)
    audit_columns = {
        "feed": F.lit(feed.name),
        "facts_withdrawn": F.col("before") - n_retained,
        "facts_added": F.col("after") - n_retained,
    }
    changes = counts_before.join(
        count_branch_facts("after"), list(BRANCH_RUN_KEY)
    ).withColumns(audit_columns)
    warehouse.append(
        BRANCH_REVISIONS, changes.withColumn("logged_at", F.current_timestamp())
    )
    return load


def _find_runs_without_files(warehouse: Warehouse, feed: Feed) -> set[date]:
    """Return the run dates that have facts but no file tracking, e.g. after loading decoded rows directly."""
    return warehouse.days(feed.facts) - warehouse.days(feed.file_rows)


def _require_every_branch(
    warehouse: Warehouse, feed: Feed, report: DataFrame, run_dates: Collection[date]
) -> None:
    """Raise if a stored branch is missing or a file failed: partially replacing an untracked run could lose facts."""
    report = report.filter(in_dates("run_date", run_dates))
    missing_branches = (
        warehouse.read(feed.facts, run_dates)
        .select(*BRANCH_RUN_KEY)
        .subtract(report.select(*BRANCH_RUN_KEY))
    )
    if incomplete := missing_branches.union(
        report.filter("status <> 'ok'").select(*BRANCH_RUN_KEY)
    ).first():
        raise LoadError(
            f"the {feed.name} run of {incomplete.run_date} has no record of its files, so it can only be replaced whole, "
            f"but a file of branch {incomplete.branch_id} is missing or has failed"
        )
