"""Handle files that are re-fetched after their run: late-arriving, corrected or repeatedly failing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.joins import lookup
from starload.operators.rows import union_by_name
from starload.plans.etl import WorkbookLoad, load_listed_workbooks
from starload.plans.feeds import FEEDS, Feed
from starload.plans.loading import loaded_facts, store_dimensions
from starload.plans.revisions import RESEND_REPORT, upsert_files, report_file_statuses
from starload.scratch import materialize, materialize_with_metrics, spooled
from starload.sources.fetch import join_resends_to_manifest
from starload.sources.sheets import decode, extract_raw_rows
from starload.sources.tables import read_table
from starload.warehouse.base import Warehouse
from starload.warehouse.parquet import open_warehouse

_RESEND_ORDER = ("fetched_on", "resend_id")


def apply_resends(
    warehouse: Warehouse, feed: Feed, manifest: DataFrame, answers: DataFrame
) -> WorkbookLoad:
    """Apply resends of the manifest's files, with the same result as applying them sequentially.

    The latest successful resend replaces a manifest entry's file, so only that run and branch change. Failed
    resends are reported but change no data, and previously applied resends are skipped.
    """
    resend_history = warehouse.read(RESEND_REPORT).filter(F.col("feed") == feed.name)
    if warehouse.exists(RESEND_REPORT):
        answers = lookup(
            answers, resend_history.select("resend_id"), ["resend_id"], "left_anti"
        )
    manifest_entries = manifest.filter(F.col("feed") == feed.name).drop("source_uri")
    with spooled(decode(join_resends_to_manifest(manifest_entries, answers))) as sheets:
        report, runs = report_file_statuses(feed, sheets, *_RESEND_ORDER)
        if not runs:
            return WorkbookLoad(report, None)
        _store_resend_dimensions(warehouse, feed, sheets, report)
        successful = report.unionByName(resend_history).filter("status = 'ok'")
        latest = successful.groupBy("file_id").agg(
            F.max(F.struct(*_RESEND_ORDER))["resend_id"].alias("resend_id")
        )
        resends_to_apply = report.join(latest, ["file_id", "resend_id"]).select(
            "resend_id", "run_date"
        )
        resends_to_apply, metrics = materialize_with_metrics(
            resends_to_apply, runs=F.collect_set("run_date")
        )
        latest_sheets = lookup(
            sheets, resends_to_apply.select("resend_id"), ["resend_id"], "left_semi"
        )
        load = (
            upsert_files(warehouse, feed, latest_sheets, metrics["runs"])
            if metrics["runs"]
            else None
        )
    warehouse.append(RESEND_REPORT, report)
    return WorkbookLoad(report, load)


def load_with_resends(warehouse: Warehouse, data_dir: str) -> Warehouse:
    """Load both feeds from a data directory, and then apply its ``resent_workbooks``."""
    manifest, resends = (
        read_table(warehouse.spark, data_dir, name)
        for name in ("branch_files", "resent_workbooks")
    )
    for feed in FEEDS.values():
        load_listed_workbooks(warehouse, data_dir, feed)
    for feed in FEEDS.values():
        apply_resends(warehouse, feed, manifest, resends)
    return warehouse


def load_late_branch_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the workbooks, apply late-arriving and corrected files, and return the resulting facts for both feeds.

    One row per fact in the manifest's runs, joined to its expense type or product. Columns that don't apply to a
    feed are null. ``branch_revisions`` records the number of facts removed and added per run and branch.
    """
    warehouse = load_with_resends(open_warehouse(spark, output_dir), data_dir)
    facts = union_by_name(
        to_member_schema(loaded_facts(warehouse, feed), feed) for feed in FEEDS.values()
    )
    measures = ("amount_spent", "unit_price", "stock_level")
    return facts.select(
        "feed",
        "run_date",
        "branch_id",
        "date_id",
        "member_id",
        "member_name",
        *measures,
    )


def to_member_schema(df: DataFrame, feed: Feed) -> DataFrame:
    """Add ``feed`` and rename the dimension columns to ``member_id`` and ``member_name`` so feeds can be unioned."""
    column_mapping = {
        feed.dimension.id_column: "member_id",
        feed.dimension.keys[0]: "member_name",
    }
    return df.withColumnsRenamed(column_mapping).withColumn("feed", F.lit(feed.name))


def _store_resend_dimensions(
    warehouse: Warehouse, feed: Feed, sheets: DataFrame, report: DataFrame
) -> None:
    """Merge the dimension members and dates of every successful resend, including superseded ones.

    Each resend is cleaned independently, and its fetch date and ID determine its position in source order.
    """
    rekeyed_sheets = sheets.withColumns(
        {"file_id": F.col("resend_id"), "branch_id": F.col("resend_id")}
    )
    fetch_dates = report.select(F.col("resend_id").alias("file_id"), "fetched_on")
    entries = lookup(
        feed.entries(extract_raw_rows(rekeyed_sheets, feed.layout)),
        fetch_dates,
        ["file_id"],
    )
    store_dimensions(
        warehouse,
        feed,
        materialize(entries.withColumn("run_date", F.col("fetched_on"))),
    )
