"""Data quality checks for branch delivery problems that don't cause a load to fail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from starload.functions.dates import date_array
from starload.functions.text import ascii_lower, strip
from starload.operators.dedup import collect_distinct_days, keep_first
from starload.scratch import materialize
from starload.sources.fetch import HTTP_OK, read_manifest_files
from starload.sources.sheets import (
    LAYOUTS,
    decode,
    key_headers_by_feed,
    read_manifest_sheets,
)
from starload.sources.tables import read_table


def find_header_changes(sheets: DataFrame) -> DataFrame:
    """Find files whose set of headers differs from that of the source's previous readable file."""
    history_window = _source_history_window()
    files = (
        sheets.filter("row_no = 1 AND status IN ('ok', 'missing_columns')")
        .withColumn("now", F.sort_array(F.array_distinct("texts")))
        .withColumns(
            {
                "before": F.lag("now").over(history_window),
                "previous_file_id": F.lag("file_id").over(history_window),
            }
        )
    )
    return files.filter(F.col("now") != F.col("before")).select(
        "file_id",
        "previous_file_id",
        "feed",
        "branch_id",
        "run_date",
        F.array_except("now", "before").alias("added_headers"),
        F.array_except("before", "now").alias("removed_headers"),
    )


def find_stale_files(manifest: DataFrame, answers: DataFrame) -> DataFrame:
    """Find files identical to the source's previous file and compute their staleness. Only digests are shuffled."""
    valid_responses = answers.filter(
        (F.col("http_status") == HTTP_OK) & (F.octet_length("file_bytes") > 0)
    )
    files = manifest.join(
        valid_responses.select("file_id", F.sha2("file_bytes", 256).alias("digest")),
        "file_id",
    )
    history_window = _source_history_window()
    changed_file = F.when(~F.col("stale"), F.struct("file_id", "run_date"))
    return (
        files.withColumn(
            "stale", F.col("digest").eqNullSafe(F.lag("digest").over(history_window))
        )
        .withColumn(
            "original", F.last(changed_file, ignorenulls=True).over(history_window)
        )
        .filter("stale")
        .select(
            "file_id",
            "feed",
            "branch_id",
            "run_date",
            F.col("original.file_id").alias("original_file_id"),
            F.datediff("run_date", "original.run_date").alias("days_stale"),
        )
    )


def find_misplaced_headers(sheets: DataFrame) -> DataFrame:
    """Find the header row of each file whose key headers are below row 1 or differ in case or padding."""

    def normalize(texts: Column) -> Column:
        return F.transform(texts, lambda text: ascii_lower(strip(text)))

    def is_subset(required: Column, actual: Column) -> Column:
        return F.array_size(F.array_except(required, actual)) == 0

    key_headers = key_headers_by_feed(*LAYOUTS)
    texts = F.col("texts")
    header_rows = sheets.filter(
        is_subset(normalize(key_headers), normalize(texts))
    ).select(
        "file_id",
        "feed",
        "branch_id",
        F.col("row_no").alias("header_row_no"),
        "rows_below",
        "col_nos",
        "texts",
        ((F.col("row_no") == 1) & is_subset(key_headers, texts)).alias("sound"),
    )
    return (
        keep_first(header_rows, ["file_id"], ["header_row_no"])
        .filter("NOT sound")
        .drop("sound")
    )


def find_delivery_gaps(rows: DataFrame) -> DataFrame:
    """Find ranges of consecutive runs that a branch missed after its first delivery."""
    deliveries = materialize(rows.select("branch_id", "run_date").distinct())
    run_dates = collect_distinct_days(deliveries, "run_date")
    runs = date_array(run_dates)
    # Zero-based indexes into the run dates: the run after this delivery, and the run of the next delivery.
    gap_start_index = F.col("after")
    resume_index = F.col("resumed")
    branch_window = Window.partitionBy("branch_id").orderBy("run_date")
    return (
        deliveries.withColumn(
            "after", F.array_position(runs, F.col("run_date")).cast("int")
        )
        .withColumn(
            "resumed",
            F.lead(gap_start_index - 1, default=len(run_dates)).over(branch_window),
        )
        .filter(resume_index > gap_start_index)
        .select(
            "branch_id",
            F.get(runs, gap_start_index).alias("first_missed"),
            F.get(runs, resume_index - 1).alias("last_missed"),
            (resume_index - gap_start_index).cast("bigint").alias("runs_missed"),
            F.get(runs, resume_index).alias("resumed_on"),
        )
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in workbook headers, which can silently leave a field null.

    Returns one row per file whose headers differ from the source's previous readable file. A renamed column
    appears as one header added and one removed; column order is ignored.
    """
    return find_header_changes(decode(read_manifest_files(spark, data_dir)))


def unchanged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workbooks that a branch has stopped updating, causing runs to reload the same rows.

    Returns one row per file identical to the source's previous one. ``original_file_id`` is the first in the
    series of identical files, ``days_stale`` days earlier. Failed and empty responses are skipped.
    """
    return find_stale_files(
        read_table(spark, data_dir, "branch_files"),
        read_table(spark, data_dir, "workbooks"),
    )


def find_misheaded_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workbooks whose rows are dropped only because of a title row or misformatted headers.

    Returns one row per such file, with its header row number and the number of candidate rows for
    ``recover_misheaded_rows``.
    """
    return find_misplaced_headers(read_manifest_sheets(spark, data_dir)).drop(
        "col_nos", "texts"
    )


def missed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing inventory snapshots, so that a gap isn't mistaken for unchanged stock.

    Returns one row per branch and range of consecutive missed runs. ``resumed_on`` is null if the branch
    has sent nothing since.
    """
    return find_delivery_gaps(read_table(spark, data_dir, "inventory_rows"))


def _source_history_window() -> WindowSpec:
    """Return a window over each source's versions. There is one version per run, so partitions stay small."""
    return Window.partitionBy("feed", "source_uri").orderBy("run_date", "file_id")
