"""A persistent log of file load attempts, used to follow up with branches that have outstanding files.

The log has its own directory, so it is written even when nothing loads and the warehouse is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.operators.joins import lookup
from starload.sources.fetch import read_manifest_files, join_resends_to_manifest
from starload.sources.sheets import decode, build_file_report
from starload.sources.tables import SCHEMAS, read_table
from starload.warehouse.base import Warehouse
from starload.warehouse.parquet import open_warehouse
from starload.warehouse.schema import Table

# A manifest entry's first attempt has a null try_id. Later attempts are ordered by date and id.
FILE_ATTEMPTS = Table(
    "file_tries",
    f"{SCHEMAS['branch_files']}, tried_on date, try_id bigint, status string, detail string",
)

_MANIFEST_ENTRY_KEY = ["feed", "run_date", "branch_id", "file_id"]


def log_attempts(log: Warehouse, manifest: DataFrame, report: DataFrame) -> int:
    """Append the rows of a file report, with their ``tried_on`` and ``try_id``, skipping those already logged."""

    def with_attempt_key(attempts: DataFrame) -> DataFrame:
        return attempts.withColumn(
            "key", F.struct(*_MANIFEST_ENTRY_KEY, "tried_on", "try_id")
        )

    new_attempts = with_attempt_key(report).join(
        with_attempt_key(log.read(FILE_ATTEMPTS)), "key", "left_anti"
    )
    return log.append(
        FILE_ATTEMPTS, lookup(new_attempts, manifest, _MANIFEST_ENTRY_KEY)
    )


def failed_tries(log: Warehouse) -> DataFrame:
    """Return failed attempts with each file's outcome. A manifest entry has one attempt per load or resend."""
    attempts = log.read(FILE_ATTEMPTS)
    is_ok = F.col("status") == "ok"
    entry_window = Window.partitionBy(*_MANIFEST_ENTRY_KEY)
    oldest_first = entry_window.orderBy(F.isnotnull("try_id"), "tried_on", "try_id")
    newest_first = entry_window.orderBy(
        F.isnull("try_id"), F.desc("tried_on"), F.desc("try_id")
    )
    history_columns = {
        "try_no": F.row_number().over(oldest_first),
        "mended_on": F.last(F.when(is_ok, F.col("tried_on")), ignorenulls=True).over(
            newest_first
        ),
        "still_owed": ~F.bool_or(is_ok).over(entry_window),
    }
    outage_key = ["feed", "run_date", "tried_on"]
    outages = attempts.groupBy(*outage_key).agg(
        (~F.bool_or(is_ok)).alias("nothing_loaded")
    )
    return lookup(
        attempts.withColumns(history_columns).filter(~is_ok), outages, outage_key
    ).select(
        *(
            "file_id",
            "try_no",
            "feed",
            "run_date",
            "branch_id",
            "source_uri",
            "tried_on",
            "status",
            "detail",
        ),
        *("nothing_loaded", "mended_on", "still_owed"),
    )


def failed_file_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log the initial attempt and all resends of every manifest file, and return the failed attempts.

    ``mended_on`` is the date of the file's next successful attempt, and ``still_owed`` is true if none ever succeeded.
    ``nothing_loaded`` flags a day on which no file of that feed and run loaded.
    """
    log = open_warehouse(spark, output_dir)
    manifest = read_table(spark, data_dir, "branch_files")
    initial_report = build_file_report(
        decode(read_manifest_files(spark, data_dir).drop("source_uri"))
    )
    log_attempts(
        log,
        manifest,
        initial_report.withColumns(
            {"tried_on": F.col("run_date"), "try_id": F.lit(None).cast("bigint")}
        ),
    )
    resent_files = join_resends_to_manifest(
        manifest.drop("source_uri"), read_table(spark, data_dir, "resent_workbooks")
    )
    resend_report = build_file_report(decode(resent_files), "fetched_on", "resend_id")
    log_attempts(
        log,
        manifest,
        resend_report.withColumnsRenamed(
            {"fetched_on": "tried_on", "resend_id": "try_id"}
        ),
    )
    return failed_tries(log)
